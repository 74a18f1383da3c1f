"""Message declarations: one per message type, giving both wire layout and Spark schema.

Each field is ``(name, kind, number)`` or ``(name, kind, number, "repeated")``.
``kind`` is ``string``, ``int32``, an enum name or a message name.  All scalar
fields are optional (proto2): an absent string reads as ``""``, an absent
number as 0, an absent enum as its first value and an absent sub-message as
an all-default struct.  Enums are stored as their numbers.
"""

from __future__ import annotations

from pyspark.sql import types as T

from hotelpulse.functions.labels import PLATFORM_NAMES

# Enum values by number.  The first one listed is the default for an absent
# or unknown value, which matters for CMIQueryType: it starts at 1.
ENUMS: dict[str, list[tuple[str, int]]] = {
    "PlatformType": [(n, i) for i, n in enumerate(PLATFORM_NAMES)],
    # GeoLevel names, 0-5.
    "GeoLevel": [(n, i) for i, n in enumerate(
        ["UnknownGeoLevel", "Country", "Region", "Resort", "PropertyReference", "PropertyID"])],
    # QueryType names, 0-18 (8 is a search, 1 a pre-book, 7 a book).
    "QueryType": [(n, i) for i, n in enumerate([
        "NewBooking", "PreBook", "PreCancel", "CancelBooking", "Cancel", "CancellationPolicy",
        "CancellationPolicyV2", "Book", "Search", "BookingDetails", "GetBooking", "GetFacilities",
        "GeoTree", "HotelList", "LiveErrata", "HotelSearch", "HotelDetails", "PriceSearch", "Unknown"])],
    # CMIQueryType names, 1-21.
    "CMIQueryType": [(n, i) for i, n in enumerate([
        "ServiceInfo", "GetPrices", "SavePrices", "GetRooms", "ManageRooms", "GetAllocation",
        "GetReservations", "RoomAndRateCode", "RateAndInventory", "RateAndInventoryUpdate",
        "BulkRateAndInventoryUpdate", "GetProperty", "GetRoomType", "GetReservation",
        "SetConfirmationStatus", "GetSpecialOffers", "AddSpecialOffer", "AmendSpecialOffer",
        "CancelSpecialOffer", "OTA_HotelAvailNotif", "OTA_HotelRateAmountNotif"], start=1)],
}

_SUPPLIER = [
    ("query_uuid", "string", 1), ("host", "string", 2), ("source", "string", 3),
    ("start_utc_timestamp", "string", 4), ("end_utc_timestamp", "string", 5), ("timeout", "int32", 6),
    ("property_count", "int32", 7), ("success", "string", 8), ("error_message", "string", 9),
    ("error_stack_trace", "string", 10), ("request_xml", "string", 11), ("response_xml", "string", 12),
    ("request_count", "int32", 13),
]

MESSAGES: dict[str, list[tuple]] = {
    "BookRoomInfo": [
        ("adults", "int32", 1), ("children", "int32", 2), ("child_ages", "int32", 3, "repeated"),
        ("meal_basis_id", "int32", 4), ("booking_token", "string", 5), ("property_room_type_id", "int32", 6),
        ("price_diff", "string", 7), ("room_count", "int32", 8), ("pre_booking_token", "string", 9),
    ],
    "RoomRequest": [("adults", "int32", 1), ("children", "int32", 2), ("child_ages", "int32", 3, "repeated")],
    "SearchRequestInfo": [
        ("start_utc_timestamp", "string", 1), ("end_utc_timestamp", "string", 2), ("trade_id", "int32", 3),
        ("brand_id", "int32", 4), ("sales_channel_id", "int32", 5), ("search_geo_level", "GeoLevel", 6),
        ("geo_level1_id", "int32", 7), ("geo_level2_id", "int32", 8), ("geo_level3_ids", "int32", 9, "repeated"),
        ("property_reference_ids", "int32", 10, "repeated"), ("property_ids", "int32", 11, "repeated"),
        ("min_star_rating", "string", 12), ("arrival_date", "string", 13), ("duration", "int32", 14),
        ("meal_basis_id", "int32", 15), ("rooms", "RoomRequest", 16, "repeated"), ("room_count", "int32", 17),
    ],
    "SearchResponseInfo": [
        ("property_reference_count", "int32", 1), ("property_count", "int32", 2),
        ("priced_room_count", "int32", 3), ("suppliers_searched", "string", 4, "repeated"),
        ("success", "string", 5), ("error_message", "string", 6), ("error_stack_trace", "string", 7),
    ],
    "SearchRequest": [
        ("query_uuid", "string", 1), ("host", "string", 2), ("request_info", "SearchRequestInfo", 4),
        ("response_info", "SearchResponseInfo", 5),
    ],
    "BookRequest": [
        ("query_uuid", "string", 1), ("search_query_uuid", "string", 2), ("pre_book_query_uuid", "string", 3),
        ("search_processor", "PlatformType", 4), ("host", "string", 5), ("start_utc_timestamp", "string", 6),
        ("end_utc_timestamp", "string", 7), ("trade_id", "int32", 8), ("brand_id", "int32", 9),
        ("sales_channel_id", "int32", 10), ("property_id", "int32", 11), ("arrival_date", "string", 12),
        ("duration", "int32", 13), ("rooms", "BookRoomInfo", 14, "repeated"), ("currency_id", "int32", 15),
        ("success", "string", 16), ("error_message", "string", 17), ("error_stack_trace", "string", 18),
    ],
    "PreBookRequest": [
        ("query_uuid", "string", 1), ("search_query_uuid", "string", 2), ("search_processor", "PlatformType", 3),
        ("host", "string", 4), ("start_utc_timestamp", "string", 5), ("end_utc_timestamp", "string", 6),
        ("trade_id", "int32", 7), ("brand_id", "int32", 8), ("sales_channel_id", "int32", 9),
        ("property_id", "int32", 10), ("arrival_date", "string", 11), ("duration", "int32", 12),
        ("rooms", "BookRoomInfo", 13, "repeated"), ("currency_id", "int32", 14), ("success", "string", 15),
        ("error_message", "string", 16), ("error_stack_trace", "string", 17),
    ],
    "SupplierSearchRequest": _SUPPLIER,
    "SupplierPreBookRequest": _SUPPLIER,
    "SupplierBookRequest": _SUPPLIER,
    "QueryProxyRequest": [
        ("query_uuid", "string", 1), ("client_ip", "string", 2), ("search_query_type", "QueryType", 3),
        ("host", "string", 5), ("client_request_utc_timestamp", "string", 6),
        ("client_response_utc_timestamp", "string", 7), ("forwarded_request_utc_timestamp", "string", 8),
        ("forwarded_response_utc_timestamp", "string", 9), ("request_xml", "string", 10),
        ("response_xml", "string", 11), ("xml_booking_login", "string", 12), ("success", "string", 13),
        ("error_message", "string", 14), ("request_processor", "PlatformType", 15),
        ("request_url", "string", 16), ("error_stack_trace", "string", 17),
    ],
    "CMIRequest": [
        ("query_uuid", "string", 1), ("supplier_ip", "string", 2), ("cmi_query_type", "CMIQueryType", 3),
        ("host", "string", 5), ("client_request_utc_timestamp", "string", 6),
        ("client_response_utc_timestamp", "string", 7), ("forwarded_request_utc_timestamp", "string", 8),
        ("forwarded_response_utc_timestamp", "string", 9), ("request_xml", "string", 10),
        ("response_xml", "string", 11), ("login", "string", 13), ("property_code", "string", 14),
        ("success", "string", 15), ("error_message", "string", 16), ("request_processor", "PlatformType", 17),
        ("request_url", "string", 18), ("error_stack_trace", "string", 19),
    ],
    "CMIBatchRequest": [
        ("query_uuid", "string", 1), ("supplier_ip", "string", 2), ("cmi_query_type", "CMIQueryType", 3),
        ("host", "string", 5), ("request_utc_timestamp", "string", 6), ("response_utc_timestamp", "string", 7),
        ("request_xml", "string", 10), ("response_xml", "string", 11), ("login", "string", 12),
        ("property_code", "string", 13), ("success", "string", 14), ("error_message", "string", 15),
        ("error_stack_trace", "string", 16),
    ],
}


def _spark_type(kind: str, repeated: bool) -> T.DataType:
    if kind == "string":
        base: T.DataType = T.StringType()
    elif kind == "int32" or kind in ENUMS:
        base = T.IntegerType()
    else:
        base = struct_type(kind)
    return T.ArrayType(base) if repeated else base


def struct_type(message: str) -> T.StructType:
    """Spark schema of a message, fields in declaration order."""
    return T.StructType(
        [T.StructField(f[0], _spark_type(f[1], len(f) > 3), True) for f in MESSAGES[message]]
    )


def file_descriptor_bytes() -> bytes:
    """A serialized proto2 file declaring every enum and message above."""
    from google.protobuf import descriptor_pb2

    fdp = descriptor_pb2.FileDescriptorProto(name="hotelpulse_messages.proto", package="hotelpulse", syntax="proto2")
    for name, values in ENUMS.items():
        enum = fdp.enum_type.add(name=name)
        for value_name, number in values:
            enum.value.add(name=f"{name}_{value_name}", number=number)
    fd = descriptor_pb2.FieldDescriptorProto
    for name, fields in MESSAGES.items():
        msg = fdp.message_type.add(name=name)
        for field in fields:
            fname, kind, number = field[:3]
            f = msg.field.add(name=fname, number=number)
            f.label = fd.LABEL_REPEATED if len(field) > 3 else fd.LABEL_OPTIONAL
            if kind == "string":
                f.type = fd.TYPE_STRING
            elif kind == "int32":
                f.type = fd.TYPE_INT32
            elif kind in ENUMS:
                f.type, f.type_name = fd.TYPE_ENUM, f".hotelpulse.{kind}"
            else:
                f.type, f.type_name = fd.TYPE_MESSAGE, f".hotelpulse.{kind}"
    return fdp.SerializeToString()


#: Queue name -> (message type, event-time field path, stored table, key).
QUEUES: dict[str, tuple[str, str, str, list[str]]] = {
    "SearchRequest": ("SearchRequest", "request_info.start_utc_timestamp", "search_request_second",
                      ["query_second", "query_uuid"]),
    "BookRequest": ("BookRequest", "start_utc_timestamp", "book_request_second", ["query_second", "query_uuid"]),
    "PreBookRequest": ("PreBookRequest", "start_utc_timestamp", "pre_book_request_second",
                       ["query_second", "query_uuid"]),
    "SupplierSearchRequest": ("SupplierSearchRequest", "start_utc_timestamp", "supplier_search_request_second",
                              ["query_second", "query_uuid", "source"]),
    "SupplierBookRequest": ("SupplierBookRequest", "start_utc_timestamp", "supplier_book_request_second",
                            ["query_second", "query_uuid", "source"]),
    "SupplierPreBookRequest": ("SupplierPreBookRequest", "start_utc_timestamp",
                               "supplier_pre_book_request_second", ["query_second", "query_uuid", "source"]),
    "QueryProxyRequest": ("QueryProxyRequest", "client_request_utc_timestamp", "query_proxy_request_second",
                          ["query_second", "query_uuid"]),
    "CMIRequest": ("CMIRequest", "client_request_utc_timestamp", "cmi_request_updated_second",
                   ["query_second", "query_uuid"]),
    "CMIBatchRequest": ("CMIBatchRequest", "request_utc_timestamp", "cmi_batch_request_updated_second",
                        ["query_second", "query_uuid"]),
}
