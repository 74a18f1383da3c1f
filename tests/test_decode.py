"""Decoding message bodies: hand-written bytes, defaults, corrupt input and round trips."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from hotelpulse.decode import codec
from hotelpulse.decode.ingest import decode_envelopes, rejects, stored_rows


def _envelopes(spark, rows):
    received = dt.datetime(2026, 11, 2)
    return spark.createDataFrame(
        [(seq, queue, body, received) for seq, queue, body in rows],
        "ingest_seq bigint, queue string, body binary, received_at timestamp",
    )


def test_id_only_supplier_body_decodes_with_defaults():
    record = codec.decode(bytes.fromhex("0a0178"), "SupplierSearchRequest")
    assert record["query_uuid"] == "x"
    assert record["source"] == "" and record["start_utc_timestamp"] == ""
    assert record["timeout"] == 0 and record["request_count"] == 0


def test_truncated_body_does_not_decode():
    # A deliberately truncated body, made up for the test.
    assert codec.decode(bytes.fromhex("0a05"), "SupplierSearchRequest") is None


def test_cmi_type_absent_or_unknown_reads_as_one():
    cls = codec.message_class("CMIRequest")
    absent = cls(query_uuid="a").SerializeToString()
    # Field 3 (varint) set to 99, a number the enum does not have.
    unknown = absent + bytes([3 << 3, 99])
    known = cls(query_uuid="a", cmi_query_type=6).SerializeToString()
    assert codec.decode(absent, "CMIRequest")["cmi_query_type"] == 1
    assert codec.decode(unknown, "CMIRequest")["cmi_query_type"] == 1
    assert codec.decode(known, "CMIRequest")["cmi_query_type"] == 6


def test_unknown_fields_are_skipped():
    body = codec.message_class("CMIBatchRequest")(query_uuid="b", login="l").SerializeToString()
    body += bytes([(9 << 3) | 2, 3]) + b"abc"  # field 9 is not declared
    assert codec.decode(body, "CMIBatchRequest")["login"] == "l"


def test_packed_and_unpacked_repeated_ints_read_alike():
    # RoomRequest.child_ages (field 3): unpacked as two varints, packed as one length-delimited run.
    unpacked = bytes([0x18, 5, 0x18, 3])
    packed = bytes([0x1A, 2, 5, 3])
    assert codec.decode(unpacked, "RoomRequest")["child_ages"] == [5, 3]
    assert codec.decode(packed, "RoomRequest")["child_ages"] == [5, 3]


def test_absent_sub_message_is_all_defaults():
    record = codec.decode(codec.message_class("SearchRequest")(query_uuid="s").SerializeToString(), "SearchRequest")
    assert record["request_info"]["start_utc_timestamp"] == "" and record["request_info"]["rooms"] == []
    assert record["response_info"]["property_count"] == 0


@settings(max_examples=50, deadline=None)
@given(
    uuid=st.text(max_size=20),
    trade=st.integers(min_value=-(2**31), max_value=2**31 - 1),
    ages=st.lists(st.integers(min_value=0, max_value=17), max_size=5),
    adults=st.integers(min_value=0, max_value=9),
)
def test_round_trip(uuid, trade, ages, adults):
    cls = codec.message_class("BookRequest")
    msg = cls(query_uuid=uuid, trade_id=trade)
    room = msg.rooms.add(adults=adults)
    room.child_ages.extend(ages)
    record = codec.decode(msg.SerializeToString(), "BookRequest")
    assert record["query_uuid"] == uuid and record["trade_id"] == trade
    assert record["rooms"][0]["child_ages"] == ages and record["rooms"][0]["adults"] == adults


def test_rejects_and_stored_rows(spark):
    proxy = codec.message_class("QueryProxyRequest")
    good = proxy(query_uuid="q1", client_request_utc_timestamp="2026-11-02 00:00:01.5").SerializeToString()
    day_first = proxy(query_uuid="q2", client_request_utc_timestamp="02/11/2026 00:00:01").SerializeToString()
    env = _envelopes(spark, [
        (1, "QueryProxyRequest", good),
        (2, "QueryProxyRequest", day_first),
        (3, "QueryProxyRequest", bytes.fromhex("0a05")),  # truncated on purpose, made up for the test
        (4, "QueryProxyRequest", good),  # a redelivery
    ])
    bad = sorted(tuple(r) for r in rejects(env).drop("body").collect())
    assert bad == [(2, "QueryProxyRequest", "no_event_time"), (3, "QueryProxyRequest", "corrupt")]
    stored = stored_rows(decode_envelopes(env, "QueryProxyRequest"), "QueryProxyRequest")
    assert sorted((r.query_second, r.query_uuid, r.ingest_seq) for r in stored.collect()) == [
        (1793577601, "q1", 1), (1793577601, "q1", 4)
    ]


def test_every_envelope_decodes_as_an_independent_wire_reader_does(spark, sf01):
    """Brute force: the Spark decode of every envelope against a plain wire-format reader."""
    import os

    from hotelpulse.decode.messages import ENUMS, MESSAGES, QUEUES
    from wire import WireError, read

    envelopes = spark.read.parquet(os.path.join(sf01, "message_envelopes.parquet"))
    for queue, (message, _, _, _) in QUEUES.items():
        decoded = decode_envelopes(envelopes, queue).drop("query_second").collect()
        bodies = {r.ingest_seq: r.body for r in envelopes.where(f"queue = '{queue}'").collect()}
        for row in decoded:
            try:
                want = read(bytes(bodies[row.ingest_seq]), MESSAGES[message], MESSAGES, ENUMS)
            except (WireError, UnicodeDecodeError):
                want = None
            got = row.asDict(recursive=True)
            assert got.pop("decoded") == (want is not None), (queue, row.ingest_seq)
            got.pop("ingest_seq")
            if want is not None:
                assert got == want, (queue, row.ingest_seq)


def test_event_time_and_label_field_numbers():
    """Bodies written byte by byte, so a field number wrong on both sides cannot pass."""
    def text(number: int, value: str) -> bytes:
        data = value.encode()
        return bytes([(number << 3) | 2, len(data)]) + data

    start = "2026-11-02 00:00:01"
    assert codec.decode(text(6, start), "BookRequest")["start_utc_timestamp"] == start
    assert codec.decode(text(5, start), "PreBookRequest")["start_utc_timestamp"] == start
    assert codec.decode(text(4, start), "SupplierSearchRequest")["start_utc_timestamp"] == start
    assert codec.decode(text(6, start), "QueryProxyRequest")["client_request_utc_timestamp"] == start
    assert codec.decode(text(12, "tq1") + bytes([15 << 3, 3]), "QueryProxyRequest")["xml_booking_login"] == "tq1"
    assert codec.decode(bytes([15 << 3, 3]), "QueryProxyRequest")["request_processor"] == 3
    assert codec.decode(text(6, start) + text(13, "L") + text(14, "P"), "CMIRequest")["property_code"] == "P"
    assert codec.decode(text(13, "L"), "CMIRequest")["login"] == "L"
    assert codec.decode(text(6, start) + text(12, "L") + text(13, "P"), "CMIBatchRequest")["login"] == "L"
    inner = text(1, start) + bytes([3 << 3, 7])
    search = codec.decode(bytes([(4 << 3) | 2, len(inner)]) + inner, "SearchRequest")
    assert search["request_info"]["start_utc_timestamp"] == start and search["request_info"]["trade_id"] == 7
    supplier = codec.decode(bytes([7 << 3, 9, 13 << 3, 2]), "SupplierBookRequest")
    assert (supplier["property_count"], supplier["request_count"]) == (9, 2)


def test_supplier_pre_book_stats_against_calls_decoded_by_the_wire_reader(spark, sf01):
    """Brute force: decode the pre-book calls independently, then state the statistics in SQL."""
    import os
    import re

    import pandas as pd

    from compare import assert_same_rows, duck, rows_of_spark, rows_of_sql
    from hotelpulse.decode.messages import ENUMS, MESSAGES
    from hotelpulse.plans import suppliers
    from wire import WireError, read

    envelopes = spark.read.parquet(os.path.join(sf01, "message_envelopes.parquet"))
    calls = []
    for r in envelopes.where("queue = 'SupplierPreBookRequest'").collect():
        try:
            call = read(bytes(r.body), MESSAGES["SupplierPreBookRequest"], MESSAGES, ENUMS)
        except (WireError, UnicodeDecodeError):
            continue
        start = call["start_utc_timestamp"]
        if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,3})?", start):
            continue
        second = int(pd.Timestamp(start[:19], tz="UTC").timestamp())
        calls.append({**call, "query_second": second, "ingest_seq": r.ingest_seq})
    con = duck(sf01)
    con.register("decoded_calls", pd.DataFrame(calls))
    con.execute("CREATE VIEW supplier_pre_book_request_second AS SELECT * FROM decoded_calls")
    sql = suppliers.supplier_booking_stats_sql("supplier_pre_book_request_second", "pre_book_request_second",
                                               "pre_book_count")
    for as_of in (None, 1793587200):
        got = rows_of_spark(suppliers.supplier_pre_book_stats(spark, sf01, as_of))
        want_sql = sql if as_of is None else sql.replace(
            "(SELECT max(query_second) FROM pre_book_request_second)", str(as_of))
        assert_same_rows(got, rows_of_sql(con, want_sql))


def test_text_that_is_not_utf8_makes_the_body_corrupt(spark):
    # Made-up bodies: an id of two bytes that are not UTF-8, and the same inside a repeated text field.
    assert codec.decode(bytes([0x0A, 2, 0xFF, 0xFE]), "CMIRequest") is None
    info = bytes([0x22, 2, 0xFF, 0xFE])  # suppliers_searched (field 4) of the response
    assert codec.decode(bytes([0x2A, len(info)]) + info, "SearchRequest") is None
    env = _envelopes(spark, [(1, "CMIRequest", bytes([0x0A, 2, 0xFF, 0xFE]))])
    assert [tuple(r) for r in rejects(env).drop("body").collect()] == [(1, "CMIRequest", "corrupt")]


def test_store_batch_writes_rows_and_rejects_once_per_body(spark, tmp_path):
    from hotelpulse.decode.ingest import store_batch
    from hotelpulse.decode.messages import QUEUES

    proxy = codec.message_class("QueryProxyRequest")
    good = proxy(query_uuid="q1", client_request_utc_timestamp="2026-11-02 00:00:01").SerializeToString()
    untimed = proxy(query_uuid="q2").SerializeToString()
    # Made-up envelopes: a good body, one without event time, a truncated one and an unknown queue.
    env = _envelopes(spark, [(1, "QueryProxyRequest", good), (2, "QueryProxyRequest", untimed),
                             (3, "QueryProxyRequest", bytes.fromhex("0a05")), (4, "NoSuchQueue", good)])
    out = str(tmp_path)
    store_batch(env, 7, out, list(QUEUES))
    stored = spark.read.parquet(f"{out}/query_proxy_request_second/batch=7").collect()
    assert [(r.query_uuid, r.event_hour) for r in stored] == [("q1", 1793577601 // 3600)]
    bad = sorted((r.ingest_seq, r.queue, r.reason, bytes(r.body) == b"") for r in
                 spark.read.parquet(f"{out}/rejects/batch=7").collect())
    assert bad == [(2, "QueryProxyRequest", "no_event_time", False), (3, "QueryProxyRequest", "corrupt", False),
                   (4, "NoSuchQueue", "corrupt", False)]


def test_ingested_rows_have_the_stored_tables_schemas(spark, sf01, tmp_path):
    from hotelpulse.decode.ingest import ingest_queue
    from hotelpulse.decode.messages import QUEUES
    from hotelpulse.sources.tables import declared_schema

    for queue, (_, _, table, _) in QUEUES.items():
        got = ingest_queue(spark, sf01, queue, out=str(tmp_path / queue)).schema
        assert [(f.name, f.dataType) for f in got.fields] == [
            (f.name, f.dataType) for f in declared_schema(table).fields], queue
