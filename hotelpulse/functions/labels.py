"""Label and room helpers used by enrichment and the archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# PlatformType enum names, by number 0-11 (the processor a request ran on).
PLATFORM_NAMES = [
    "UnknownPlatform", "Grid", "IVector", "TravelStudio", "TravelStudioAdapter", "IVCC",
    "CMIPrice", "IVWeb", "TSCMQ", "IVNative", "IVSM", "IVOTA",
]


def processor_name(c: str | Column) -> Column:
    """Platform number to its enum name; ``UnknownPlatform`` outside 0-11.

    NULL stays NULL, so a search without a proxy row keeps a NULL processor.
    """
    num = F.col(c) if isinstance(c, str) else c
    names = F.array(*[F.lit(n) for n in PLATFORM_NAMES])
    known = F.coalesce(F.try_element_at(names, num + 1), F.lit("UnknownPlatform"))
    return F.when(num.isNull(), F.lit(None).cast("string")).when(num < 0, F.lit("UnknownPlatform")).otherwise(known)


def adults_total(rooms: str | Column) -> Column:
    """Sum of ``adults`` over a rooms array; 0 for an empty or NULL array."""
    arr = F.col(rooms) if isinstance(rooms, str) else rooms
    return F.coalesce(
        F.aggregate(arr, F.lit(0), lambda acc, r: acc + F.coalesce(r["adults"], F.lit(0))), F.lit(0)
    )


def children_total(rooms: str | Column) -> Column:
    """Sum of ``children`` over a rooms array; 0 for an empty or NULL array."""
    arr = F.col(rooms) if isinstance(rooms, str) else rooms
    return F.coalesce(
        F.aggregate(arr, F.lit(0), lambda acc, r: acc + F.coalesce(r["children"], F.lit(0))), F.lit(0)
    )


def fill_null_text(df: DataFrame, columns: list[str], label: str) -> DataFrame:
    """Replace NULL in the given text columns by ``label``.

    Applied after grouping, so a NULL group and a group already named
    ``label`` stay two rows.
    """
    present = [c for c in columns if c in df.columns]
    return df.na.fill(label, subset=present) if present else df


def error_flag(c: str | Column) -> Column:
    """0 when the error text is NULL, else 1 (an empty text counts as an error)."""
    text = F.col(c) if isinstance(c, str) else c
    return F.when(text.isNull(), F.lit(0)).otherwise(F.lit(1))


#: Booked-room fields in message order, with their defaults for absent values.
BOOKED_ROOM_DEFAULTS = [
    ("adults", 0), ("children", 0), ("child_ages", None), ("meal_basis_id", 0), ("booking_token", ""),
    ("property_room_type_id", 0), ("price_diff", ""), ("room_count", 0), ("pre_booking_token", ""),
]


def normalize_rooms(rooms: str | Column) -> Column:
    """Booked rooms as complete 9-field structs in order, absent values given their defaults.

    Child ages keep their order; a NULL list becomes empty.  A NULL rooms list
    becomes an empty one.
    """
    arr = F.col(rooms) if isinstance(rooms, str) else rooms

    def fill(r):
        fields = []
        for name, default in BOOKED_ROOM_DEFAULTS:
            value = r[name]
            if default is None:
                value = F.coalesce(value, F.array().cast("array<int>"))
            else:
                value = F.coalesce(value, F.lit(default))
            fields.append(value.alias(name))
        return F.struct(*fields)

    empty = F.array().cast(
        "array<struct<adults:int,children:int,child_ages:array<int>,meal_basis_id:int,booking_token:string,"
        "property_room_type_id:int,price_diff:string,room_count:int,pre_booking_token:string>>"
    )
    return F.coalesce(F.transform(arr, fill), empty)
