"""Event-time parsing, windows, latency and label helpers on hand-written rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hotelpulse.functions import (
    adults_total,
    children_total,
    elapsed_ms,
    epoch_second,
    latency_seconds,
    parse_event_time,
    processor_name,
    utc_hour,
    window_end,
)


def test_parse_accepts_only_utc_text_with_short_fraction(spark):
    texts = ["2026-11-02 00:00:04.758", "2026-11-02 00:00:04.9", "2026-11-02 00:00:04", "2026-11-02T00:00:04Z",
             "", None, "02/11/2026 00:00:04", "2026-11-02 00:00:04.7581", "2026-11-02 00:00:04 ", "2026-13-02 00:00:04"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(epoch_second("s")).collect()]
    assert got == [1793577604, 1793577604, 1793577604, None, None, None, None, None, None, None]


def test_parse_is_independent_of_session_zone(spark):
    df = spark.createDataFrame([("2026-11-02 23:30:00",)], "s string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = df.select(epoch_second("s"), utc_hour(parse_event_time("s"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(row) == (1793662200, 23)


def test_window_end_boundaries(spark):
    df = spark.createDataFrame([("2026-11-02 00:04:59.999",), ("2026-11-02 00:05:00.000",), (None,)], "s string")
    got = [r[0] for r in df.select(window_end(parse_event_time("s"), 300)).collect()]
    assert got[0] == dt.datetime(2026, 11, 2, 0, 5)
    assert got[1] == dt.datetime(2026, 11, 2, 0, 10)
    assert got[2] is None


def test_latency_truncates_each_side_to_seconds(spark):
    df = spark.createDataFrame([("2026-11-02 00:00:00.900", "2026-11-02 00:00:01.100")], "a string, b string")
    row = df.select(latency_seconds("a", "b"), elapsed_ms("a", "b")).first()
    assert tuple(row) == (1, 200)


def test_one_digit_fraction_means_tenths(spark):
    df = spark.createDataFrame([("2026-11-02 00:00:00", "2026-11-02 00:00:00.9")], "a string, b string")
    assert df.select(elapsed_ms("a", "b")).first()[0] == 900


def test_processor_names_and_unknown_numbers(spark):
    df = spark.createDataFrame([(0,), (2,), (11,), (12,), (-1,), (None,)], "p int")
    got = [r[0] for r in df.select(processor_name("p")).collect()]
    assert got == ["UnknownPlatform", "IVector", "IVOTA", "UnknownPlatform", "UnknownPlatform", None]


def test_room_sums_with_no_rooms(spark):
    df = spark.createDataFrame(
        [([(2, 1), (1, 0)],), ([],), (None,)], "rooms array<struct<adults:int,children:int>>"
    )
    got = [tuple(r) for r in df.select(adults_total("rooms"), children_total("rooms")).collect()]
    assert got == [(3, 1), (0, 0), (0, 0)]


def test_null_labels_filled_after_grouping_stay_apart(spark):
    from hotelpulse.functions.labels import fill_null_text

    df = spark.createDataFrame([(None, 1), ("stub", 1)], "label string, n int")
    grouped = fill_null_text(df.groupBy("label").agg(F.sum("n").alias("n")), ["label"], "stub")
    assert sorted(tuple(r) for r in grouped.collect()) == [("stub", 1), ("stub", 1)]


def test_elapsed_in_units(spark):
    from hotelpulse.functions import elapsed

    df = spark.createDataFrame([("2026-11-02 00:00:00.5", "2026-11-02 00:01:01.4")], "a string, b string")
    row = df.select(elapsed("a", "b"), elapsed("a", "b", "SECOND"), elapsed("a", "b", "MINUTE")).first()
    assert tuple(row) == (60900, 60, 1)


def test_error_flag(spark):
    from hotelpulse.functions import error_flag

    df = spark.createDataFrame([(None,), ("",), ("boom",)], "e string")
    assert [r[0] for r in df.select(error_flag("e")).collect()] == [0, 1, 1]


def test_normalize_rooms_fills_defaults_and_keeps_order(spark):
    from hotelpulse.functions import normalize_rooms

    room_type = (
        "array<struct<adults:int,children:int,child_ages:array<int>,meal_basis_id:int,booking_token:string,"
        "property_room_type_id:int,price_diff:string,room_count:int,pre_booking_token:string>>"
    )
    rooms = [(2, None, [10, 5], 3, None, 101, None, None, "t"), (1, 1, None, None, "b", None, "n/a", 1, None)]
    df = spark.createDataFrame([(rooms,), (None,)], f"rooms {room_type}").select(normalize_rooms("rooms").alias("r"))
    first, second = [row.r for row in df.collect()]
    assert [(x.adults, x.children, x.child_ages, x.price_diff, x.room_count) for x in first] == [
        (2, 0, [10, 5], "", 0), (1, 1, [], "n/a", 1)]
    assert second == []
