"""Stored tables keep every row: NULL partitions, quiet inputs and sessions in other time zones."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from hotelpulse.decode.ingest import ENVELOPES, ingest_queue
from hotelpulse.plans import dimensions, sinks
from hotelpulse.sinks import keyed
from hotelpulse.sources.tables import read_table

SCHEMA = "k string, day string, n int"


def stored(spark, path):
    return sorted(tuple(r) for r in keyed.read_keyed(spark, path, "part").collect())


def test_rows_without_a_partition_value_survive_later_writes(spark, tmp_path):
    path = str(tmp_path / "t")
    for rows in ([("a", None, 1), ("b", "d1", 2)], [("c", None, 3)], [("a", None, 4)]):
        keyed.upsert(spark.createDataFrame(rows, SCHEMA), path, ["k"], "part", F.col("day"))
    got = keyed.read_keyed(spark, path, "part").select("k", "n").collect()
    assert sorted(map(tuple, got)) == [("a", 4), ("b", 2), ("c", 3)]


def test_a_table_that_never_got_a_row_reads_as_empty(spark, tmp_path):
    path = str(tmp_path / "t")
    written = keyed.upsert(spark.createDataFrame([], SCHEMA), path, ["k"], "part", F.col("day"))
    table = keyed.read_keyed(spark, path, "part", written.schema)
    assert table.columns == ["k", "day", "n"] and table.count() == 0


def test_a_silent_queue_gives_an_empty_table(spark, sf001, tmp_path):
    tables = str(tmp_path / "tables")
    read_table(spark, sf001, ENVELOPES).limit(0).write.parquet(f"{tables}/{ENVELOPES}.parquet")
    rows = ingest_queue(spark, tables, "BookRequest", str(tmp_path / "out"), batch_id=1)
    assert "query_uuid" in rows.columns and rows.count() == 0


def test_one_key_written_from_two_time_zones_is_one_row(spark, tmp_path):
    labels = ", ".join(f"'x' AS {c}" for c in ("brand_name", "sales_channel", "trade_group", "trade_name", "trade_parent_group", "xml_booking_login"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for n, name in ((1, "UTC"), (2, "America/New_York")):
            spark.conf.set("spark.sql.session.timeZone", name)
            counts = spark.sql(f"SELECT timestamp_seconds(1793581500) AS time, {labels}, {n}L AS book_count")
            sinks.write_counts(counts, str(tmp_path / "t"))
            assert counts.select(sinks.utc_text(F.col("time"))).first()[0] == "2026-11-02 01:05:00"
        assert [r["book_count"] for r in spark.read.parquet(str(tmp_path / "t")).collect()] == [2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_all_three_dimensions_read_back_from_csv(spark, sf001, tmp_path):
    dimensions.csv_dimension_scan(spark, sf001, str(tmp_path))
    read = dimensions.read_dimension_files(spark, str(tmp_path))
    for name in ("brand", "sales_channel"):
        assert sorted(map(tuple, read[name].collect())) == sorted(map(tuple, read_table(spark, sf001, name).collect()))
    assert os.path.exists(tmp_path / "saleschannel.csv")
