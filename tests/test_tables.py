"""Keyed writes: archive upserts replace by key, counts replace, compaction is idempotent."""

from __future__ import annotations

import os
import tempfile

import pytest

from compare import assert_same_rows, duck, rows_of_spark, rows_of_sql
from hotelpulse.plans import archive, sinks, tables


def test_archive_upsert_replaces_by_key(spark, sf01):
    got = rows_of_spark(archive.archive_upsert(spark, sf01))
    assert_same_rows(got, rows_of_sql(duck(sf01), archive.ARCHIVE_UPSERT_SQL))
    keys = [r[:15] for r in got]
    assert len(keys) == len(set(keys))


def test_archive_run_twice_adds_nothing(spark, sf01):
    path = os.path.join(tempfile.mkdtemp(), "archive")
    first = rows_of_spark(archive.trade_search_archive_run(spark, sf01, archive=path))
    second = rows_of_spark(archive.trade_search_archive_run(spark, sf01, archive=path))
    assert_same_rows(first, second)
    assert archive.read_archive(spark, path).count() == len(first)


def test_count_table_keeps_second_run_per_key(spark, sf01):
    got = sinks.count_table_sink(spark, sf01, 1793587200).collect()
    keys = [tuple(r)[:7] for r in got]
    assert len(keys) == len(set(keys))


def test_compaction_twice_changes_nothing(spark, sf01):
    out = os.path.join(tempfile.mkdtemp(), "compacted")
    first = rows_of_spark(tables.request_table_compaction(spark, sf01, out))
    second = rows_of_spark(tables.request_table_compaction(spark, sf01, out))
    assert_same_rows(first, second)
    assert len(first) == len(set(r[:4] for r in first))


def test_default_as_of_reads_only_the_newest_hour_of_a_compacted_table(spark, sf01):
    from hotelpulse.operators.slices import latest_second

    out = os.path.join(tempfile.mkdtemp(), "compacted")
    tables.compact_table(spark, sf01, "search_request_second", out)
    compacted = spark.read.parquet(tables.current_version(spark, f"{out}/search_request_second"))
    stored = spark.read.parquet(os.path.join(sf01, "search_request_second.parquet"))
    assert latest_second(compacted) == latest_second(stored)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_declared_schemas_match_the_stored_files(spark, data_root, folder):
    from hotelpulse.sources.tables import declared_schema

    base = os.path.join(data_root, folder)
    for name in ["brand", "sales_channel", "trade", *tables.STORED_TABLES]:
        stored = spark.read.parquet(os.path.join(base, f"{name}.parquet")).schema
        declared = declared_schema(name)
        assert [(f.name, f.dataType) for f in declared.fields] == [(f.name, f.dataType) for f in stored.fields], name


def test_pre_book_stats_read_the_ingested_call_table_when_present(spark, sf01):
    from compare import assert_same_rows, rows_of_spark
    from hotelpulse.decode.ingest import ingest_supplier_pre_book
    from hotelpulse.plans import suppliers

    folder = tempfile.mkdtemp(prefix="hotelpulse-ingested-")
    for name in ["brand", "sales_channel", "trade", "pre_book_request_second", "query_proxy_request_second"]:
        os.symlink(os.path.join(sf01, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    calls = ingest_supplier_pre_book(spark, sf01, out=os.path.join(folder, "deltas"))
    calls.write.parquet(os.path.join(folder, "supplier_pre_book_request_second.parquet"))
    for as_of in (None, 1793587200):
        assert_same_rows(rows_of_spark(suppliers.supplier_pre_book_stats(spark, folder, as_of)),
                         rows_of_spark(suppliers.supplier_pre_book_stats(spark, sf01, as_of)))


def test_dimension_load_keeps_the_last_line_per_key(spark, sf01):
    import pyarrow.parquet as pq

    from compare import assert_same_rows, rows_of_spark
    from hotelpulse.plans import dimensions

    got = rows_of_spark(dimensions.dimension_load(spark, sf01, os.path.join(tempfile.mkdtemp(), "dims")))
    frame = pq.read_table(os.path.join(sf01, "trade.parquet")).to_pandas()
    last = frame.drop_duplicates(["trade_id", "booking_country_id", "selling_country_id"], keep="last")
    want = [tuple(None if v != v else v for v in row) for row in last.itertuples(index=False)]
    assert_same_rows(got, want)


def test_csv_scan_can_infer_types(spark, sf01):
    from hotelpulse.plans import dimensions

    inferred = dimensions.csv_dimension_scan(spark, sf01, os.path.join(tempfile.mkdtemp(), "csv"), infer_schema=True)
    assert dict(inferred.dtypes)["trade_id"] == "int" and inferred.count() == spark.read.parquet(
        os.path.join(sf01, "trade.parquet")).count()


def test_compaction_folds_ingested_deltas_in(spark, sf01):
    from compare import assert_same_rows, rows_of_spark
    from hotelpulse.decode.ingest import ingest_cmi
    from hotelpulse.sources.tables import merged_table

    root = tempfile.mkdtemp(prefix="hotelpulse-fold-")
    deltas = os.path.join(root, "deltas")
    ingest_cmi(spark, sf01, out=deltas)
    tables.compact_table(spark, sf01, "cmi_request_updated_second", os.path.join(root, "out"), deltas)
    compacted = spark.read.parquet(tables.current_version(spark, f"{root}/out/cmi_request_updated_second"))
    merged = merged_table(spark, sf01, deltas, "cmi_request_updated_second")
    key = ["query_second", "query_uuid", "ingest_seq"]
    assert_same_rows(rows_of_spark(compacted.select(*key)), rows_of_spark(merged.select(*key)))
    stored = spark.read.parquet(os.path.join(sf01, "cmi_request_updated_second.parquet")).count()
    assert compacted.count() > stored * 0.9
    sliced = merged_table(spark, sf01, deltas, "cmi_request_updated_second", (1793586600, 1793586900))
    assert all(1793586600 <= r.query_second <= 1793586900 for r in sliced.collect())


def test_scan_reads_other_formats(spark, sf01):
    from compare import assert_same_rows, rows_of_spark

    folder = tempfile.mkdtemp(prefix="hotelpulse-orc-")
    spark.read.parquet(os.path.join(sf01, "cmi_batch_request_updated_second.parquet")).write.orc(
        os.path.join(folder, "cmi_batch_request_updated_second.orc"))
    orc = tables.request_table_scan(spark, folder, "cmi_batch_request_updated_second", fmt="orc")
    parquet = tables.request_table_scan(spark, sf01, "cmi_batch_request_updated_second")
    assert_same_rows(rows_of_spark(orc.select("query_second", "query_uuid", "ingest_seq")),
                     rows_of_spark(parquet.select("query_second", "query_uuid", "ingest_seq")))


def test_rows_in_ranges_are_the_latest_and_shuffled_once(spark):
    from hotelpulse.sources.tables import latest_rows, latest_rows_in_ranges

    key = ["query_second", "query_uuid"]
    rows = [(second, uuid, seq) for seq, (second, uuid) in enumerate([(2, "b"), (1, "a"), (2, None), (None, "a"), (2, "b"), (2, None), (None, "a"), (None, None)])]
    stored = spark.createDataFrame([*rows, rows[4]], "query_second long, query_uuid string, ingest_seq long")
    got = latest_rows_in_ranges(stored, key)
    assert_same_rows(rows_of_spark(got), rows_of_spark(latest_rows(stored, key)))
    plan = got._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Exchange") == 1 and "Exchange rangepartitioning" in plan
    assert latest_rows_in_ranges(stored.limit(0), key).count() == 0


def test_versions_of_a_crowded_key_are_dropped_before_they_meet(spark):
    from pyspark.sql import functions as F

    from hotelpulse.sources.tables import crowded_keys, latest_rows_in_ranges

    key = ["query_second", "query_uuid"]
    crowded = F.col("id") % 5 == 0
    stored = spark.range(2000).select(
        F.when(crowded, 7).otherwise(F.col("id")).alias("query_second"), F.when(crowded, "many").otherwise("one").alias("query_uuid"), F.col("id").alias("ingest_seq")
    )
    assert len(crowded_keys(stored, key)) == 1
    got = latest_rows_in_ranges(stored, key)
    assert "hashpartitioning" in got._jdf.queryExecution().executedPlan().toString()
    assert got.count() == 1601 and got.where("query_uuid = 'many'").collect() == [(7, "many", 1995)]


def test_compacted_files_are_sorted_by_second(spark, sf01):
    import glob

    import pyarrow.parquet as pq

    version = tables.compact_table(spark, sf01, "search_request_second", os.path.join(tempfile.mkdtemp(), "compacted"))
    files = glob.glob(f"{version}/*/*.parquet")
    seconds = [pq.ParquetFile(f).read(["query_second"])["query_second"].to_pylist() for f in files]
    assert files and all(s == sorted(s) for s in seconds)
