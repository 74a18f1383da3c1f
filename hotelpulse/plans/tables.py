"""Request table jobs: current-state scan, compaction, and the elapsed-time helper job."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotelpulse.functions.time import elapsed_ms
from hotelpulse.plans import sqltext as S
from hotelpulse.session import run_concurrently, run_dir
from hotelpulse.sources import files
from hotelpulse.sources.tables import HOUR_COLUMN, REQUEST_TABLES, current_table, key_of, latest_rows_in_ranges, merged_table

#: The stored request tables (supplier pre-book calls have no stored table).
STORED_TABLES = [t for t in REQUEST_TABLES if t != "supplier_pre_book_request_second"]


def request_table_scan(spark: SparkSession, tables: str, table: str = "query_proxy_request_second",
                       fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """A stored request table as its current state: the latest stored version of every key.

    ``fmt`` and ``options`` read tables kept in another batch format (for
    example ORC, or JSON with a schema option).
    """
    return current_table(spark, tables, table, fmt=fmt, options=options)


def next_version(spark: SparkSession, table_root: str) -> int:
    versions = [int(n[2:]) for n in files.children(spark, table_root) if n.startswith("v=")]
    return max(versions, default=0) + 1


def current_version(spark: SparkSession, table_root: str) -> str:
    """The newest complete version folder of a compacted table.

    A version is complete once its ``_SUCCESS`` marker exists, which the
    writer creates last, so readers see either the old or the new state.
    """
    done = [
        int(n[2:]) for n in files.children(spark, table_root)
        if n.startswith("v=") and files.exists(spark, f"{table_root}/{n}/_SUCCESS")
    ]
    return f"{table_root}/v={max(done):08d}"


def latest_rows_by_hour(df: DataFrame, keys: list[str]) -> DataFrame:
    """The latest version of every key with its event hour, in the order in which they are written."""
    hour = F.floor(F.col("query_second") / F.lit(3600)).cast("bigint")
    return latest_rows_in_ranges(df.withColumn(HOUR_COLUMN, hour), [HOUR_COLUMN, *keys])


def compact_table(spark: SparkSession, tables: str, table: str, out: str, deltas: str | None = None) -> str:
    """Rewrite one table as its current state, partitioned by event hour, as a new version.

    Rows are range-partitioned on the key, event second first: Spark samples the data to
    cut equal-sized ranges, so a burst hour is split over several tasks while a
    quiet one shares a task, and every file holds a sorted run of seconds whose
    row-group statistics let slices skip the rest.  With ``deltas`` (the
    batches written by ingest) the new version folds them in.
    """
    root = f"{out}/{table}"
    target = f"{root}/v={next_version(spark, root):08d}"
    if deltas is None:
        rows = current_table(spark, tables, table, latest=latest_rows_by_hour)
    else:
        rows = merged_table(spark, tables, deltas, table, latest=latest_rows_by_hour)
    # The hour comes first as the writer needs that order: it would sort again and lose the order of the seconds.
    rows.sortWithinPartitions(HOUR_COLUMN, "query_second").write.partitionBy(HOUR_COLUMN).parquet(target)
    return target


def request_table_compaction(spark: SparkSession, tables: str, out: str | None = None,
                             deltas: str | None = None) -> DataFrame:
    """Compact every stored request table; return the surviving key and ``ingest_seq`` per table.

    ``deltas`` adds the batches written by ingest to the stored rows.
    """
    out = out or run_dir(spark, "compaction")
    run_concurrently([lambda t=t: compact_table(spark, tables, t, out, deltas) for t in STORED_TABLES])
    parts = []
    for table in STORED_TABLES:
        df = spark.read.parquet(current_version(spark, f"{out}/{table}"))
        source = F.col("source") if "source" in key_of(table) else F.lit(None).cast("string")
        parts.append(df.select(F.lit(table).alias("table_name"), "query_second", "query_uuid",
                               source.alias("source"), "ingest_seq"))
    return functools.reduce(DataFrame.unionByName, parts)


def elapsed_time(spark: SparkSession, tables: str) -> DataFrame:
    """True elapsed milliseconds of every current search, start to end."""
    searches = current_table(spark, tables, "search_request_second", ["request_info"])
    return searches.select(
        "query_second", "query_uuid",
        elapsed_ms("request_info.start_utc_timestamp", "request_info.end_utc_timestamp").alias("elapsed_ms"),
    )


ELAPSED_TIME_SQL = f"""
    SELECT query_second, query_uuid,
           (epoch_us({S.ts('request_info.end_utc_timestamp')}) - epoch_us({S.ts('request_info.start_utc_timestamp')}))
             // 1000 AS elapsed_ms
    FROM {S.latest('search_request_second')}"""
REQUEST_TABLE_SCAN_SQL = f"SELECT * FROM {S.latest('query_proxy_request_second')}"

REQUEST_TABLE_COMPACTION_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, query_second, query_uuid, "
    f"{'source' if 'source' in key_of(t) else 'NULL::VARCHAR'} AS source, ingest_seq "
    f"FROM {S.latest(t, key=', '.join(key_of(t)))}"
    for t in STORED_TABLES
)
