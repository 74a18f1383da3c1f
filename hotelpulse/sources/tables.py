"""Stored request tables.

Each request table holds what the ingest job wrote: one row per stored message,
keyed by ``(query_second, query_uuid)`` (plus ``source`` for supplier calls),
with ``ingest_seq`` giving arrival order.  A key may be stored several times
(redeliveries and later versions); its current state is the row with the
highest ``ingest_seq``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hotelpulse.sources import files, store

REQUEST_KEY = ["query_second", "query_uuid"]
SUPPLIER_KEY = ["query_second", "query_uuid", "source"]

#: The stored request tables and their keys.
REQUEST_TABLES: dict[str, list[str]] = {
    "search_request_second": REQUEST_KEY,
    "supplier_search_request_second": SUPPLIER_KEY,
    "pre_book_request_second": REQUEST_KEY,
    "book_request_second": REQUEST_KEY,
    "supplier_book_request_second": SUPPLIER_KEY,
    "supplier_pre_book_request_second": SUPPLIER_KEY,
    "query_proxy_request_second": REQUEST_KEY,
    "cmi_request_updated_second": REQUEST_KEY,
    "cmi_batch_request_updated_second": REQUEST_KEY,
}

#: Optional partition column written by this library's table writers: the
#: event hour, ``query_second div 3600``.  When present, slices prune on it.
HOUR_COLUMN = "event_hour"


def table_path(tables: str, name: str, fmt: str = "parquet") -> str:
    """Location of a named table under a tables folder: ``<tables>/<name>.<fmt>``."""
    return f"{tables.rstrip('/')}/{name}.{fmt}"


def declared_schema(name: str) -> T.StructType | None:
    """The schema a stored table is written with, when this library declares it.

    Request tables are the message fields between ``query_second`` and
    ``ingest_seq``; dimensions have fixed columns.  Reading with the declared
    schema skips inferring it from file footers on every job.
    """
    from hotelpulse.decode.messages import QUEUES, struct_type

    for message, _, table, _ in QUEUES.values():
        if table == name:
            return T.StructType(
                [T.StructField("query_second", T.LongType())]
                + list(struct_type(message).fields)
                + [T.StructField("ingest_seq", T.LongType())]
            )
    return DIMENSION_SCHEMAS.get(name)


DIMENSION_SCHEMAS = {
    "brand": T.StructType([T.StructField("brand_id", T.IntegerType()), T.StructField("brand_name", T.StringType())]),
    "sales_channel": T.StructType(
        [T.StructField("sales_channel_id", T.IntegerType()), T.StructField("sales_channel", T.StringType())]
    ),
    "trade": T.StructType([
        T.StructField(c, T.IntegerType() if c.endswith("_id") else T.StringType())
        for c in ["trade_id", "trade_name", "trade_group", "trade_parent_group", "booking_country_id",
                  "booking_country", "selling_country_id", "selling_country"]
    ]),
}


#: Spaces are data (padded account names), so neither side trims them.
CSV_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_table(spark: SparkSession, tables: str, name: str, fmt: str = "parquet", **options) -> DataFrame:
    """Read a stored table by name (Parquet by default; any batch format works).

    Tables with a declared schema are read with it; others infer theirs.  A
    table with a manifest is read as the manifest says, ingested batches included.
    """
    state = store.manifest(spark, tables, name) if fmt == "parquet" else None
    if state is not None and name in REQUEST_TABLES:
        return store.live_rows(spark, tables, name, declared_schema(name), HOUR_COLUMN)
    if state is not None:
        return _dimension(spark, state, name)
    reader = spark.read.format(fmt).options(**options)
    schema = declared_schema(name) if fmt == "parquet" else None
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(table_path(tables, name, fmt))


def _dimension(spark: SparkSession, state: dict, name: str) -> DataFrame:
    """A dimension from the header CSV files or Parquet table that its manifest names."""
    reader = spark.read.schema(DIMENSION_SCHEMAS[name])
    return reader.options(**CSV_OPTIONS).csv(state["base"]) if state["format"] == "csv" else reader.parquet(state["base"])


def table_exists(spark: SparkSession, tables: str, name: str) -> bool:
    return store.manifest(spark, tables, name) is not None or files.exists(spark, table_path(tables, name))


def key_of(name: str) -> list[str]:
    return REQUEST_TABLES[name]


def latest_rows(df: DataFrame, keys: Iterable[str], order: str = "ingest_seq") -> DataFrame:
    """Current state of a keyed table: the highest-``order`` row per key.

    Rows equal in ``order`` are copies, so any of them may win.  Spark plans the
    ``row_number() = 1`` filter as a window group limit that also runs before
    the shuffle, so repeated keys collapse map-side and a hot key does not
    ship all its versions to one task.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn("_version", F.row_number().over(w)).where(F.col("_version") == 1).drop("_version")


#: Rows that stand for a whole table when its crowded keys are looked for, and those of them that make a key crowded.
SAMPLE_ROWS = 100_000
CROWDED_ROWS = 100


def crowded_keys(df: DataFrame, keys: list[str]) -> list[int]:
    """Hashes of the keys with about a thousandth of all rows or more, so there are never many."""
    fraction = min(1.0, SAMPLE_ROWS / max(df.count(), 1))
    sample = df.select(F.xxhash64(*keys).alias("key")).sample(fraction, seed=1)
    return [row["key"] for row in sample.groupBy("key").count().where(F.col("count") >= CROWDED_ROWS).collect()]


def latest_rows_in_ranges(df: DataFrame, keys: Iterable[str], order: str = "ingest_seq") -> DataFrame:
    """:func:`latest_rows` with each partition holding one range of the keys, for writers of ordered files.

    Whole rows are shuffled once: all versions of a key lie in one range, so they
    are resolved where the range is written.  Keys with very many versions are
    resolved before, since their versions would all meet in one task.
    """
    keys = list(keys)
    crowded = crowded_keys(df, keys)
    if crowded:
        is_crowded = F.xxhash64(*keys).isin(crowded)
        df = df.where(~is_crowded).unionByName(latest_rows(df.where(is_crowded), keys, order))
    return latest_rows(df.repartitionByRange(*keys), keys, order)


def second_slice(df: DataFrame, lo: int, hi: int, column: str = "query_second") -> DataFrame:
    """Keep rows whose event second lies in ``[lo, hi]`` (both ends included).

    The predicate reaches the Parquet scan as a pushed filter; when the table
    is partitioned by event hour the matching hour predicate prunes files too.
    """
    out = df.where(F.col(column).between(F.lit(lo), F.lit(hi)))
    if HOUR_COLUMN in df.columns:
        out = out.where(F.col(HOUR_COLUMN).between(F.lit(lo // 3600), F.lit(hi // 3600)))
    return out


def current_table(
    spark: SparkSession,
    tables: str,
    name: str,
    columns: Iterable[str] | None = None,
    window: tuple[int, int] | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
    latest: Callable[..., DataFrame] = latest_rows,
) -> DataFrame:
    """Read a request table's current state, optionally sliced and pruned.

    Slicing happens before key resolution; this is exact because the event
    second is part of every key.  Pruning to ``columns`` before resolution is
    exact too, since the winning row is chosen by key and ``ingest_seq`` only.
    ``latest`` resolves the keys.
    """
    df = read_table(spark, tables, name, fmt, **(options or {}))
    keys = key_of(name)
    if window is not None:
        df = second_slice(df, *window)
    if columns is not None:
        wanted = list(dict.fromkeys([*keys, *columns, "ingest_seq"]))
        df = df.select(*wanted)
    return latest(df.drop(HOUR_COLUMN), keys)


def path_exists(spark: SparkSession, path: str) -> bool:
    return files.exists(spark, path)


def merged_table(
    spark: SparkSession, tables: str | None, deltas: str, name: str, window: tuple[int, int] | None = None,
    latest: Callable[..., DataFrame] = latest_rows,
) -> DataFrame:
    """A request table's current state: stored rows plus written delta batches, latest per key.

    Deltas live in ``<deltas>/<name>/batch=<id>/event_hour=<h>``; a ``window``
    of event seconds prunes them by hour and the stored rows by pushed
    filters.  A table with no stored rows is made of its deltas alone.
    Returned columns are the stored table's.  ``latest`` resolves the keys.
    """
    parts = []
    if path_exists(spark, f"{deltas}/{name}"):
        # Declared, since a queue without a storable message leaves no file to infer the columns from.
        schema = declared_schema(name).add("batch", T.LongType()).add(HOUR_COLUMN, T.LongType())
        delta = spark.read.schema(schema).parquet(f"{deltas}/{name}")
        if window is not None:
            delta = second_slice(delta, *window)
        parts.append(delta.drop("batch", HOUR_COLUMN))
    if tables is not None and path_exists(spark, table_path(tables, name)):
        stored = read_table(spark, tables, name).drop(HOUR_COLUMN)
        parts.append(second_slice(stored, *window) if window is not None else stored)
    if not parts:
        raise ValueError(f"no rows for {name}")
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    return latest(rows, key_of(name))
