"""Keyed tables on Parquet: a write replaces the stored rows of equal key.

The table is partitioned by a column derived from the key (e.g. the event
hour), so every key lives in one partition.  A write merges the new rows with
the stored rows of the partitions it touches, drops stored rows whose key is
written again (keys compare NULL-safely), and overwrites only those
partitions.  The merged rows are checkpointed first, so the overwrite never
reads files it is replacing, and a lost executor recomputes from the
checkpoint rather than from a half-written table.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hotelpulse.session import work_dir
from hotelpulse.sources import files


def _exists(spark: SparkSession, path: str, partition_name: str) -> bool:
    """Whether the table holds any partition yet (dynamic overwrites leave no root marker)."""
    return any(name.startswith(f"{partition_name}=") for name in files.children(spark, path))


def one_row_per_key(rows: DataFrame, key: list[str]) -> DataFrame:
    """Keep one row per key within a write, deterministically (smallest other values first).

    Rows of one write can share a key when a conversion to the table's column
    types maps different values to one (e.g. two unreadable dates to NULL).
    """
    others = [c for c in rows.columns if c not in key]
    w = Window.partitionBy(*key).orderBy(*[F.col(c).asc_nulls_first() for c in others])
    return rows.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def upsert(
    new_rows: DataFrame, path: str, key: list[str], partition_name: str, partition_value: Column
) -> DataFrame:
    """Write ``new_rows`` into the keyed table at ``path``, replacing equal keys; return them as written.

    The new rows are computed once.  A NULL partition is a partition like any other.
    """
    spark = new_rows.sparkSession
    work_dir(spark)
    new = one_row_per_key(new_rows, key).withColumn(partition_name, partition_value).checkpoint(eager=True)
    if _exists(spark, path, partition_name):
        stored = spark.read.parquet(path)
        touched = new.select(F.col(partition_name).alias("touched")).distinct()
        stored = stored.join(touched, F.col(partition_name).eqNullSafe(F.col("touched")), "left_semi")
        n = new.select(*key).alias("n")
        s = stored.alias("s")
        same_key = functools.reduce(lambda a, b: a & b, [F.col(f"s.{k}").eqNullSafe(F.col(f"n.{k}")) for k in key])
        kept = s.join(n, same_key, "left_anti").select(*new.columns)
        merged = kept.unionByName(new).checkpoint(eager=True)
    else:
        merged = new
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_name)
        .parquet(path)
    )
    return new.drop(partition_name)


def read_keyed(spark: SparkSession, path: str, partition_name: str, schema: StructType | None = None) -> DataFrame:
    """The stored rows.  With ``schema``, a table that never got a row reads as empty."""
    if schema is not None and not _exists(spark, path, partition_name):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop(partition_name)
