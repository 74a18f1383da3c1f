"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hotelpulse.session import run_dir, work_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` computed once and stored in the cluster's shared checkpoint folder, safe from lost executors."""
    work_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """`df` computed once, written to a table in the cluster's shared folder and read from there.

    For operators that join their own results again and again.  A checkpoint keeps the size that was estimated for its
    plan, and a join multiplies the sizes of both sides, so the number gets longer with every round.  A table has the
    size of its files.  The shuffle files of `df` go as soon as it is written; the table stays in the folder.
    """
    spark = df.sparkSession
    path = run_dir(spark, "corpus_tables")
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
