"""A live tables folder: what ingest and compaction write is what every job reads.

Each table has a manifest that names its base (a stored Parquet table, an earlier compaction, or
CSV files of a dimension) and the ingest batches already folded into it.  The table's rows are
the base and all complete batches that are not folded yet.  Compaction writes a new base, then
the next manifest, which appears under its final name at once: readers see the old state or the
new one, and both hold the same rows.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from hotelpulse.sources import files

MANIFESTS = "manifest"


def manifest(spark: SparkSession, tables: str, name: str) -> dict | None:
    """The newest manifest of a table; None for a table without one."""
    folder = f"{tables.rstrip('/')}/{name}/{MANIFESTS}"
    numbers = [int(n) for n in files.children(spark, folder) if n.isdigit()]
    return json.loads(files.read_text(spark, f"{folder}/{max(numbers):08d}")) if numbers else None


def switch(spark: SparkSession, tables: str, name: str, base: str | None, folded: list[int], fmt: str = "parquet") -> None:
    """Make ``base``, which holds the ``folded`` batches, the table's base from now on."""
    folder = f"{tables.rstrip('/')}/{name}/{MANIFESTS}"
    number = max((int(n) for n in files.children(spark, folder) if n.isdigit()), default=0) + 1
    files.write_text(spark, f"{folder}/{number:08d}", json.dumps({"base": base, "format": fmt, "folded": sorted(folded)}))


def complete_batches(spark: SparkSession, tables: str, name: str) -> list[int]:
    root = f"{tables.rstrip('/')}/{name}"
    found = [n for n in files.children(spark, root) if n.startswith("batch=")]
    return sorted(int(n[6:]) for n in found if files.exists(spark, f"{root}/{n}/_SUCCESS"))


def live_rows(spark: SparkSession, tables: str, name: str, schema: StructType, hour: str) -> DataFrame:
    """All stored versions of a table with a manifest, with the event hour that its folders are named by.

    A base without hour folders gets its hour from the event second, so slices prune what they can.
    """
    state = manifest(spark, tables, name)
    root = f"{tables.rstrip('/')}/{name}"
    with_hour = StructType([*schema.fields]).add(hour, LongType())
    pending = [b for b in complete_batches(spark, tables, name) if b not in set(state["folded"])]
    parts = [spark.read.schema(with_hour).parquet(f"{root}/batch={b}") for b in pending]
    if state["base"] is not None:
        if state["base"].startswith(f"{root}/"):
            parts.insert(0, spark.read.schema(with_hour).parquet(state["base"]))
        else:
            stored = spark.read.schema(schema).parquet(state["base"])
            parts.insert(0, stored.withColumn(hour, F.floor(F.col("query_second") / F.lit(3600)).cast("long")))
    if not parts:
        return spark.createDataFrame([], with_hour)
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows
