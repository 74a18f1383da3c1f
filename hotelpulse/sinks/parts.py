"""Tables whose parts (e.g. hours) are replaced as a whole, emptied parts included.

Every write adds a version: first its rows, then one small file that lists the parts it
replaces.  Readers take each part from the newest listed version, so they see a write
completely or not at all, and a part listed without rows is gone.  Nothing is deleted;
files of replaced versions may be removed once no reader uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from hotelpulse.sources import files

VERSION = "version"


def _replaced(spark: SparkSession, path: str) -> DataFrame | None:
    if not files.children(spark, f"{path}/parts"):
        return None
    return spark.read.parquet(f"{path}/parts")


def last_marks(spark: SparkSession, path: str) -> dict[str, int]:
    """The marks stored with the newest write; empty before the first."""
    replaced = _replaced(spark, path)
    if replaced is None:
        return {}
    row = replaced.orderBy(F.desc(VERSION)).select(VERSION, "marks").first()
    return {VERSION: row[VERSION], **row["marks"]}


def replace_parts(rows: DataFrame, path: str, column: str, parts: list[int], marks: dict[str, int]) -> None:
    """Replace the listed parts by ``rows``, whose ``column`` names their part.

    ``parts`` holds one number per part.  ``marks`` are kept with the write for the next run.
    """
    spark = rows.sparkSession
    version = last_marks(spark, path).get(VERSION, 0) + 1
    rows.write.mode("overwrite").partitionBy(column).parquet(f"{path}/rows/{VERSION}={version}")
    listed = spark.createDataFrame([(part, marks) for part in [None, *parts]], "part long, marks map<string,long>")
    listed.coalesce(1).write.mode("overwrite").parquet(f"{path}/parts/{VERSION}={version}")


def read_parts(spark: SparkSession, path: str, column: str, schema: StructType) -> DataFrame:
    """The table's rows, each part from the write that replaced it last."""
    replaced = _replaced(spark, path)
    if replaced is None:
        return spark.createDataFrame([], schema)
    newest = replaced.where("part IS NOT NULL").groupBy(F.col("part").alias(column)).agg(F.max(VERSION).cast("long").alias(VERSION))
    stored = StructType([*schema.fields]).add(VERSION, LongType()).add(column, LongType())
    rows = spark.read.schema(stored).parquet(f"{path}/rows")
    return rows.join(F.broadcast(newest), [column, VERSION]).select(*schema.names)  # one row per hour of history
