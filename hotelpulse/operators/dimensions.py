"""Dimension maintenance: CSV round trips, keyed loads and the one-row-per-account trade table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hotelpulse.sources.dimensions import TRADE_COLUMNS
from hotelpulse.sources.tables import CSV_OPTIONS

BRAND_SCHEMA = T.StructType([T.StructField("brand_id", T.IntegerType()), T.StructField("brand_name", T.StringType())])
SALES_CHANNEL_SCHEMA = T.StructType(
    [T.StructField("sales_channel_id", T.IntegerType()), T.StructField("sales_channel", T.StringType())]
)
TRADE_SCHEMA = T.StructType([
    T.StructField(c, T.IntegerType() if c.endswith("_id") else T.StringType()) for c in TRADE_COLUMNS
])
CSV_FILES = {"brand": "brand.csv", "trade": "trade.csv", "sales_channel": "saleschannel.csv"}
SCHEMAS = {"brand": BRAND_SCHEMA, "trade": TRADE_SCHEMA, "sales_channel": SALES_CHANNEL_SCHEMA}


def write_dimension_csv(df: DataFrame, path: str) -> None:
    """Write a dimension as header CSV; NULL and empty text both become an empty field."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("emptyValue", "").csv(path)


def read_dimension_csv(spark: SparkSession, path: str, name: str, infer_schema: bool = False) -> DataFrame:
    """Read a header CSV dimension by column name: declared types, or inferred on request."""
    reader = spark.read.options(**CSV_OPTIONS)
    if infer_schema:
        return reader.option("inferSchema", "true").csv(path)
    schema = SCHEMAS[name]
    return reader.option("enforceSchema", "false").schema(schema).csv(path)


def latest_line_per_key(df: DataFrame, key: list[str]) -> DataFrame:
    """One row per key: the last line in file order (file path, then row position)."""
    ordered = df.withColumn("_file", F.col("_metadata.file_path")).withColumn("_row", F.col("_metadata.row_index"))
    w = Window.partitionBy(*key).orderBy(F.col("_file").desc(), F.col("_row").desc())
    return ordered.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n", "_file", "_row")


def by_position(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind a load file's columns by position to the declared names and types."""
    return df.select(*[F.col(df.columns[i]).cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])


def dedup_trade(trade: DataFrame) -> DataFrame:
    """One row per ``trade_id``: lowest booking then selling country, then smallest other columns.

    Remaining ties go to the row whose other columns, in column order, are
    smallest in binary text order with NULL first, so the choice is
    deterministic.
    """
    order = [F.col("booking_country_id").asc(), F.col("selling_country_id").asc()] + [
        F.col(c).asc_nulls_first() for c in TRADE_COLUMNS if c not in ("trade_id", "booking_country_id",
                                                                         "selling_country_id")
    ]
    w = Window.partitionBy("trade_id").orderBy(*order)
    return trade.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n").select(*TRADE_COLUMNS)
