"""Dimension jobs: CSV scan, keyed load and trade de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hotelpulse.operators.dimensions import (
    BRAND_SCHEMA,
    CSV_FILES,
    SALES_CHANNEL_SCHEMA,
    TRADE_SCHEMA,
    by_position,
    dedup_trade,
    latest_line_per_key,
    read_dimension_csv,
    write_dimension_csv,
)
from hotelpulse.session import run_dir
from hotelpulse.sources.tables import read_table


def read_dimension_files(spark: SparkSession, folder: str, infer_schema: bool = False) -> dict[str, DataFrame]:
    """Brand, sales channel and trade from the header CSV files in ``folder``, by table name."""
    return {name: read_dimension_csv(spark, f"{folder}/{file}", name, infer_schema) for name, file in CSV_FILES.items()}


def csv_dimension_scan(spark: SparkSession, tables: str, folder: str | None = None,
                       infer_schema: bool = False) -> DataFrame:
    """Write the three dimensions as header CSV files, then read them back; returns trade.

    ``folder`` receives ``brand.csv``, ``trade.csv`` and ``saleschannel.csv``
    (a fresh folder under the checkpoint folder by default).
    """
    folder = folder or run_dir(spark, "dimension_csv")
    for name, file in CSV_FILES.items():
        write_dimension_csv(read_table(spark, tables, name), f"{folder}/{file}")
    return read_dimension_files(spark, folder, infer_schema)["trade"]


def dimension_load(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Load brand, sales channel and trade as keyed tables; returns the loaded trade table.

    Columns bind by position.  Trade is keyed on (account, booking country,
    selling country); when lines share a key the last one in file order wins.
    """
    folder = folder or run_dir(spark, "dimensions")
    loads = {
        "brand": (BRAND_SCHEMA, ["brand_id"]),
        "sales_channel": (SALES_CHANNEL_SCHEMA, ["sales_channel_id"]),
        "trade": (TRADE_SCHEMA, ["trade_id", "booking_country_id", "selling_country_id"]),
    }
    for name, (schema, key) in loads.items():
        rows = latest_line_per_key(by_position(read_table(spark, tables, name), schema), key)
        rows.write.mode("overwrite").parquet(f"{folder}/{name}")
    return spark.read.parquet(f"{folder}/trade")


def trade_dimension_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """The trade dimension with one row per account."""
    return dedup_trade(read_table(spark, tables, "trade"))


TRADE_DIMENSION_DEDUP_SQL = """
    SELECT trade_id, trade_name, trade_group, trade_parent_group, booking_country_id, booking_country,
           selling_country_id, selling_country
    FROM trade
    QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY booking_country_id, selling_country_id,
        trade_name ASC NULLS FIRST, trade_group ASC NULLS FIRST,
        trade_parent_group ASC NULLS FIRST, booking_country ASC NULLS FIRST,
        selling_country ASC NULLS FIRST) = 1"""

# Empty text and NULL both travel as an empty CSV field, so both read back as NULL.
CSV_DIMENSION_SCAN_SQL = """
    SELECT trade_id, nullif(trade_name, '') AS trade_name, nullif(trade_group, '') AS trade_group,
           nullif(trade_parent_group, '') AS trade_parent_group, booking_country_id,
           nullif(booking_country, '') AS booking_country, selling_country_id,
           nullif(selling_country, '') AS selling_country
    FROM trade"""
