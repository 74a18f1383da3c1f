"""Dimension tables: brand, sales channel and trade (customer account).

Brand and sales channel are seeded lists that never grow.  The trade table
grows with the number of accounts, not with traffic.  Joins broadcast a
dimension only after checking its row count against a bound, and fall back to
a shuffle join beyond it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotelpulse.sources.tables import read_table

#: Largest dimension, in rows, that joins broadcast.
BROADCAST_ROW_LIMIT = 2_000_000

TRADE_COLUMNS = [
    "trade_id", "trade_name", "trade_group", "trade_parent_group",
    "booking_country_id", "booking_country", "selling_country_id", "selling_country",
]


_SIZE_CHECKS: dict[tuple[str, str], bool] = {}


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, name: str | None = None) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows.

    Beyond the bound the frame is returned unchanged and Spark plans a shuffle
    join (adaptive execution may still pick a broadcast from runtime sizes).
    With ``name`` the check runs once per application and table, since
    dimensions grow with accounts, not with traffic.
    """
    key = (df.sparkSession.sparkContext.applicationId, name) if name else None
    if key is not None and key in _SIZE_CHECKS:
        small = _SIZE_CHECKS[key]
    else:
        small = df.limit(max_rows + 1).count() <= max_rows
        if key is not None:
            _SIZE_CHECKS[key] = small
    return F.broadcast(df) if small else df


@dataclass(frozen=True)
class Dimensions:
    brand: DataFrame
    sales_channel: DataFrame
    trade: DataFrame


def load_dimensions(spark: SparkSession, tables: str, trade: DataFrame | None = None) -> Dimensions:
    """Read the three dimensions, with only the columns enrichment uses.

    ``trade`` may be supplied, e.g. the one-row-per-account table from
    :func:`hotelpulse.operators.dimensions.dedup_trade`.
    """
    brand = read_table(spark, tables, "brand").select("brand_id", "brand_name")
    channel = read_table(spark, tables, "sales_channel").select("sales_channel_id", "sales_channel")
    trade_given = trade is not None
    if trade is None:
        trade = read_table(spark, tables, "trade")
    trade = trade.select("trade_id", "trade_name", "trade_group", "trade_parent_group")
    if trade_given:
        trade_checked = bounded_broadcast(trade)
    else:
        trade_checked = bounded_broadcast(trade, name=f"{tables}/trade")
    return Dimensions(
        bounded_broadcast(brand, name=f"{tables}/brand"),
        bounded_broadcast(channel, name=f"{tables}/sales_channel"),
        trade_checked,
    )
