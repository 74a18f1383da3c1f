"""Small request tables written by tests, with the stored tables' schemas."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import SparkSession

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def utc(second: int, fraction: str = "") -> str:
    """UTC text of an epoch second, with an optional fraction such as ``.900``."""
    return (EPOCH + dt.timedelta(seconds=second)).strftime("%Y-%m-%d %H:%M:%S") + fraction


def _row(schema, values: dict):
    def fill(field_type, value):
        from pyspark.sql import types as T

        if value is None:
            return None
        if isinstance(field_type, T.StructType):
            return tuple(fill(f.dataType, value.get(f.name)) for f in field_type.fields)
        if isinstance(field_type, T.ArrayType):
            return [fill(field_type.elementType, v) for v in value]
        return value

    return tuple(fill(f.dataType, values.get(f.name)) for f in schema.fields)


def write_tables(spark: SparkSession, schema_dir: str, tables: dict[str, list[dict]]) -> str:
    """Write each named table from dicts (missing fields NULL); return the folder."""
    folder = tempfile.mkdtemp(prefix="hotelpulse-cases-")
    for name, rows in tables.items():
        schema = spark.read.parquet(os.path.join(schema_dir, f"{name}.parquet")).schema
        df = spark.createDataFrame([_row(schema, r) for r in rows], schema)
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


DIMENSIONS = {
    "brand": [{"brand_id": 1, "brand_name": "Brand One"}],
    "sales_channel": [{"sales_channel_id": 1, "sales_channel": "Web"}],
    "trade": [{"trade_id": 10, "trade_name": "Acct", "trade_group": "G", "trade_parent_group": "P",
               "booking_country_id": 1, "selling_country_id": 1}],
}
