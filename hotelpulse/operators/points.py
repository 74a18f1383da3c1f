"""Time-series points: measurement, time, tags and integer/float fields.

A metric row becomes one point.  Tags are the row's group columns as text,
NULL tags left out; integer fields are truncated toward zero to 64 bits; NULL
fields are left out and a point without fields is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINT_SCHEMA = T.StructType([
    T.StructField("measurement", T.StringType(), False),
    T.StructField("time", T.TimestampType(), True),
    T.StructField("tags", T.MapType(T.StringType(), T.StringType()), False),
    T.StructField("int_fields", T.MapType(T.StringType(), T.LongType()), False),
    T.StructField("float_fields", T.MapType(T.StringType(), T.DoubleType()), False),
])


def _field_map(fields: dict[str, Column], spark_type: str) -> Column:
    if not fields:
        return F.create_map().cast(f"map<string,{spark_type}>")
    pairs = []
    for name, value in fields.items():
        pairs += [F.lit(name), value.cast(spark_type)]
    return F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())


def _tag_map(tags: list[str | tuple[str, Column]]) -> Column:
    pairs = []
    for tag in tags:
        name, value = (tag, F.col(tag)) if isinstance(tag, str) else tag
        pairs += [F.lit(name), value.cast("string")]
    return F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())


def point(
    measurement: str,
    tags: list[str | tuple[str, Column]],
    int_fields: dict[str, Column],
    float_fields: dict[str, Column],
    time: Column,
) -> Column:
    """One point as a struct column, for building several points from one row."""
    return F.struct(
        F.lit(measurement).alias("measurement"),
        time.alias("time"),
        _tag_map(tags).alias("tags"),
        _field_map(int_fields, "bigint").alias("int_fields"),
        _field_map(float_fields, "double").alias("float_fields"),
    )


def explode_points(rows: DataFrame, points: list[Column]) -> DataFrame:
    """Each row becomes the given points; points without fields are dropped.

    Deriving several measurements from one aggregate this way keeps a single
    plan: the aggregate is computed once rather than once per measurement.
    """
    out = rows.select(F.explode(F.array(*points)).alias("p")).select("p.*")
    return out.where((F.size("int_fields") + F.size("float_fields")) > 0)


def to_points(
    rows: DataFrame,
    measurement: str,
    tags: list[str | tuple[str, Column]],
    int_fields: dict[str, Column],
    float_fields: dict[str, Column],
    time: Column,
) -> DataFrame:
    """Reshape metric rows into points of one measurement."""
    return explode_points(rows, [point(measurement, tags, int_fields, float_fields, time)])


def _escape(c: Column) -> Column:
    return F.regexp_replace(c, r"([ ,=])", r"\\$1")


def line_protocol(points: DataFrame) -> DataFrame:
    """One line-protocol text line per point (column ``line``).

    ``measurement[,tag=value...] field=value[,...] time``: tags sorted by key
    with empty values omitted, fields sorted by key, integers suffixed ``i``,
    time in epoch nanoseconds; commas, spaces and ``=`` in the measurement and
    tags are escaped with a backslash.
    """
    tags = F.array_sort(F.map_entries(F.map_filter("tags", lambda k, v: v != F.lit(""))))
    tag_text = F.array_join(
        F.transform(tags, lambda e: F.concat(F.lit(","), _escape(e["key"]), F.lit("="), _escape(e["value"]))), ""
    )
    ints = F.transform(
        F.map_entries("int_fields"),
        lambda e: F.struct(e["key"].alias("key"), F.concat(e["value"].cast("string"), F.lit("i")).alias("value")),
    )
    floats = F.transform(
        F.map_entries("float_fields"),
        lambda e: F.struct(e["key"].alias("key"), e["value"].cast("string").alias("value")),
    )
    fields = F.array_sort(F.concat(ints, floats))
    field_text = F.array_join(F.transform(fields, lambda e: F.concat(e["key"], F.lit("="), e["value"])), ",")
    nanos = (F.unix_micros("time") * F.lit(1000)).cast("string")
    line = F.concat(_escape(F.col("measurement")), tag_text, F.lit(" "), field_text, F.lit(" "), nanos)
    return points.where((F.size("int_fields") + F.size("float_fields")) > 0).select(line.alias("line"))
