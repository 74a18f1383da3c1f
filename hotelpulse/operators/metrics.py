"""Metric aggregates over enriched requests.

Counts, success and error counts and latency statistics per window and label
group.  All aggregates here are algebraic or sketch-based (``percentile_approx``
merges digests), so Spark combines them map-side before the shuffle and a hot
group never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotelpulse.functions.labels import error_flag, fill_null_text
from hotelpulse.functions.time import latency_seconds
from hotelpulse.operators.enrich import LABELS

K7 = ["time", *LABELS]
#: Supplier booking groups: no time.
KS = ["source", "xml_booking_login", "trade_name", "brand_name", "sales_channel"]
#: Supplier search groups.
K_SUPPLIER_SEARCH = [
    "time", "source", "brand_name", "trade_name", "trade_group", "trade_parent_group", "xml_booking_login",
]
KC = ["login", "property_code", "cmi_query_type"]

#: Relative accuracy of approximate percentiles: within 0.001n ranks needs at
#: least 1,000; Spark's default of 10,000 gives 0.0001n.
PERCENTILE_ACCURACY = 10_000


def approx_percentile(c: str, p):
    return F.percentile_approx(F.col(c), p, PERCENTILE_ACCURACY)


def request_count(enriched: DataFrame, name: str, fill: str = "stub") -> DataFrame:
    """Rows per window and label group."""
    out = enriched.groupBy(*K7).agg(F.count(F.lit(1)).alias(name))
    return fill_null_text(out, LABELS, fill)


def succeeded(corrected: bool = False) -> Column:
    """A request's success: any non-NULL flag, or with ``corrected`` a flag reading ``true``."""
    if corrected:
        return F.trim(F.lower(F.col("success"))) == "true"
    return F.col("success").isNotNull()


def errored(corrected: bool = False) -> Column:
    """A request's error: any non-NULL stack trace, or with ``corrected`` a non-empty one."""
    if corrected:
        return F.col("error_stack_trace").isNotNull() & (F.col("error_stack_trace") != "")
    return F.col("error_stack_trace").isNotNull()


def counted(enriched: DataFrame, condition: Column, name: str, fill: str = "stub") -> DataFrame:
    """Rows meeting ``condition``, per group; groups with none emit no row."""
    out = enriched.where(condition).groupBy(*K7).agg(F.count(F.lit(1)).alias(name))
    return fill_null_text(out, LABELS, fill)


def non_null_count(enriched: DataFrame, column: str, name: str, fill: str = "stub") -> DataFrame:
    """Rows whose ``column`` is not NULL, per group; groups with none emit no row."""
    return counted(enriched, F.col(column).isNotNull(), name, fill)


def response_time(enriched: DataFrame, null_fill: int | None = None, fill: str = "stub") -> DataFrame:
    """Exact min and max, approximate median latency per group.

    ``null_fill`` replaces the statistics of groups with no readable latency.
    """
    out = enriched.groupBy(*K7).agg(
        F.min("response_time_ms").alias("min_response_time_ms"),
        F.max("response_time_ms").alias("max_response_time_ms"),
        approx_percentile("response_time_ms", 0.5).cast("double").alias("perc_response_time_ms"),
    )
    if null_fill is not None:
        out = out.na.fill(null_fill, subset=["min_response_time_ms", "max_response_time_ms"]).na.fill(
            float(null_fill), subset=["perc_response_time_ms"]
        )
    return fill_null_text(out, LABELS, fill)


def family_measures(enriched: DataFrame, corrected: bool = False) -> DataFrame:
    """All four measures of a request family in one aggregate.

    Used by the monitoring runs, which would otherwise scan and join the same
    slice four times.  Label NULLs are left for the caller to fill.
    """
    return enriched.groupBy(*K7).agg(
        F.count(F.lit(1)).alias("request_count"),
        F.count(F.when(succeeded(corrected), F.lit(1))).alias("success_count"),
        F.count(F.when(errored(corrected), F.lit(1))).alias("errors_count"),
        F.min("response_time_ms").alias("min_response_time_ms"),
        F.max("response_time_ms").alias("max_response_time_ms"),
        approx_percentile("response_time_ms", 0.5).cast("double").alias("perc_response_time_ms"),
    )


def supplier_search_stats(joined: DataFrame, corrected: bool = False) -> DataFrame:
    """Per window, supplier and client group: fan-out counts, latency and property counts.

    By default latency and success are the parent search's and every row
    counts as an error; ``corrected`` uses the call's own latency and outcome
    and counts only calls with an error message.
    """
    if corrected:
        latency = latency_seconds("call_start_utc_timestamp", "call_end_utc_timestamp")
        success = F.count(F.when(F.lower(F.col("call_success")) == "true", F.lit(1)))
        errors = F.count(
            F.when(F.col("call_error_message").isNotNull() & (F.col("call_error_message") != ""), F.lit(1))
        )
    else:
        latency = latency_seconds("start_utc_timestamp", "end_utc_timestamp")
        success = F.count("success")
        # The flag is 0 or 1, never NULL, so counting it counts every row.
        errors = F.count(error_flag("error_message"))
    df = joined.withColumn("_latency", latency)
    out = df.groupBy(*K_SUPPLIER_SEARCH).agg(
        F.count(F.lit(1)).alias("client_search_number"),
        F.min("_latency").alias("min_response_time"),
        F.max("_latency").alias("max_response_time"),
        F.avg("_latency").alias("avg_response_time"),
        F.sum(F.col("timeout").cast("bigint")).alias("search_timeout_number"),
        F.min("property_count").alias("min_property_number"),
        F.avg("property_count").alias("avg_property_number"),
        F.max("property_count").alias("max_property_number"),
        success.alias("success_number"),
        errors.alias("error_number"),
        F.sum(F.col("request_count").cast("bigint")).alias("search_number"),
    )
    return fill_null_text(out, [c for c in K_SUPPLIER_SEARCH if c not in ("time", "source")], "stub")


def supplier_booking_stats(joined: DataFrame, count_name: str, corrected: bool = False) -> DataFrame:
    """Per supplier and client group: numeric success sum, proxied count, latency percentiles.

    With ``corrected``, the count is of calls (proxied or not) and
    ``success_rate`` is the share of calls whose flag reads ``true``.
    """
    if corrected:
        rate = F.avg(F.when(F.trim(F.lower(F.col("success"))) == "true", F.lit(1.0)).otherwise(F.lit(0.0)))
        count = F.count(F.lit(1))
    else:
        rate = F.sum(F.expr("try_cast(success AS DOUBLE)"))
        count = F.count("query_uuid")
    out = joined.groupBy(*KS).agg(
        rate.alias("success_rate"),
        count.alias(count_name),
        approx_percentile("process_time_ms", [0.5, 0.95, 0.99]).alias("_p"),
    )
    out = out.select(
        *KS, "success_rate", count_name,
        F.col("_p")[0].cast("double").alias("processing_time_ms_50"),
        F.col("_p")[1].cast("double").alias("processing_time_ms_95"),
        F.col("_p")[2].cast("double").alias("processing_time_ms_99"),
    )
    return fill_null_text(out, [c for c in KS if c != "source"], "stub")


def cmi_count(cmi: DataFrame, fill: str | None = "stub") -> DataFrame:
    """Calls per minute and (login, property code, type)."""
    out = cmi.where(F.col("time").isNotNull()).groupBy("time", *KC).agg(F.count(F.lit(1)).alias("cmi_count"))
    return fill_null_text(out, ["login", "property_code"], fill) if fill else out


def cmi_success_count(cmi: DataFrame, fill: str | None = "stub") -> DataFrame:
    """Calls with a non-NULL success flag per (login, property code, type)."""
    out = cmi.where(F.col("success").isNotNull()).groupBy(*KC).agg(F.count(F.lit(1)).alias("cmi_success_count"))
    return fill_null_text(out, ["login", "property_code"], fill) if fill else out


def cmi_response_time(cmi: DataFrame, min_max: str, median: str, fill: str | None = "stub") -> DataFrame:
    """Exact min and max of ``min_max``, approximate median of ``median``."""
    out = cmi.groupBy(*KC).agg(
        F.min(min_max).alias("min_response_time_ms"),
        F.max(min_max).alias("max_response_time_ms"),
        approx_percentile(median, 0.5).cast("double").alias("perc_response_time_ms"),
    )
    return fill_null_text(out, ["login", "property_code"], fill) if fill else out
