"""Monitoring runs: one ``as_of``, all measurements of a request family, as points.

Each run computes its family's aggregates once (one scan, one join, one
shuffle), splits the result into measurements and returns the points.  The
points are stored once (a points table beside line-protocol files by
default, or a checkpoint for other sinks) and sent to the sink (any object
with ``send(points, run_key)``), so sending and returning do not recompute
the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotelpulse.operators import metrics
from hotelpulse.operators.enrich import BOOK, LABELS, PRE_BOOK, SEARCH, Family
from hotelpulse.operators.points import explode_points, point, to_points
from hotelpulse.plans import cmi as cmi_plans
from hotelpulse.plans import suppliers
from hotelpulse.plans.requests import enriched_slice, resolve_as_of
from hotelpulse.session import run_dir, work_dir
from hotelpulse.sinks.points import LineProtocolFiles


def _ts(epoch: int) -> Column:
    return F.timestamp_seconds(F.lit(epoch))


#: ``sink`` default of the runs: line-protocol files in a fresh folder under
#: the session's checkpoint folder.  Pass ``sink=None`` to only compute points.
DEFAULT_SINK = "files"


def _deliver(points: DataFrame, sink, as_of: int) -> DataFrame:
    """Send the points, computed once for sending and returning.

    A sink that keeps a points table stores them there (overwritten when the
    same ``as_of`` runs again); otherwise they are checkpointed in the
    session's shared checkpoint folder.
    """
    if sink is None:
        return points
    spark = points.sparkSession
    if sink == DEFAULT_SINK:
        sink = LineProtocolFiles(run_dir(spark, "points"))
    run_key = f"as_of={as_of}"
    if hasattr(sink, "keep"):
        points = sink.keep(points, run_key)
    else:
        work_dir(spark)  # checkpointing needs the shared folder
        points = points.checkpoint(eager=True)
    sink.send(points, run_key)
    return points


def family_points(enriched: DataFrame, prefix: str, count_field: str, count_fill: str,
                  abs_min: bool, null_latency: int | None, corrected: bool = False) -> DataFrame:
    """Count, success, error and latency points of one request family, from one aggregate.

    A group with no successes (or no errors) has a NULL field there, so that
    point has no fields and is dropped, as the filtered count has no row.
    """
    m = metrics.family_measures(enriched, corrected)
    time = F.col("time")

    def labels(fill: str) -> list[tuple[str, Column]]:
        return [(c, F.coalesce(F.col(c), F.lit(fill))) for c in LABELS]

    def positive(c: str) -> Column:
        return F.when(F.col(c) > 0, F.col(c))

    mn, mx, md = F.col("min_response_time_ms"), F.col("max_response_time_ms"), F.col("perc_response_time_ms")
    if null_latency is not None:
        mn, mx = F.coalesce(mn, F.lit(null_latency)), F.coalesce(mx, F.lit(null_latency))
        md = F.coalesce(md, F.lit(float(null_latency)))
    if abs_min:
        mn = F.abs(mn)
    return explode_points(m, [
        point(f"{prefix}_request_count", labels(count_fill), {count_field: F.col("request_count")}, {}, time),
        point(f"{prefix}_success_count", labels("stub"), {"success_count": positive("success_count")}, {}, time),
        point(f"{prefix}_errors_count", labels("stub"), {"errors_count": positive("errors_count")}, {}, time),
        point(f"{prefix}_response_time", labels("stub"),
              {"min_response_time": mn, "max_response_time": mx, "perc_response_time": md}, {}, time),
    ])


def _family_run(spark, tables, family: Family, as_of, sink=DEFAULT_SINK, corrected: bool = False,
                **kw) -> DataFrame:
    as_of = resolve_as_of(spark, tables, as_of, family.table)
    if corrected:
        kw["null_latency"] = None
    points = family_points(enriched_slice(spark, tables, family, as_of, corrected), corrected=corrected, **kw)
    return _deliver(points, sink, as_of)


def book_monitoring_run(spark: SparkSession, tables: str, as_of=None, sink=DEFAULT_SINK,
                        corrected: bool = False) -> DataFrame:
    """Booking count, success, error and latency points for one ``as_of``."""
    return _family_run(spark, tables, BOOK, as_of, sink, corrected, prefix="book", count_field="book_count",
                       count_fill="NullValue", abs_min=False, null_latency=-1)


def pre_book_monitoring_run(spark: SparkSession, tables: str, as_of=None, sink=DEFAULT_SINK,
                            corrected: bool = False) -> DataFrame:
    """Pre-booking count, success, error and latency points for one ``as_of``."""
    return _family_run(spark, tables, PRE_BOOK, as_of, sink, corrected, prefix="pre_book", count_field="pre_book_count",
                       count_fill="stub", abs_min=False, null_latency=None)


def search_monitoring_run(spark: SparkSession, tables: str, as_of=None, sink=DEFAULT_SINK,
                          corrected: bool = False) -> DataFrame:
    """Search count, success, error and latency points for one ``as_of`` (minimum as absolute value)."""
    return _family_run(spark, tables, SEARCH, as_of, sink, corrected, prefix="search", count_field="search_count",
                       count_fill="stub", abs_min=True, null_latency=None)


def supplier_search_monitoring_run(spark: SparkSession, tables: str, as_of=None, sink=DEFAULT_SINK) -> DataFrame:
    """Supplier search fan-out points for one ``as_of``."""
    as_of = resolve_as_of(spark, tables, as_of, SEARCH.table)
    stats = suppliers.supplier_search_stats(spark, tables, as_of)
    c = F.col
    points = to_points(
        stats, "supplier_search_request",
        ["source", "brand_name", "trade_name", "trade_group", "trade_parent_group", "xml_booking_login"],
        {
            "client_search_count": c("client_search_number"), "error_count": c("error_number"),
            "success_count": c("success_number"), "max_property_count": c("max_property_number"),
            "min_property_count": c("min_property_number"), "search_timeout_count": c("search_timeout_number"),
            "max_response_time": c("max_response_time"), "min_response_time": F.abs(c("min_response_time")),
            "search_count": c("search_number"),
        },
        {"avg_response_time": c("avg_response_time"), "avg_property_count": c("avg_property_number")},
        c("time"),
    )
    return _deliver(points, sink, as_of)


def _supplier_booking_points(stats: DataFrame, measurement: str, count: str, as_of: int) -> DataFrame:
    c = F.col
    return to_points(
        stats, measurement, ["source", "xml_booking_login", "trade_name", "brand_name", "sales_channel"],
        {count: c(count)},
        {p: c(p) for p in ("processing_time_ms_50", "processing_time_ms_95", "processing_time_ms_99")},
        _ts(as_of - 300),
    )


def supplier_book_monitoring_run(spark: SparkSession, tables: str, as_of=None, sink=DEFAULT_SINK) -> DataFrame:
    """Supplier book call points (count and latency percentiles) for one ``as_of``."""
    as_of = resolve_as_of(spark, tables, as_of, BOOK.table)
    stats = suppliers.supplier_book_stats(spark, tables, as_of)
    return _deliver(_supplier_booking_points(stats, "supplier_book_request", "book_count", as_of), sink, as_of)


def supplier_pre_book_monitoring_run(spark: SparkSession, tables: str, as_of=None, sink=DEFAULT_SINK) -> DataFrame:
    """Supplier pre-book call points (count and latency percentiles) for one ``as_of``."""
    as_of = resolve_as_of(spark, tables, as_of, PRE_BOOK.table)
    stats = suppliers.supplier_pre_book_stats(spark, tables, as_of)
    return _deliver(
        _supplier_booking_points(stats, "supplier_pre_book_request", "pre_book_count", as_of), sink, as_of
    )


def _cmi_points(calls: DataFrame, prefix: str, as_of: int, min_max: str, median: str,
                label_fill: str | None) -> DataFrame:
    """Per-minute count points, then success and latency points from one aggregate per group."""
    def tags(df_fill: str | None) -> list:
        def label(c: str) -> Column:
            return F.coalesce(F.col(c), F.lit(df_fill)) if df_fill else F.col(c)

        code = label("property_code")
        return [
            ("login", label("login")),
            ("property_code", F.when(code == "", F.lit("no")).otherwise(code)),
            ("cmi_query_type", F.col("cmi_query_type").cast("string")),
        ]

    c, t = F.col, _ts(as_of - 300)
    counts = to_points(metrics.cmi_count(calls, fill=None), f"{prefix}_count", tags(label_fill),
                       {"cmi_count": c("cmi_count")}, {}, c("time"))
    per_group = calls.groupBy(*metrics.KC).agg(
        F.count("success").alias("cmi_success_count"),
        F.min(min_max).alias("min_response_time_ms"),
        F.max(min_max).alias("max_response_time_ms"),
        metrics.approx_percentile(median, 0.5).cast("double").alias("perc_response_time_ms"),
    )
    rest = explode_points(per_group, [
        point(f"{prefix}_success_count", tags(label_fill),
              {"cmi_success_count": F.when(c("cmi_success_count") > 0, c("cmi_success_count"))}, {}, t),
        point(f"{prefix}_response_time", tags(label_fill),
              {"min_response_time": c("min_response_time_ms"), "max_response_time": c("max_response_time_ms")},
              {"perc_response_time": c("perc_response_time_ms")}, t),
    ])
    return counts.unionByName(rest)


def cmi_monitoring_run(spark: SparkSession, tables: str, as_of=None, sink=DEFAULT_SINK) -> DataFrame:
    """CMI count, success and latency points for one ``as_of``."""
    as_of = resolve_as_of(spark, tables, as_of, cmi_plans.CMI_TABLE)
    calls = cmi_plans.cmi_calls(spark, tables, as_of)
    points = _cmi_points(calls, "cmi_request", as_of, "response_time_ms", "response_time_ms", "stub")
    return _deliver(points, sink, as_of)


def cmi_batch_monitoring_run(spark: SparkSession, tables: str, as_of=None, sink=DEFAULT_SINK) -> DataFrame:
    """CMI batch count, success and latency points for one ``as_of``."""
    as_of = resolve_as_of(spark, tables, as_of, cmi_plans.BATCH_TABLE)
    batches = cmi_plans.batch_calls(spark, tables, as_of)
    points = _cmi_points(batches, "cmi_batch_request", as_of, "total_processing_time_ms", "processing_time_ms", None)
    return _deliver(points, sink, as_of)


def metric_point_sink(spark: SparkSession, tables: str, as_of=None, folder: str | None = None) -> DataFrame:
    """Write the search monitoring points of ``as_of`` as line-protocol text files; return the lines.

    Files hold at most 1,000 lines each, one sender batch.
    """
    folder = folder or run_dir(spark, "points")
    as_of = resolve_as_of(spark, tables, as_of, SEARCH.table)
    target = LineProtocolFiles(folder).send(search_monitoring_run(spark, tables, as_of, sink=None), f"as_of={as_of}")
    return spark.read.text(target).withColumnRenamed("value", "line")


# -- the same result in SQL ---------------------------------------------------

def _line_sql() -> str:
    from hotelpulse.plans.requests import (
        SEARCH_ERRORS_COUNT_SQL,
        SEARCH_REQUEST_COUNT_SQL,
        SEARCH_RESPONSE_TIME_SQL,
        SEARCH_SUCCESS_COUNT_SQL,
    )

    def esc(x: str) -> str:
        return f"regexp_replace({x}, '([ ,=])', '\\\\\\1', 'g')"

    # Tag keys in sorted order; empty values are left out of the line.
    tags = " || ".join(
        f"CASE WHEN {c} <> '' THEN ',{c}=' || {esc(c)} ELSE '' END" for c in sorted(LABELS)
    )

    def fields(*pairs: tuple[str, str]) -> str:
        parts = [f"CASE WHEN {v} IS NOT NULL THEN '{k}=' || CAST({v} AS BIGINT) || 'i' END" for k, v in sorted(pairs)]
        return f"concat_ws(',', {', '.join(parts)})"

    selects = [
        ("search_request_count", SEARCH_REQUEST_COUNT_SQL, fields(("search_count", "search_count"))),
        ("search_success_count", SEARCH_SUCCESS_COUNT_SQL, fields(("success_count", "success_count"))),
        ("search_errors_count", SEARCH_ERRORS_COUNT_SQL, fields(("errors_count", "errors_count"))),
        ("search_response_time", SEARCH_RESPONSE_TIME_SQL, fields(
            ("min_response_time", "abs(min_response_time_ms)"), ("max_response_time", "max_response_time_ms"),
            ("perc_response_time", "trunc(perc_response_time_ms)"))),
    ]
    lines = " UNION ALL ".join(
        f"SELECT {esc(repr(m))} || {tags} || ' ' || {f} || ' ' || CAST(epoch_us(time) * 1000 AS VARCHAR) AS line, "
        f"{f} AS f FROM ({q})"
        for m, q, f in selects
    )
    return f"SELECT line FROM ({lines}) WHERE f <> ''"


METRIC_POINT_SINK_SQL = _line_sql()
