"""Enrichment joins: requests with labels, the caller's login, window and latency.

Every fact input is sliced by event second and resolved to its current rows
before joining.  Dimensions join by id with a size-checked broadcast; the proxy
record, which shares the request's ``query_uuid``, joins through a shuffle on
that id.  Inner dimension joins drop requests with an unknown id; every trade
row of an id joins, as the stored trade table is keyed by account *and*
countries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotelpulse.functions.time import elapsed_ms, epoch_second, latency_seconds, parse_event_time, window_end
from hotelpulse.sources.dimensions import Dimensions
from hotelpulse.sources.tables import current_table, key_of, latest_rows, read_table, second_slice

LABELS = ["brand_name", "sales_channel", "trade_group", "trade_name", "trade_parent_group", "xml_booking_login"]
ENRICHED_COLUMNS = [
    "query_uuid", "time", *LABELS, "response_time_ms", "error_stack_trace", "success",
]


@dataclass(frozen=True)
class Family:
    """Where a request family keeps the fields enrichment reads."""

    table: str
    start: str
    end: str
    trade_id: str
    brand_id: str
    sales_channel_id: str
    success: str
    error_message: str
    error_stack_trace: str


BOOK = Family(
    "book_request_second", "start_utc_timestamp", "end_utc_timestamp", "trade_id", "brand_id",
    "sales_channel_id", "success", "error_message", "error_stack_trace",
)
PRE_BOOK = Family(
    "pre_book_request_second", "start_utc_timestamp", "end_utc_timestamp", "trade_id", "brand_id",
    "sales_channel_id", "success", "error_message", "error_stack_trace",
)
SEARCH = Family(
    "search_request_second", "request_info.start_utc_timestamp", "request_info.end_utc_timestamp",
    "request_info.trade_id", "request_info.brand_id", "request_info.sales_channel_id",
    "response_info.success", "response_info.error_message", "response_info.error_stack_trace",
)
FAMILIES = {"book": BOOK, "pre_book": PRE_BOOK, "search": SEARCH}


def family_requests(
    spark: SparkSession, tables: str, family: Family, window: tuple[int, int] | None
) -> DataFrame:
    """A family's current requests, flattened to the columns enrichment reads."""
    flat = [
        F.col(family.start).alias("start_utc_timestamp"),
        F.col(family.end).alias("end_utc_timestamp"),
        F.col(family.trade_id).alias("trade_id"),
        F.col(family.brand_id).alias("brand_id"),
        F.col(family.sales_channel_id).alias("sales_channel_id"),
        F.col(family.success).alias("success"),
        F.col(family.error_message).alias("error_message"),
        F.col(family.error_stack_trace).alias("error_stack_trace"),
    ]
    df = read_table(spark, tables, family.table)
    if window is not None:
        df = second_slice(df, *window)
    df = df.select("query_second", "query_uuid", "ingest_seq", *flat)
    return latest_rows(df, key_of(family.table))


def proxy_logins(spark: SparkSession, tables: str, window: tuple[int, int] | None) -> DataFrame:
    """Current proxy rows (id and login), optionally sliced."""
    proxy = current_table(spark, tables, "query_proxy_request_second", ["xml_booking_login"], window)
    return proxy.select("query_uuid", "xml_booking_login")


def with_dimensions(df: DataFrame, dims: Dimensions, how: str = "inner") -> DataFrame:
    """Join brand, sales channel and trade labels by id."""
    return (
        df.join(dims.brand, "brand_id", how)
        .join(dims.sales_channel, "sales_channel_id", how)
        .join(dims.trade, "trade_id", how)
    )


def window_time(start: str | Column, duration_seconds: int) -> Column:
    return window_end(parse_event_time(start), duration_seconds)


def enrich_requests(
    requests: DataFrame, dims: Dimensions, proxy: DataFrame, outer: bool = False, latency_scale: int = 1,
    true_ms: bool = False,
) -> DataFrame:
    """Label requests, attach the caller's login, the 5-minute window and latency.

    ``outer`` keeps every request (unknown ids give NULL labels); otherwise an
    unknown brand, channel or trade drops the request.  Requests whose start
    does not read have no window and drop out either way.  Latency is whole
    seconds (end second minus start second), or true milliseconds with
    ``true_ms``.
    """
    how = "left" if outer else "inner"
    df = with_dimensions(requests, dims, how).join(proxy, "query_uuid", "left")
    df = df.withColumn("time", window_time("start_utc_timestamp", 300)).where(F.col("time").isNotNull())
    latency = latency_seconds("start_utc_timestamp", "end_utc_timestamp")
    if true_ms:
        latency = elapsed_ms("start_utc_timestamp", "end_utc_timestamp")
    if latency_scale != 1:
        latency = latency * F.lit(latency_scale)
    return df.select(
        "query_uuid", "time", *LABELS, latency.alias("response_time_ms"), "error_stack_trace", "success",
    )


def enrich_family(
    spark: SparkSession, tables: str, family: Family, window: tuple[int, int] | None, dims: Dimensions,
    outer: bool = False, latency_scale: int = 1, proxy_window: tuple[int, int] | None = None,
    true_ms: bool = False,
) -> DataFrame:
    """A family's requests of ``window`` enriched; proxy rows come from ``proxy_window`` (default the same)."""
    requests = family_requests(spark, tables, family, window)
    proxy = proxy_logins(spark, tables, proxy_window or window)
    return enrich_requests(requests, dims, proxy, outer, latency_scale, true_ms)


def supplier_calls(spark: SparkSession, tables: str, table: str, window: tuple[int, int] | None) -> DataFrame:
    """Current supplier calls (one per request, second and source), pruned to what joins read."""
    cols = [
        "source", "start_utc_timestamp", "end_utc_timestamp", "timeout", "property_count",
        "success", "error_message", "error_stack_trace", "request_count",
    ]
    return current_table(spark, tables, table, cols, window)


def enrich_supplier_search_calls(
    searches: DataFrame, calls: DataFrame, proxy: DataFrame, dims: Dimensions, proxy_how: str = "inner"
) -> DataFrame:
    """Searches joined to their supplier calls, proxy rows and labels.

    With ``proxy_how='inner'`` a call without a proxy row is dropped; ``'left'``
    keeps it with a NULL login.  Call-side columns are prefixed ``call_``.
    """
    calls = calls.select(
        "query_uuid",
        "source",
        "timeout",
        "property_count",
        "request_count",
        F.col("start_utc_timestamp").alias("call_start_utc_timestamp"),
        F.col("end_utc_timestamp").alias("call_end_utc_timestamp"),
        F.col("success").alias("call_success"),
        F.col("error_message").alias("call_error_message"),
        F.col("error_stack_trace").alias("call_error_stack_trace"),
    )
    df = with_dimensions(searches, dims).join(calls, "query_uuid").join(proxy, "query_uuid", proxy_how)
    return df.withColumn("time", window_time("start_utc_timestamp", 300)).where(F.col("time").isNotNull())


def enrich_supplier_booking_calls(
    calls: DataFrame, bookings: DataFrame, proxy: DataFrame, dims: Dimensions
) -> DataFrame:
    """Supplier book (or pre-book) calls with their booking's labels and window.

    The call joins its booking on ``query_uuid`` (inner) and the proxy row on
    the same id (left); ``query_uuid`` is taken from the proxy side, so it is
    NULL without a match.  Latency and success are the call's own.
    """
    calls = calls.select(
        "query_uuid",
        "source",
        F.col("success").alias("call_success"),
        latency_seconds("start_utc_timestamp", "end_utc_timestamp").alias("process_time_ms"),
    )
    booked = with_dimensions(bookings, dims).select(
        "query_uuid", "trade_name", "brand_name", "sales_channel",
        window_time("start_utc_timestamp", 300).alias("time"),
    ).where(F.col("time").isNotNull())
    proxied = proxy.select(F.col("query_uuid").alias("proxy_query_uuid"), "xml_booking_login")
    df = calls.join(booked, "query_uuid").join(
        proxied, F.col("query_uuid") == F.col("proxy_query_uuid"), "left"
    )
    return df.select(
        F.col("proxy_query_uuid").alias("query_uuid"),
        "source",
        "xml_booking_login",
        "trade_name",
        "brand_name",
        "sales_channel",
        "process_time_ms",
        F.col("call_success").alias("success"),
        "time",
    )


def cmi_requests(spark: SparkSession, tables: str, window: tuple[int, int] | None,
                 corrected: bool = False) -> DataFrame:
    """Current CMI requests with latency and 1-minute window.

    Latency is request minus response time (negative), or response minus
    request with ``corrected``.
    """
    cols = [
        "login", "property_code", "cmi_query_type", "success",
        "client_request_utc_timestamp", "client_response_utc_timestamp",
    ]
    cmi = current_table(spark, tables, "cmi_request_updated_second", cols, window)
    return cmi.select(
        "query_uuid",
        "login",
        "property_code",
        "cmi_query_type",
        "success",
        (latency_seconds("client_request_utc_timestamp", "client_response_utc_timestamp") if corrected
         else latency_seconds("client_response_utc_timestamp", "client_request_utc_timestamp")).alias(
            "response_time_ms"),
        window_time("client_request_utc_timestamp", 60).alias("time"),
    )


def enrich_cmi_batches(spark: SparkSession, tables: str, window: tuple[int, int] | None,
                       corrected: bool = False) -> DataFrame:
    """CMI batch calls labelled from their CMI request, with processing and total times.

    By default a batch without a CMI request is labelled ``unknown`` and its
    total time is -1.  With ``corrected`` the batch's own login and property
    code are the fallback and a missing total stays NULL.
    """
    batch_cols = ["cmi_query_type", "success", "request_utc_timestamp", "response_utc_timestamp",
                  "login", "property_code"]
    batches = current_table(spark, tables, "cmi_batch_request_updated_second", batch_cols, window)
    cmi = current_table(
        spark, tables, "cmi_request_updated_second",
        ["login", "property_code", "client_request_utc_timestamp"], window,
    ).select(
        "query_uuid",
        F.col("login").alias("cmi_login"),
        F.col("property_code").alias("cmi_property_code"),
        epoch_second("client_request_utc_timestamp").alias("cmi_request_second"),
    )
    df = batches.join(cmi, "query_uuid", "left")
    response_second = epoch_second("response_utc_timestamp")
    total = response_second - F.col("cmi_request_second")
    own_login = [F.col("login")] if corrected else []
    own_code = [F.col("property_code")] if corrected else []
    return df.select(
        "query_uuid",
        F.coalesce("cmi_login", *own_login, F.lit("unknown")).alias("login"),
        F.coalesce("cmi_property_code", *own_code, F.lit("unknown")).alias("property_code"),
        "cmi_query_type",
        (response_second - epoch_second("request_utc_timestamp")).alias("processing_time_ms"),
        (total if corrected else F.coalesce(total, F.lit(-1).cast("bigint"))).alias("total_processing_time_ms"),
        "success",
        window_time("request_utc_timestamp", 60).alias("time"),
    )
