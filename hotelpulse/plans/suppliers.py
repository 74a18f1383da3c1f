"""Supplier fan-out metrics: searches sent to suppliers, supplier book and pre-book calls.

Supplier tables hold one row per downstream call, keyed by event second,
request id and supplier (``source``).  One supplier may take a large share of
calls; all aggregates below combine map-side, so that does not concentrate
rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotelpulse.operators import metrics
from hotelpulse.operators.enrich import (
    BOOK,
    PRE_BOOK,
    SEARCH,
    enrich_supplier_booking_calls,
    enrich_supplier_search_calls,
    family_requests,
    proxy_logins,
    supplier_calls,
)
from hotelpulse.operators.slices import metric_window
from hotelpulse.plans import sqltext as S
from hotelpulse.plans.requests import resolve_as_of
from hotelpulse.sources.dimensions import load_dimensions
from hotelpulse.decode.ingest import decoded_queue
from hotelpulse.sources.tables import latest_rows, read_table, second_slice, table_exists


def _supplier_search_joined(spark: SparkSession, tables: str, as_of, proxy_how: str) -> DataFrame:
    as_of = resolve_as_of(spark, tables, as_of, SEARCH.table)
    window = metric_window(as_of)
    searches = family_requests(spark, tables, SEARCH, window)
    calls = supplier_calls(spark, tables, "supplier_search_request_second", window)
    proxy = proxy_logins(spark, tables, window)
    return enrich_supplier_search_calls(searches, calls, proxy, load_dimensions(spark, tables), proxy_how)


def enrich_supplier_search(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """Sliced searches with their supplier calls, proxy rows and labels, all inner.

    Times and outcome are the search's; the call gives only source, timeout,
    property count and request count.
    """
    df = _supplier_search_joined(spark, tables, as_of, "inner")
    return df.select(
        "query_uuid", "source", "timeout", "property_count", "request_count",
        "start_utc_timestamp", "end_utc_timestamp", "success", "error_message", "error_stack_trace",
        "xml_booking_login", "trade_name", "trade_group", "trade_parent_group", "brand_name",
        "sales_channel", "time",
    )


def enrich_supplier_search_corrected(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """Sliced searches with their supplier calls and labels; each call keeps its own times and outcome.

    A call without a proxy record stays, with a NULL login.
    """
    df = _supplier_search_joined(spark, tables, as_of, "left")
    own = ["start_utc_timestamp", "end_utc_timestamp", "success", "error_message", "error_stack_trace"]
    return df.select(
        "query_uuid", "source", "timeout", "property_count", "request_count", *[F.col(f"call_{c}").alias(c) for c in own],
        "xml_booking_login", "trade_name", "trade_group", "trade_parent_group", "brand_name", "sales_channel", "time",
    )


def supplier_search_stats(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """Fan-out statistics per window, supplier and client group (parent search's latency)."""
    return metrics.supplier_search_stats(_supplier_search_joined(spark, tables, as_of, "inner"))


def supplier_search_stats_corrected(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """Fan-out statistics with each call's own latency and outcome; proxy optional."""
    return metrics.supplier_search_stats(
        _supplier_search_joined(spark, tables, as_of, "left"), corrected=True
    )


def _supplier_booking_joined(spark: SparkSession, tables: str, calls: DataFrame, family, as_of) -> DataFrame:
    window = metric_window(resolve_as_of(spark, tables, as_of, family.table))
    calls = second_slice(calls, *window)
    bookings = family_requests(spark, tables, family, window)
    proxy = proxy_logins(spark, tables, window)
    return enrich_supplier_booking_calls(calls, bookings, proxy, load_dimensions(spark, tables))


def _supplier_book_calls(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "supplier_book_request_second").select(
        "query_second", "query_uuid", "source", "start_utc_timestamp", "end_utc_timestamp", "success",
        "ingest_seq",
    )


SUPPLIER_PRE_BOOK_TABLE = "supplier_pre_book_request_second"


def _supplier_pre_book_calls(spark: SparkSession, tables: str) -> DataFrame:
    """Supplier pre-book calls: the ingested table when one exists, else the decoded queue.

    Stream ingest writes the calls to their own keyed table; reading it lets
    the event-second slice reach the scan.  Without it the calls are decoded
    from the queue envelopes, exactly as ingest would store them.
    """
    columns = ["query_second", "query_uuid", "source", "start_utc_timestamp", "end_utc_timestamp", "success",
               "ingest_seq"]
    if table_exists(spark, tables, SUPPLIER_PRE_BOOK_TABLE):
        return read_table(spark, tables, SUPPLIER_PRE_BOOK_TABLE).select(*columns)
    return decoded_queue(spark, tables, "SupplierPreBookRequest").select(*columns)


def _resolved(calls: DataFrame) -> DataFrame:
    return latest_rows(calls, ["query_second", "query_uuid", "source"])


def enrich_supplier_book(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """Sliced supplier book calls with their booking's labels and the proxy's id and login."""
    calls = _resolved(_supplier_book_calls(spark, tables))
    return _supplier_booking_joined(spark, tables, calls, BOOK, as_of)


def enrich_supplier_pre_book(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """Sliced supplier pre-book calls (decoded from their queue) with their pre-booking's labels."""
    calls = _resolved(_supplier_pre_book_calls(spark, tables))
    return _supplier_booking_joined(spark, tables, calls, PRE_BOOK, as_of)


def supplier_book_stats(spark: SparkSession, tables: str, as_of=None, corrected: bool = False) -> DataFrame:
    """Per supplier and client group: success sum, proxied book count, latency percentiles.

    ``corrected`` counts every call and reports the share of successful calls.
    """
    return metrics.supplier_booking_stats(enrich_supplier_book(spark, tables, as_of), "book_count", corrected)


def supplier_pre_book_stats(spark: SparkSession, tables: str, as_of=None, corrected: bool = False) -> DataFrame:
    """Per supplier and client group: success sum, proxied pre-book count, latency percentiles.

    ``corrected`` counts every call and reports the share of successful calls.
    """
    return metrics.supplier_booking_stats(
        enrich_supplier_pre_book(spark, tables, as_of), "pre_book_count", corrected
    )


# -- the same results in SQL ------------------------------------------------

def _supplier_search_sql(corrected: bool) -> str:
    as_of = S.default_as_of("search_request_second")
    cond = S.between(f"{as_of} - 600", f"{as_of} - 300")
    proxy_join = "LEFT JOIN" if corrected else "JOIN"
    if corrected:
        latency = f"{S.sec('k.end_utc_timestamp')} - {S.sec('k.start_utc_timestamp')}"
        success = "count(*) FILTER (WHERE lower(k.success) = 'true')"
        errors = "count(*) FILTER (WHERE k.error_message IS NOT NULL AND k.error_message <> '')"
    else:
        latency = f"{S.sec('r.request_info.end_utc_timestamp')} - {S.sec('r.request_info.start_utc_timestamp')}"
        success = "count(r.response_info.success)"
        errors = "count(*)"
    return f"""
    SELECT time, source, coalesce(brand_name, 'stub') AS brand_name, coalesce(trade_name, 'stub') AS trade_name,
           coalesce(trade_group, 'stub') AS trade_group, coalesce(trade_parent_group, 'stub') AS trade_parent_group,
           coalesce(xml_booking_login, 'stub') AS xml_booking_login,
           client_search_number, min_response_time, max_response_time, avg_response_time,
           search_timeout_number, min_property_number, avg_property_number, max_property_number,
           success_number, error_number, search_number
    FROM (
      SELECT {S.wend('r.request_info.start_utc_timestamp', 300)} AS time, k.source, b.brand_name, t.trade_name,
             t.trade_group, t.trade_parent_group, p.xml_booking_login,
             count(*) AS client_search_number, min({latency}) AS min_response_time,
             max({latency}) AS max_response_time, avg({latency}) AS avg_response_time,
             sum(k.timeout)::BIGINT AS search_timeout_number, min(k.property_count) AS min_property_number,
             avg(k.property_count) AS avg_property_number, max(k.property_count) AS max_property_number,
             {success} AS success_number, {errors} AS error_number,
             sum(k.request_count)::BIGINT AS search_number
      FROM {S.latest('search_request_second', cond)} r
      JOIN brand b ON b.brand_id = r.request_info.brand_id
      JOIN sales_channel c ON c.sales_channel_id = r.request_info.sales_channel_id
      JOIN trade t ON t.trade_id = r.request_info.trade_id
      JOIN {S.latest('supplier_search_request_second', cond, 'query_second, query_uuid, source')} k
        ON k.query_uuid = r.query_uuid
      {proxy_join} {S.latest('query_proxy_request_second', cond)} p ON p.query_uuid = r.query_uuid
      WHERE {S.ts('r.request_info.start_utc_timestamp')} IS NOT NULL
      GROUP BY ALL
    )"""


def _enrich_supplier_search_sql(corrected: bool) -> str:
    as_of = S.default_as_of("search_request_second")
    cond = S.between(f"{as_of} - 600", f"{as_of} - 300")
    times, outcome = ("k", "k") if corrected else ("r.request_info", "r.response_info")
    return f"""
    SELECT r.query_uuid, k.source, k.timeout, k.property_count, k.request_count,
           {times}.start_utc_timestamp, {times}.end_utc_timestamp,
           {outcome}.success, {outcome}.error_message, {outcome}.error_stack_trace,
           p.xml_booking_login, t.trade_name, t.trade_group, t.trade_parent_group, b.brand_name, c.sales_channel,
           {S.wend('r.request_info.start_utc_timestamp', 300)} AS time
    FROM {S.latest('search_request_second', cond)} r
    JOIN brand b ON b.brand_id = r.request_info.brand_id
    JOIN sales_channel c ON c.sales_channel_id = r.request_info.sales_channel_id
    JOIN trade t ON t.trade_id = r.request_info.trade_id
    JOIN {S.latest('supplier_search_request_second', cond, 'query_second, query_uuid, source')} k
      ON k.query_uuid = r.query_uuid
    {'LEFT JOIN' if corrected else 'JOIN'} {S.latest('query_proxy_request_second', cond)} p ON p.query_uuid = r.query_uuid
    WHERE {S.ts('r.request_info.start_utc_timestamp')} IS NOT NULL"""


ENRICH_SUPPLIER_SEARCH_SQL = _enrich_supplier_search_sql(False)
ENRICH_SUPPLIER_SEARCH_CORRECTED_SQL = _enrich_supplier_search_sql(True)
SUPPLIER_SEARCH_STATS_SQL = _supplier_search_sql(False)
SUPPLIER_SEARCH_STATS_CORRECTED_SQL = _supplier_search_sql(True)


def enrich_supplier_booking_sql(calls: str, bookings: str) -> str:
    """SQL of supplier booking calls joined to their bookings, labels and proxy rows."""
    as_of = S.default_as_of(bookings)
    cond = S.between(f"{as_of} - 600", f"{as_of} - 300")
    return f"""
    SELECT p.query_uuid, k.source, p.xml_booking_login, t.trade_name, b.brand_name, c.sales_channel,
           {S.sec('k.end_utc_timestamp')} - {S.sec('k.start_utc_timestamp')} AS process_time_ms,
           k.success, {S.wend('r.start_utc_timestamp', 300)} AS time
    FROM {S.latest(calls, cond, 'query_second, query_uuid, source')} k
    JOIN {S.latest(bookings, cond)} r ON r.query_uuid = k.query_uuid
    JOIN brand b ON b.brand_id = r.brand_id
    JOIN sales_channel c ON c.sales_channel_id = r.sales_channel_id
    JOIN trade t ON t.trade_id = r.trade_id
    LEFT JOIN {S.latest('query_proxy_request_second', cond)} p ON p.query_uuid = k.query_uuid
    WHERE {S.ts('r.start_utc_timestamp')} IS NOT NULL"""


def supplier_booking_stats_sql(calls: str, bookings: str, count_name: str) -> str:
    """SQL of per-supplier booking call statistics."""
    return f"""
    SELECT source, coalesce(xml_booking_login, 'stub') AS xml_booking_login,
           coalesce(trade_name, 'stub') AS trade_name, coalesce(brand_name, 'stub') AS brand_name,
           coalesce(sales_channel, 'stub') AS sales_channel,
           sum(try_cast(success AS DOUBLE)) AS success_rate, count(query_uuid) AS {count_name},
           quantile_disc(process_time_ms, 0.5)::DOUBLE AS processing_time_ms_50,
           quantile_disc(process_time_ms, 0.95)::DOUBLE AS processing_time_ms_95,
           quantile_disc(process_time_ms, 0.99)::DOUBLE AS processing_time_ms_99
    FROM ({enrich_supplier_booking_sql(calls, bookings)}) e
    GROUP BY source, xml_booking_login, trade_name, brand_name, sales_channel"""


ENRICH_SUPPLIER_BOOK_SQL = enrich_supplier_booking_sql("supplier_book_request_second", "book_request_second")
SUPPLIER_BOOK_STATS_SQL = supplier_booking_stats_sql("supplier_book_request_second", "book_request_second", "book_count")
