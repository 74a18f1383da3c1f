"""Request metrics over the lagged five-minute slice: counts, outcomes and latency.

The slice is ``[as_of-600, as_of-300]`` in event seconds.  Requests join their
labels and proxy login (see :mod:`hotelpulse.operators.enrich`), and are
grouped per five-minute window end and label group.

Every job takes ``corrected=False``.  The default keeps the established
definitions (any non-NULL success flag or stack trace counts, whole-second
latency, an unaligned 301-second slice).  ``corrected=True`` counts flags
reading ``true`` and non-empty stack traces, measures true milliseconds,
reads one whole aligned window and joins one trade row per account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hotelpulse.operators import metrics
from hotelpulse.operators.dimensions import dedup_trade
from hotelpulse.plans import sqltext as S
from hotelpulse.plans.dimensions import TRADE_DIMENSION_DEDUP_SQL
from hotelpulse.operators.enrich import BOOK, PRE_BOOK, SEARCH, Family, enrich_family
from hotelpulse.operators.slices import (
    METRIC_LAG,
    METRIC_SPAN,
    PROXY_SLACK,
    aligned_metric_windows,
    as_epoch,
    latest_second,
    metric_window,
)
from hotelpulse.sources.dimensions import load_dimensions
from hotelpulse.sources.tables import read_table


def resolve_as_of(spark: SparkSession, tables: str, as_of, table: str) -> int:
    """``as_of`` in epoch seconds; by default the latest stored second of ``table``."""
    if as_of is None:
        return latest_second(read_table(spark, tables, table))
    return as_epoch(as_of)


def enriched_slice(spark: SparkSession, tables: str, family: Family, as_of=None, corrected: bool = False) -> DataFrame:
    """A family's enriched requests for one run.

    By default the slice is ``[as_of-600, as_of-300]`` for requests and proxy
    rows alike, with whole-second latency.  ``corrected`` reads one whole
    aligned window of requests, proxy rows with slack around it, true
    millisecond latency, and labels from one trade row per account.
    """
    as_of = resolve_as_of(spark, tables, as_of, family.table)
    if corrected:
        dims = load_dimensions(spark, tables, trade=dedup_trade(read_table(spark, tables, "trade")))
        window, proxy_window = aligned_metric_windows(as_of)
        return enrich_family(spark, tables, family, window, dims, proxy_window=proxy_window, true_ms=True)
    return enrich_family(spark, tables, family, metric_window(as_of), load_dimensions(spark, tables))


# -- enrichment -------------------------------------------------------------

def enrich_book(spark: SparkSession, tables: str, as_of=None, corrected: bool = False) -> DataFrame:
    """Sliced bookings with labels, login, window and whole-second latency."""
    return enriched_slice(spark, tables, BOOK, as_of, corrected)


def enrich_pre_book(spark: SparkSession, tables: str, as_of=None, corrected: bool = False) -> DataFrame:
    """Sliced pre-bookings with labels, login, window and whole-second latency."""
    return enriched_slice(spark, tables, PRE_BOOK, as_of, corrected)


def enrich_search(spark: SparkSession, tables: str, as_of=None, corrected: bool = False) -> DataFrame:
    """Sliced searches with labels, login, window and whole-second latency."""
    return enriched_slice(spark, tables, SEARCH, as_of, corrected)


def enrich_book_outer(spark: SparkSession, tables: str) -> DataFrame:
    """All current bookings, labels joined outer (none lost), latency in milliseconds."""
    return enrich_family(
        spark, tables, BOOK, None, load_dimensions(spark, tables), outer=True, latency_scale=1000
    )


# -- bookings ---------------------------------------------------------------

def book_request_count(spark: SparkSession, tables: str, as_of=None, corrected: bool = False) -> DataFrame:
    """Bookings per window and label group; NULL labels become ``NullValue``."""
    return metrics.request_count(
        enriched_slice(spark, tables, BOOK, as_of, corrected), "book_count", fill="NullValue"
    )


def book_success_count(spark: SparkSession, tables: str, as_of=None, corrected: bool = False) -> DataFrame:
    """Bookings with a non-NULL success flag per window and label group."""
    return metrics.counted(
        enriched_slice(spark, tables, BOOK, as_of, corrected), metrics.succeeded(corrected), "success_count"
    )


def book_errors_count(spark: SparkSession, tables: str, as_of=None, corrected: bool = False) -> DataFrame:
    """Bookings with a non-NULL stack trace per window and label group."""
    return metrics.counted(
        enriched_slice(spark, tables, BOOK, as_of, corrected), metrics.errored(corrected), "errors_count"
    )


def book_response_time(spark: SparkSession, tables: str, as_of=None, corrected: bool = False) -> DataFrame:
    """Booking latency min, max and approximate median; groups without latency get -1."""
    return metrics.response_time(enriched_slice(spark, tables, BOOK, as_of, corrected),
                                 null_fill=None if corrected else -1)


# -- pre-bookings -----------------------------------------------------------

def pre_book_request_count(spark: SparkSession, tables: str, as_of=None, corrected: bool = False) -> DataFrame:
    """Pre-bookings per window and label group."""
    return metrics.request_count(enriched_slice(spark, tables, PRE_BOOK, as_of, corrected), "pre_book_count")


def pre_book_success_count(spark: SparkSession, tables: str, as_of=None, corrected: bool = False) -> DataFrame:
    """Pre-bookings with a non-NULL success flag per window and label group."""
    return metrics.counted(
        enriched_slice(spark, tables, PRE_BOOK, as_of, corrected), metrics.succeeded(corrected), "success_count"
    )


def pre_book_errors_count(spark: SparkSession, tables: str, as_of=None, corrected: bool = False) -> DataFrame:
    """Pre-bookings with a non-NULL stack trace per window and label group."""
    return metrics.counted(
        enriched_slice(spark, tables, PRE_BOOK, as_of, corrected), metrics.errored(corrected), "errors_count"
    )


def pre_book_response_time(spark: SparkSession, tables: str, as_of=None, corrected: bool = False) -> DataFrame:
    """Pre-booking latency min, max and approximate median per group."""
    return metrics.response_time(enriched_slice(spark, tables, PRE_BOOK, as_of, corrected))


# -- searches ---------------------------------------------------------------

def search_request_count(spark: SparkSession, tables: str, as_of=None, corrected: bool = False) -> DataFrame:
    """Searches per window and label group."""
    return metrics.request_count(enriched_slice(spark, tables, SEARCH, as_of, corrected), "search_count")


def search_success_count(spark: SparkSession, tables: str, as_of=None, corrected: bool = False) -> DataFrame:
    """Searches with a non-NULL success flag per window and label group."""
    return metrics.counted(
        enriched_slice(spark, tables, SEARCH, as_of, corrected), metrics.succeeded(corrected), "success_count"
    )


def search_errors_count(spark: SparkSession, tables: str, as_of=None, corrected: bool = False) -> DataFrame:
    """Searches with a non-NULL stack trace per window and label group."""
    return metrics.counted(
        enriched_slice(spark, tables, SEARCH, as_of, corrected), metrics.errored(corrected), "errors_count"
    )


def search_response_time(spark: SparkSession, tables: str, as_of=None, corrected: bool = False) -> DataFrame:
    """Search latency min, max and approximate median per group."""
    return metrics.response_time(enriched_slice(spark, tables, SEARCH, as_of, corrected))


# -- the same results in SQL ------------------------------------------------

def family_sql(table: str, start: str, end: str, brand: str, channel: str, trade: str,
               success: str, stack: str, as_of: str | None) -> str:
    """Enriched rows of a family in SQL; ``as_of`` None means no slice."""
    if as_of is None:
        req = S.latest(table)
        proxy = S.latest("query_proxy_request_second")
    else:
        cond = S.between(f"{as_of} - 600", f"{as_of} - 300")
        req = S.latest(table, cond)
        proxy = S.latest("query_proxy_request_second", cond)
    return f"""
    SELECT r.query_uuid, {S.wend('r.' + start, 300)} AS time,
           b.brand_name, c.sales_channel, t.trade_group, t.trade_name, t.trade_parent_group,
           p.xml_booking_login, {S.sec('r.' + end)} - {S.sec('r.' + start)} AS response_time_ms,
           r.{stack} AS error_stack_trace, r.{success} AS success
    FROM {req} r
    JOIN brand b ON b.brand_id = r.{brand}
    JOIN sales_channel c ON c.sales_channel_id = r.{channel}
    JOIN trade t ON t.trade_id = r.{trade}
    LEFT JOIN {proxy} p ON p.query_uuid = r.query_uuid
    WHERE {S.ts('r.' + start)} IS NOT NULL"""


FAMILY_SQL_ARGS = {
    "book": ("book_request_second", "start_utc_timestamp", "end_utc_timestamp", "brand_id",
             "sales_channel_id", "trade_id", "success", "error_stack_trace"),
    "pre_book": ("pre_book_request_second", "start_utc_timestamp", "end_utc_timestamp", "brand_id",
                 "sales_channel_id", "trade_id", "success", "error_stack_trace"),
    "search": ("search_request_second", "request_info.start_utc_timestamp",
               "request_info.end_utc_timestamp", "request_info.brand_id", "request_info.sales_channel_id",
               "request_info.trade_id", "response_info.success", "response_info.error_stack_trace"),
}


def _enriched_sql(family: str) -> str:
    args = FAMILY_SQL_ARGS[family]
    return family_sql(*args, as_of=S.default_as_of(args[0]))


def _labels(fill: str) -> str:
    return ", ".join(
        f"coalesce({c}, '{fill}') AS {c}"
        for c in ["brand_name", "sales_channel", "trade_group", "trade_name", "trade_parent_group",
                  "xml_booking_login"]
    )


_GROUP = "time, brand_name, sales_channel, trade_group, trade_name, trade_parent_group, xml_booking_login"


def _count_sql(family: str, name: str, where: str = "TRUE", fill: str = "stub") -> str:
    return (
        f"SELECT time, {_labels(fill)}, count(*) AS {name} FROM ({_enriched_sql(family)}) e "
        f"WHERE {where} GROUP BY {_GROUP}"
    )


def _latency_sql(family: str, null_fill: bool) -> str:
    mn, mx, md = "min(response_time_ms)", "max(response_time_ms)", "quantile_disc(response_time_ms, 0.5)::DOUBLE"
    if null_fill:
        mn, mx, md = f"coalesce({mn}, -1)", f"coalesce({mx}, -1)", f"coalesce({md}, -1.0)"
    return (
        f"SELECT time, {_labels('stub')}, {mn} AS min_response_time_ms, {mx} AS max_response_time_ms, "
        f"{md} AS perc_response_time_ms FROM ({_enriched_sql(family)}) e GROUP BY {_GROUP}"
    )


ENRICH_BOOK_SQL = _enriched_sql("book")
ENRICH_PRE_BOOK_SQL = _enriched_sql("pre_book")
ENRICH_SEARCH_SQL = _enriched_sql("search")
BOOK_REQUEST_COUNT_SQL = _count_sql("book", "book_count", fill="NullValue")
BOOK_SUCCESS_COUNT_SQL = _count_sql("book", "success_count", "success IS NOT NULL")
BOOK_ERRORS_COUNT_SQL = _count_sql("book", "errors_count", "error_stack_trace IS NOT NULL")
BOOK_RESPONSE_TIME_SQL = _latency_sql("book", null_fill=True)
PRE_BOOK_REQUEST_COUNT_SQL = _count_sql("pre_book", "pre_book_count")
PRE_BOOK_SUCCESS_COUNT_SQL = _count_sql("pre_book", "success_count", "success IS NOT NULL")
PRE_BOOK_ERRORS_COUNT_SQL = _count_sql("pre_book", "errors_count", "error_stack_trace IS NOT NULL")
PRE_BOOK_RESPONSE_TIME_SQL = _latency_sql("pre_book", null_fill=False)
SEARCH_REQUEST_COUNT_SQL = _count_sql("search", "search_count")
SEARCH_SUCCESS_COUNT_SQL = _count_sql("search", "success_count", "success IS NOT NULL")
SEARCH_ERRORS_COUNT_SQL = _count_sql("search", "errors_count", "error_stack_trace IS NOT NULL")
SEARCH_RESPONSE_TIME_SQL = _latency_sql("search", null_fill=False)
ENRICH_BOOK_OUTER_SQL = f"""
    SELECT r.query_uuid, {S.wend('r.start_utc_timestamp', 300)} AS time,
           b.brand_name, c.sales_channel, t.trade_group, t.trade_name, t.trade_parent_group,
           p.xml_booking_login,
           ({S.sec('r.end_utc_timestamp')} - {S.sec('r.start_utc_timestamp')}) * 1000 AS response_time_ms,
           r.error_stack_trace, r.success
    FROM {S.latest('book_request_second')} r
    LEFT JOIN brand b ON b.brand_id = r.brand_id
    LEFT JOIN sales_channel c ON c.sales_channel_id = r.sales_channel_id
    LEFT JOIN trade t ON t.trade_id = r.trade_id
    LEFT JOIN {S.latest('query_proxy_request_second')} p ON p.query_uuid = r.query_uuid
    WHERE {S.ts('r.start_utc_timestamp')} IS NOT NULL"""


def corrected_family_sql(family: str) -> str:
    """Enriched rows of a family under the corrected definitions, in SQL.

    One aligned window of requests, proxy rows with a minute of slack around
    it, one trade row per account and true millisecond latency.
    """
    table, start, end, brand, channel, trade, success, stack = FAMILY_SQL_ARGS[family]
    as_of = S.default_as_of(table)
    lo = f"(({as_of} - {METRIC_LAG + METRIC_SPAN}) // {METRIC_SPAN} * {METRIC_SPAN})"
    hi = f"({lo} + {METRIC_SPAN - 1})"
    req = S.latest(table, S.between(lo, hi))
    proxy = S.latest("query_proxy_request_second", S.between(f"{lo} - {PROXY_SLACK}", f"{hi} + {PROXY_SLACK}"))
    return f"""
    SELECT r.query_uuid, {S.wend('r.' + start, 300)} AS time,
           b.brand_name, c.sales_channel, t.trade_group, t.trade_name, t.trade_parent_group,
           p.xml_booking_login,
           (epoch_us({S.ts('r.' + end)}) - epoch_us({S.ts('r.' + start)})) // 1000 AS response_time_ms,
           r.{stack} AS error_stack_trace, r.{success} AS success
    FROM {req} r
    JOIN brand b ON b.brand_id = r.{brand}
    JOIN sales_channel c ON c.sales_channel_id = r.{channel}
    JOIN ({TRADE_DIMENSION_DEDUP_SQL}) t ON t.trade_id = r.{trade}
    LEFT JOIN {proxy} p ON p.query_uuid = r.query_uuid
    WHERE {S.ts('r.' + start)} IS NOT NULL"""


def corrected_metric_sql(family: str, measure: str) -> str:
    """SQL of a family's corrected count, success, error or latency metric."""
    rows = corrected_family_sql(family)
    fill = "NullValue" if (family, measure) == ("book", "request_count") else "stub"
    if measure == "response_time":
        return (
            f"SELECT time, {_labels('stub')}, min(response_time_ms) AS min_response_time_ms, "
            f"max(response_time_ms) AS max_response_time_ms, "
            f"quantile_disc(response_time_ms, 0.5)::DOUBLE AS perc_response_time_ms FROM ({rows}) e GROUP BY {_GROUP}"
        )
    where = {
        "request_count": "TRUE",
        "success_count": "trim(lower(success)) = 'true'",
        "errors_count": "error_stack_trace IS NOT NULL AND error_stack_trace <> ''",
    }[measure]
    name = {"request_count": "book_count" if family == "book" else f"{family}_count"}.get(measure, measure)
    return (
        f"SELECT time, {_labels(fill)}, count(*) AS {name} FROM ({rows}) e WHERE {where} GROUP BY {_GROUP}"
    )
