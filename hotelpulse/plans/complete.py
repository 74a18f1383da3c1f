"""Five-minute metrics that lose no request to a missing or late partner record.

The plain metric jobs look for proxy records, bookings and CMI requests in the same time slice as
the requests.  These jobs take them from all stored history.  Only partner rows with an id of
the slice are read into the joins, so history is scanned but not shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotelpulse.functions.labels import fill_null_text
from hotelpulse.functions.time import epoch_second, latency_seconds
from hotelpulse.operators import metrics
from hotelpulse.operators.dimensions import dedup_trade
from hotelpulse.operators.enrich import SEARCH, family_requests, with_dimensions
from hotelpulse.operators.slices import METRIC_LAG, METRIC_SPAN, metric_window
from hotelpulse.plans import sqltext as S
from hotelpulse.plans.dimensions import TRADE_DIMENSION_DEDUP_SQL
from hotelpulse.plans.requests import resolve_as_of
from hotelpulse.sources.dimensions import load_dimensions
from hotelpulse.sources.tables import current_table, key_of, latest_rows, read_table


def partner_rows(spark: SparkSession, tables: str, name: str, columns: list[str], requests: DataFrame) -> DataFrame:
    """All stored rows of a table, of any time, whose id one of the requests has."""
    ids = requests.select("query_uuid").distinct()
    return read_table(spark, tables, name).select(*key_of(name), *columns, "ingest_seq").join(ids, "query_uuid", "left_semi")


def latest_partner(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row per id: the one stored last.  An aggregate, so a frequent id never meets in one task as rows."""
    latest = rows.groupBy("query_uuid").agg(F.max_by(F.struct(*columns), "ingest_seq").alias("latest"))
    return latest.select("query_uuid", "latest.*")


def search_request_count_corrected(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """Searches of one whole aligned five-minute window per brand, channel, account and login.

    The window is the last one that had ended five minutes before ``as_of``, so all runs within five minutes count
    the same searches.  Searches and proxy records are counted per id before they are joined.
    """
    end = (resolve_as_of(spark, tables, as_of, SEARCH.table) - METRIC_LAG) // METRIC_SPAN * METRIC_SPAN
    searches = family_requests(spark, tables, SEARCH, (end - METRIC_SPAN, end - 1))
    per_id = searches.groupBy("query_uuid", "brand_id", "sales_channel_id", "trade_id").agg(F.count(F.lit(1)).alias("searches"))
    proxies = latest_rows(partner_rows(spark, tables, "query_proxy_request_second", ["xml_booking_login"], searches), key_of("query_proxy_request_second"))
    logins = proxies.groupBy("query_uuid", "xml_booking_login").agg(F.count(F.lit(1)).alias("records"))
    joined = with_dimensions(per_id.join(logins, "query_uuid", "left"), load_dimensions(spark, tables))
    labels = ["brand_name", "sales_channel", "trade_group", "trade_name", "trade_parent_group", "xml_booking_login"]
    counted = joined.groupBy(*labels).agg(F.sum(F.col("searches") * F.coalesce("records", F.lit(1))).alias("search_count"))
    return fill_null_text(counted, labels, "stub").select(F.timestamp_seconds(F.lit(end)).alias("time"), *labels, "search_count")


def supplier_book_stats_corrected(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """Every supplier book call per supplier and client group: calls, share of successes, latency percentiles.

    Labels come from the call's booking and the login from its proxy record; what is missing counts as ``stub``.
    """
    window = metric_window(resolve_as_of(spark, tables, as_of, "book_request_second"))
    calls = current_table(spark, tables, "supplier_book_request_second", ["start_utc_timestamp", "end_utc_timestamp", "success"], window)
    ids = ["brand_id", "sales_channel_id", "trade_id"]
    bookings = latest_partner(partner_rows(spark, tables, "book_request_second", ids, calls), ids)
    login = ["xml_booking_login"]
    logins = latest_partner(partner_rows(spark, tables, "query_proxy_request_second", login, calls), login)
    dims = load_dimensions(spark, tables, trade=dedup_trade(read_table(spark, tables, "trade")))
    labelled = with_dimensions(calls.join(bookings, "query_uuid", "left"), dims, "left").join(logins, "query_uuid", "left")
    labels = [c for c in metrics.KS if c != "source"]
    timed = fill_null_text(labelled, labels, "stub").withColumn("process_time_ms", latency_seconds("start_utc_timestamp", "end_utc_timestamp"))
    return metrics.supplier_booking_stats(timed, "book_count", corrected=True)


def cmi_batch_response_time_corrected(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """Total latency of CMI batches: exact extremes and approximate median per login, property code and type.

    A batch without a CMI request keeps its own labels and has no total time; a group of such batches has NULLs.
    """
    batch_table = "cmi_batch_request_updated_second"
    window = metric_window(resolve_as_of(spark, tables, as_of, batch_table))
    batches = current_table(spark, tables, batch_table, ["login", "property_code", "cmi_query_type", "response_utc_timestamp"], window)
    asked = ["login", "property_code", "client_request_utc_timestamp"]
    requests = latest_partner(partner_rows(spark, tables, "cmi_request_updated_second", asked, batches), asked)
    requests = requests.select("query_uuid", F.struct(*asked).alias("cmi"))
    labels = [F.coalesce(f"cmi.{c}", c, F.lit("unknown")).alias(c) for c in ("login", "property_code")]
    total = epoch_second("response_utc_timestamp") - epoch_second("cmi.client_request_utc_timestamp")
    timed = batches.join(requests, "query_uuid", "left").select(*labels, "cmi_query_type", total.alias("total"))
    return metrics.cmi_response_time(timed, "total", "total", fill=None)


# -- the same results in SQL ------------------------------------------------

def _last(table: str) -> str:
    return S.latest(table, key="query_uuid")


_AS_OF = S.default_as_of(SEARCH.table)
_END = f"(({_AS_OF} - 300) // 300 * 300)"
SEARCH_REQUEST_COUNT_CORRECTED_SQL = f"""
    SELECT make_timestamp({_END}::BIGINT * 1000000) AS time, coalesce(brand_name, 'stub'), coalesce(sales_channel, 'stub'), coalesce(trade_group, 'stub'),
           coalesce(trade_name, 'stub'), coalesce(trade_parent_group, 'stub'), coalesce(xml_booking_login, 'stub'), n
    FROM (SELECT brand_name, sales_channel, trade_group, trade_name, trade_parent_group, xml_booking_login, count(*) AS n
          FROM {S.latest(SEARCH.table, S.between(f'{_END} - 300', f'{_END} - 1'))} r
          JOIN brand b ON b.brand_id = r.request_info.brand_id
          JOIN sales_channel c ON c.sales_channel_id = r.request_info.sales_channel_id
          JOIN trade t ON t.trade_id = r.request_info.trade_id
          LEFT JOIN {S.latest('query_proxy_request_second')} p ON p.query_uuid = r.query_uuid
          GROUP BY ALL)"""

_BOOK_AS_OF = S.default_as_of("book_request_second")
_CALLS = S.latest("supplier_book_request_second", S.between(f"{_BOOK_AS_OF} - 600", f"{_BOOK_AS_OF} - 300"), "query_second, query_uuid, source")
SUPPLIER_BOOK_STATS_CORRECTED_SQL = f"""
    SELECT source, coalesce(xml_booking_login, 'stub') AS login, coalesce(trade_name, 'stub') AS trade,
           coalesce(brand_name, 'stub') AS brand, coalesce(sales_channel, 'stub') AS channel,
           avg(CASE WHEN lower(trim(k.success)) = 'true' THEN 1.0 ELSE 0.0 END), count(*),
           quantile_disc(ms, 0.5)::DOUBLE, quantile_disc(ms, 0.95)::DOUBLE, quantile_disc(ms, 0.99)::DOUBLE
    FROM (SELECT *, {S.sec('end_utc_timestamp')} - {S.sec('start_utc_timestamp')} AS ms FROM {_CALLS}) k
    LEFT JOIN {_last('book_request_second')} r ON r.query_uuid = k.query_uuid
    LEFT JOIN brand b ON b.brand_id = r.brand_id
    LEFT JOIN sales_channel c ON c.sales_channel_id = r.sales_channel_id
    LEFT JOIN ({TRADE_DIMENSION_DEDUP_SQL}) t ON t.trade_id = r.trade_id
    LEFT JOIN {_last('query_proxy_request_second')} p ON p.query_uuid = k.query_uuid
    GROUP BY source, login, trade, brand, channel"""

_BATCH_AS_OF = S.default_as_of("cmi_batch_request_updated_second")
_BATCHES = S.latest("cmi_batch_request_updated_second", S.between(f"{_BATCH_AS_OF} - 600", f"{_BATCH_AS_OF} - 300"))
CMI_BATCH_RESPONSE_TIME_CORRECTED_SQL = f"""
    SELECT login, property_code, cmi_query_type, min(total), max(total), quantile_disc(total, 0.5)::DOUBLE
    FROM (SELECT coalesce(c.login, b.login, 'unknown') AS login, coalesce(c.property_code, b.property_code, 'unknown') AS property_code,
                 b.cmi_query_type, {S.sec('b.response_utc_timestamp')} - {S.sec('c.client_request_utc_timestamp')} AS total
          FROM {_BATCHES} b LEFT JOIN {_last('cmi_request_updated_second')} c ON c.query_uuid = b.query_uuid)
    GROUP BY login, property_code, cmi_query_type"""
