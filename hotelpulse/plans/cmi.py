"""CMI (suppliers' rate and inventory calls) and CMI batch metrics.

CMI calls are counted per one-minute window and per (login, property code,
call type) over the lagged slice.  Batches take their login and property code
from the CMI request with the same id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hotelpulse.operators import metrics
from hotelpulse.operators.enrich import cmi_requests, enrich_cmi_batches
from hotelpulse.operators.slices import metric_window
from hotelpulse.plans import sqltext as S
from hotelpulse.plans.requests import resolve_as_of

CMI_TABLE = "cmi_request_updated_second"
BATCH_TABLE = "cmi_batch_request_updated_second"


def cmi_calls(spark: SparkSession, tables: str, as_of, corrected: bool = False) -> DataFrame:
    """Current CMI calls of the lagged slice, with latency and 1-minute window."""
    return cmi_requests(spark, tables, metric_window(resolve_as_of(spark, tables, as_of, CMI_TABLE)), corrected)


def batch_calls(spark: SparkSession, tables: str, as_of, corrected: bool = False) -> DataFrame:
    """Current CMI batch calls of the lagged slice, labelled from their CMI request."""
    window = metric_window(resolve_as_of(spark, tables, as_of, BATCH_TABLE))
    return enrich_cmi_batches(spark, tables, window, corrected)


def cmi_request_count(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """CMI calls per minute, login, property code and type."""
    return metrics.cmi_count(cmi_calls(spark, tables, as_of))


def cmi_success_count(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """CMI calls with a non-NULL success flag per login, property code and type."""
    return metrics.cmi_success_count(cmi_calls(spark, tables, as_of))


def cmi_response_time(spark: SparkSession, tables: str, as_of=None, corrected: bool = False) -> DataFrame:
    """Min, max and approximate median of request-minus-response seconds.

    ``corrected`` measures response minus request instead, so latencies are
    positive.
    """
    calls = cmi_calls(spark, tables, as_of, corrected)
    return metrics.cmi_response_time(calls, "response_time_ms", "response_time_ms")


def enrich_cmi_batch(spark: SparkSession, tables: str, as_of=None, corrected: bool = False) -> DataFrame:
    """Sliced batches labelled from their CMI request, with processing and total times."""
    return batch_calls(spark, tables, as_of, corrected)


def cmi_batch_request_count(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """Batches per minute, login, property code and type."""
    return metrics.cmi_count(batch_calls(spark, tables, as_of), fill=None)


def cmi_batch_success_count(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """Batches with a non-NULL success flag per login, property code and type."""
    return metrics.cmi_success_count(batch_calls(spark, tables, as_of), fill=None)


def cmi_batch_response_time(spark: SparkSession, tables: str, as_of=None, corrected: bool = False) -> DataFrame:
    """Min and max of total time, approximate median of processing time.

    ``corrected`` falls back to the batch's own labels, leaves a missing total
    NULL instead of -1, and takes all three statistics over total time.
    """
    batches = batch_calls(spark, tables, as_of, corrected)
    median = "total_processing_time_ms" if corrected else "processing_time_ms"
    return metrics.cmi_response_time(batches, "total_processing_time_ms", median, fill=None)


# -- the same results in SQL ------------------------------------------------

def _cmi_sql() -> str:
    as_of = S.default_as_of(CMI_TABLE)
    cond = S.between(f"{as_of} - 600", f"{as_of} - 300")
    return f"""
    SELECT query_uuid, login, property_code, cmi_query_type, success,
           {S.sec('client_request_utc_timestamp')} - {S.sec('client_response_utc_timestamp')} AS response_time_ms,
           {S.wend('client_request_utc_timestamp', 60)} AS time
    FROM {S.latest(CMI_TABLE, cond)}"""


def _batch_sql() -> str:
    as_of = S.default_as_of(BATCH_TABLE)
    cond = S.between(f"{as_of} - 600", f"{as_of} - 300")
    return f"""
    SELECT b.query_uuid, coalesce(c.login, 'unknown') AS login,
           coalesce(c.property_code, 'unknown') AS property_code, b.cmi_query_type,
           {S.sec('b.response_utc_timestamp')} - {S.sec('b.request_utc_timestamp')} AS processing_time_ms,
           coalesce({S.sec('b.response_utc_timestamp')} - {S.sec('c.client_request_utc_timestamp')}, -1)
             AS total_processing_time_ms,
           b.success, {S.wend('b.request_utc_timestamp', 60)} AS time
    FROM {S.latest(BATCH_TABLE, cond)} b
    LEFT JOIN {S.latest(CMI_TABLE, cond)} c ON c.query_uuid = b.query_uuid"""


_CMI = _cmi_sql()
ENRICH_CMI_BATCH_SQL = _batch_sql()
CMI_REQUEST_COUNT_SQL = f"""
    SELECT time, coalesce(login, 'stub') AS login, coalesce(property_code, 'stub') AS property_code,
           cmi_query_type, count(*) AS cmi_count
    FROM ({_CMI}) WHERE time IS NOT NULL GROUP BY time, login, property_code, cmi_query_type"""
CMI_SUCCESS_COUNT_SQL = f"""
    SELECT coalesce(login, 'stub') AS login, coalesce(property_code, 'stub') AS property_code, cmi_query_type,
           count(*) AS cmi_success_count
    FROM ({_CMI}) WHERE success IS NOT NULL GROUP BY login, property_code, cmi_query_type"""
CMI_RESPONSE_TIME_SQL = f"""
    SELECT coalesce(login, 'stub') AS login, coalesce(property_code, 'stub') AS property_code, cmi_query_type,
           min(response_time_ms) AS min_response_time_ms, max(response_time_ms) AS max_response_time_ms,
           quantile_disc(response_time_ms, 0.5)::DOUBLE AS perc_response_time_ms
    FROM ({_CMI}) GROUP BY login, property_code, cmi_query_type"""
CMI_BATCH_REQUEST_COUNT_SQL = f"""
    SELECT time, login, property_code, cmi_query_type, count(*) AS cmi_count
    FROM ({ENRICH_CMI_BATCH_SQL}) WHERE time IS NOT NULL GROUP BY time, login, property_code, cmi_query_type"""
CMI_BATCH_SUCCESS_COUNT_SQL = f"""
    SELECT login, property_code, cmi_query_type, count(*) AS cmi_success_count
    FROM ({ENRICH_CMI_BATCH_SQL}) WHERE success IS NOT NULL GROUP BY login, property_code, cmi_query_type"""
CMI_BATCH_RESPONSE_TIME_SQL = f"""
    SELECT login, property_code, cmi_query_type, min(total_processing_time_ms) AS min_response_time_ms,
           max(total_processing_time_ms) AS max_response_time_ms,
           quantile_disc(processing_time_ms, 0.5)::DOUBLE AS perc_response_time_ms
    FROM ({ENRICH_CMI_BATCH_SQL}) GROUP BY login, property_code, cmi_query_type"""
