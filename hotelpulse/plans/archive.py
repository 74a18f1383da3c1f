"""Search archive jobs: the five-minute rollup, its keyed table, the hourly grain.

The archive job rolls up the last five minutes of searches (proxy rows reach
back five seconds more) and upserts the rows into a table keyed on the 15
archive keys.  The hourly job is the corrected grain over all stored data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotelpulse.functions.labels import PLATFORM_NAMES
from hotelpulse.operators.archive import ARCHIVE_KEY, archive_rows, as_archive_types, rollup, rollup_hourly
from hotelpulse.operators.slices import archive_windows
from hotelpulse.plans import sqltext as S
from hotelpulse.plans.requests import resolve_as_of
from hotelpulse.session import run_dir
from hotelpulse.sinks import keyed
from hotelpulse.sources.tables import current_table

SEARCH_COLUMNS = ["request_info", "response_info"]
PROXY_COLUMNS = [
    "xml_booking_login", "request_processor", "client_request_utc_timestamp", "client_response_utc_timestamp",
]
#: The archive table is partitioned by the epoch hour of ``search_date``.
ARCHIVE_PARTITION = "archive_hour"


def archive_slice(spark: SparkSession, tables: str, as_of: int) -> DataFrame:
    searches_window, proxy_window = archive_windows(as_of)
    searches = current_table(spark, tables, "search_request_second", SEARCH_COLUMNS, searches_window)
    proxy = current_table(spark, tables, "query_proxy_request_second", PROXY_COLUMNS, proxy_window)
    return archive_rows(searches, proxy)


def trade_search_archive(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    """The last five minutes of searches rolled up on 15 keys, exact percentiles."""
    as_of = resolve_as_of(spark, tables, as_of, "search_request_second")
    return rollup(archive_slice(spark, tables, as_of))


def typed_archive(spark: SparkSession, tables: str, as_of: int) -> DataFrame:
    """:func:`trade_search_archive` with the archive table's column types, converted before grouping."""
    return rollup(as_archive_types(archive_slice(spark, tables, as_of)))


def trade_search_archive_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """All stored searches per UTC date and hour; defaults applied after the proxy join."""
    searches = current_table(spark, tables, "search_request_second", SEARCH_COLUMNS)
    proxy = current_table(spark, tables, "query_proxy_request_second", PROXY_COLUMNS)
    return rollup_hourly(archive_rows(searches, proxy, defaults_before_join=False))


def archive_hour(search_date) -> F.Column:
    return F.floor(F.unix_seconds(search_date) / F.lit(3600)).cast("bigint")


def write_archive(rows: DataFrame, path: str) -> DataFrame:
    """Upsert typed rollup rows into the keyed archive table at ``path``; return them as written."""
    return keyed.upsert(rows, path, ARCHIVE_KEY, ARCHIVE_PARTITION, archive_hour(F.col("search_date")))


def read_archive(spark: SparkSession, path: str, schema=None) -> DataFrame:
    return keyed.read_keyed(spark, path, ARCHIVE_PARTITION, schema)


def trade_search_archive_run(spark: SparkSession, tables: str, as_of=None, archive: str | None = None) -> DataFrame:
    """Roll up the slice for ``as_of`` and upsert it into the archive table.

    Returns the rows of this write as the archive holds them.  ``archive``
    defaults to a fresh table under the session's checkpoint folder.
    """
    as_of = resolve_as_of(spark, tables, as_of, "search_request_second")
    archive = archive or run_dir(spark, "trade_search_archive")
    return write_archive(typed_archive(spark, tables, as_of), archive)


def archive_upsert(spark: SparkSession, tables: str, as_of1=None, as_of2=None, archive: str | None = None) -> DataFrame:
    """Write the rollups for ``as_of1``, ``as_of2`` and ``as_of1`` again; return the table.

    By default ``as_of2`` is the latest stored search second and ``as_of1``
    150 s earlier, so the two slices overlap and the rewrite is exercised.
    """
    as_of2 = resolve_as_of(spark, tables, as_of2, "search_request_second")
    as_of1 = as_of2 - 150 if as_of1 is None else resolve_as_of(spark, tables, as_of1, "search_request_second")
    archive = archive or run_dir(spark, "archive_upsert")
    for when in (as_of1, as_of2, as_of1):
        written = write_archive(typed_archive(spark, tables, when), archive)
    return read_archive(spark, archive, written.schema)


# -- the same results in SQL ------------------------------------------------

def _archive_sql(as_of: str | None, hourly: bool, typed: bool = False, until: str = "TRUE") -> str:
    if as_of is None:
        searches, proxies = S.latest("search_request_second", until), S.latest("query_proxy_request_second", until)
    else:
        searches = S.latest("search_request_second", S.between(f"{as_of} - 300", as_of))
        proxies = S.latest("query_proxy_request_second", S.between(f"{as_of} - 305", as_of))
    names = ", ".join(f"'{n}'" for n in PLATFORM_NAMES)
    proc = (f"CASE WHEN p.request_processor BETWEEN 0 AND {len(PLATFORM_NAMES) - 1} "
            f"THEN ([{names}])[p.request_processor + 1] ELSE 'UnknownPlatform' END")
    if hourly:
        login = "coalesce(p.xml_booking_login, 'unknown')"
    else:
        login = "CASE WHEN p.query_uuid IS NOT NULL THEN coalesce(p.xml_booking_login, 'unknown') END"
        proc = f"CASE WHEN p.query_uuid IS NOT NULL THEN {proc} END"
    sd = f"coalesce({S.ts('p.client_request_utc_timestamp')}, {S.ts('r.request_info.start_utc_timestamp')})"
    resp = f"coalesce({S.ts('p.client_response_utc_timestamp')}, {S.ts('r.request_info.end_utc_timestamp')})"
    date = "search_date::DATE" if hourly else "search_date"
    arrival = "r.request_info.arrival_date"
    if typed:  # the archive table's date, made before grouping
        arrival = (f"CASE WHEN regexp_full_match({arrival}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                   f"THEN try_strptime({arrival}, '%Y-%m-%d')::DATE END")
    priced = "sum(priced_room_count)::BIGINT AS priced_room_count," if hourly else ""
    return f"""
    WITH x AS (
      SELECT {sd} AS search_date, r.request_info.trade_id AS trade_id, {login} AS xml_book_login,
             hour({sd})::INT AS search_hour, {proc} AS request_processor,
             r.request_info.brand_id AS brand_id, r.request_info.sales_channel_id AS sales_channel_id,
             r.request_info.search_geo_level AS search_geo_level, r.request_info.geo_level1_id AS geo_level1_id,
             r.request_info.geo_level2_id AS geo_level2_id, {arrival} AS arrival_date,
             r.request_info.duration AS duration,
             coalesce(list_sum([x.adults FOR x IN r.request_info.rooms]), 0)::INT AS adults,
             coalesce(list_sum([x.children FOR x IN r.request_info.rooms]), 0)::INT AS children,
             r.response_info.success AS success,
             r.response_info.property_reference_count AS property_reference_count,
             r.response_info.property_count AS property_count,
             r.response_info.priced_room_count AS priced_room_count,
             epoch_us({resp}) // 1000000 - epoch_us({sd}) // 1000000 AS total,
             {S.sec('r.request_info.end_utc_timestamp')} - {S.sec('r.request_info.start_utc_timestamp')} AS processing
      FROM {searches} r LEFT JOIN {proxies} p ON p.query_uuid = r.query_uuid
    )
    SELECT {date} AS search_date, trade_id, xml_book_login, search_hour, request_processor, brand_id,
           sales_channel_id, search_geo_level, geo_level1_id, geo_level2_id, arrival_date, duration, adults,
           children, success,
           sum(property_reference_count)::BIGINT, sum(property_count)::BIGINT, {priced}
           sum(total)::BIGINT, quantile_cont(total, 0.5), quantile_cont(total, 0.95), quantile_cont(total, 0.99),
           sum(processing)::BIGINT, quantile_cont(processing, 0.5), quantile_cont(processing, 0.95),
           quantile_cont(processing, 0.99), count(*)
    FROM x
    GROUP BY {date}, trade_id, xml_book_login, search_hour, request_processor, brand_id, sales_channel_id,
             search_geo_level, geo_level1_id, geo_level2_id, arrival_date, duration, adults, children, success"""


TRADE_SEARCH_ARCHIVE_SQL = _archive_sql(S.default_as_of("search_request_second"), hourly=False)
TRADE_SEARCH_ARCHIVE_HOURLY_SQL = _archive_sql(None, hourly=True)


_KEY = ", ".join(ARCHIVE_KEY)
TRADE_SEARCH_ARCHIVE_RUN_SQL = _archive_sql(S.default_as_of("search_request_second"), hourly=False, typed=True)
STREAM_ARCHIVE_REFRESH_SQL = _archive_sql(None, hourly=False, typed=True)
TRADE_SEARCH_ARCHIVE_CORRECTED_RUN_SQL = _archive_sql(
    None, hourly=True, typed=True, until=f"query_second <= {S.default_as_of('search_request_second')}"
)
_LATER = TRADE_SEARCH_ARCHIVE_RUN_SQL
_EARLIER = _archive_sql(f"({S.default_as_of('search_request_second')} - 150)", hourly=False, typed=True)
ARCHIVE_UPSERT_SQL = f"""
    SELECT * FROM ({_EARLIER})
    UNION ALL
    SELECT * FROM ({_LATER}) l WHERE NOT EXISTS (
      SELECT 1 FROM ({_EARLIER}) e WHERE {" AND ".join(f"e.{k} IS NOT DISTINCT FROM l.{k}" for k in ARCHIVE_KEY)})"""
