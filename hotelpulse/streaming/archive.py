"""Archive tables kept current by whole hours.

A search is filed under the hour of its proxy record's request, or of its own start if it has
none.  A late proxy record therefore moves a search to another hour.  A run finds the ids whose
searches or proxy records are new, and from all stored rows of these ids every hour under which
the searches may have been filed before or belong now.  Those hours are recomputed from all
their searches and replaced, so none is lost or left behind, however far apart the records are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from hotelpulse.functions.time import parse_event_time
from hotelpulse.operators.archive import archive_rows, as_archive_types, rollup, rollup_hourly
from hotelpulse.plans.archive import ARCHIVE_PARTITION, PROXY_COLUMNS, SEARCH_COLUMNS
from hotelpulse.plans.requests import resolve_as_of
from hotelpulse.session import run_dir
from hotelpulse.sinks.parts import last_marks, read_parts, replace_parts
from hotelpulse.sources.tables import REQUEST_KEY, latest_rows, read_table, second_slice
from hotelpulse.streaming.common import run, stream_named

SEARCHES, PROXIES = "search_request_second", "query_proxy_request_second"

_KEY = ("trade_id int, xml_book_login string, search_hour int, request_processor string, brand_id int, sales_channel_id int, "
        "search_geo_level int, geo_level1_id int, geo_level2_id int, arrival_date date, duration int, adults int, children int, "
        "success string, property_reference_count long, property_count long")
_TIMES = ", ".join(f"{m} long, {m}_p50 double, {m}_p95 double, {m}_p99 double" for m in ("total_time", "processing_time"))
ARCHIVE_COLUMNS = f"search_date timestamp, {_KEY}, {_TIMES}, search_count long"
HOURLY_COLUMNS = f"search_date date, {_KEY}, priced_room_count long, {_TIMES}, search_count long"


#: The part of searches without any readable time.
NO_TIME = -1


def event_hour(second: str | Column) -> Column:
    return F.floor((F.col(second) if isinstance(second, str) else second) / F.lit(3600)).cast("long")


def schema_of(hourly: bool) -> StructType:
    return _parse_datatype_string(HOURLY_COLUMNS if hourly else ARCHIVE_COLUMNS)


def refresh_hours(searches: DataFrame, proxy: DataFrame, changed: DataFrame, path: str, marks: dict[str, int],
                  hourly: bool = False, until: int | None = None) -> None:
    """Recompute and replace every archive hour that the ids in ``changed`` touch.

    ``searches`` and ``proxy`` hold all stored versions; rows later than ``until`` do not count.  Only the keys of
    history are read to find the hours; whole rows are read for the hours' searches alone.
    """
    untimed = parse_event_time("request_info.start_utc_timestamp").isNull()
    searches = searches.withColumn("hours", F.array(event_hour("query_second"), F.when(untimed, F.lit(NO_TIME).cast("long"))))
    proxy = proxy.withColumn("hours", F.array(event_hour("query_second")))

    def hours_of(rows: DataFrame) -> DataFrame:
        return rows.join(changed, "query_uuid", "left_semi").select(F.explode("hours").alias("hour"))

    found = hours_of(searches).union(hours_of(proxy)).where("hour IS NOT NULL").distinct().collect()
    hours = sorted(r[0] for r in found)  # one value per hour of history
    if not hours:
        return
    if until is not None:
        searches, proxy = (rows.where(F.col("query_second") <= until) for rows in (searches, proxy))

    def ids_in_hours(rows: DataFrame) -> DataFrame:
        if hours[0] != NO_TIME:
            rows = second_slice(rows, hours[0] * 3600, hours[-1] * 3600 + 3599)
        return rows.where(F.arrays_overlap("hours", F.array(*[F.lit(h).cast("long") for h in hours]))).select("query_uuid")

    ids = ids_in_hours(searches).union(ids_in_hours(proxy)).distinct()
    current = [latest_rows(rows.join(ids, "query_uuid", "left_semi"), REQUEST_KEY) for rows in (searches, proxy)]
    with_request = parse_event_time("client_request_utc_timestamp").isNotNull()
    filed = event_hour(F.when(with_request, F.col("proxy_second")).otherwise(F.col("query_second")))
    filed = F.when(F.col("search_date").isNull(), NO_TIME).otherwise(filed)
    rows = archive_rows(*current, defaults_before_join=not hourly).withColumn(ARCHIVE_PARTITION, filed)
    rows = as_archive_types(rows.where(F.col(ARCHIVE_PARTITION).isin(hours)))
    replace_parts((rollup_hourly if hourly else rollup)(rows, ARCHIVE_PARTITION), path, ARCHIVE_PARTITION, hours, marks)


def _stored_rows(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """All stored versions of searches and proxy records, with the columns that the archive reads."""
    return tuple(
        read_table(spark, tables, name).select(*REQUEST_KEY, *columns, "ingest_seq")
        for name, columns in ((SEARCHES, SEARCH_COLUMNS), (PROXIES, PROXY_COLUMNS))
    )


def newest(rows: DataFrame) -> int:
    return rows.agg(F.max("ingest_seq")).first()[0] or 0


def run_hourly_archive(spark: SparkSession, tables: str, as_of: int, archive: str) -> None:
    """Bring the hourly archive table at ``archive`` up to ``as_of``, from rows whose event second is not later.

    What changed since the last run is what arrived since, or lies between the two runs' times.  The result is
    that of a single run, also when runs repeat or go back in time.
    """
    before = last_marks(spark, archive)
    every = _stored_rows(spark, tables)
    marks = {"as_of": as_of, "searches": newest(every[0]), "proxies": newest(every[1])}
    changed = []
    for rows, mark in zip(every, ("searches", "proxies"), strict=True):
        counts = F.col("query_second") <= as_of
        if before:
            counts = counts != ((F.col("query_second") <= before["as_of"]) & (F.col("ingest_seq") <= before[mark]))
        changed.append(rows.where(counts).select("query_uuid"))
    refresh_hours(*every, changed[0].union(changed[1]).distinct(), archive, marks, hourly=True, until=as_of)


def trade_search_archive_corrected_run(spark: SparkSession, tables: str, as_of=None, archive: str | None = None) -> DataFrame:
    """Keep the hourly archive current in its own table: a run five minutes earlier, then two for ``as_of``.

    Returns the table's rows.  ``archive`` defaults to a fresh table under the session's checkpoint folder.
    """
    as_of = resolve_as_of(spark, tables, as_of, SEARCHES)
    archive = archive or run_dir(spark, "hourly_archive")
    for when in (as_of - 300, as_of, as_of):
        run_hourly_archive(spark, tables, when, archive)
    return read_archive_hours(spark, archive, hourly=True)


def read_archive_hours(spark: SparkSession, archive: str, hourly: bool = False) -> DataFrame:
    """The rows of an archive table kept by this module."""
    return read_parts(spark, archive, ARCHIVE_PARTITION, schema_of(hourly))


def refresh_archive_batch(spark: SparkSession, tables: str, batch: DataFrame, archive: str) -> None:
    """Refile the searches of a batch, and all those whose proxy records arrived since the last one."""
    searches, proxy = _stored_rows(spark, tables)
    before, arrived = last_marks(spark, archive), newest(proxy)
    late = proxy.where(F.col("ingest_seq") > before.get("proxies", -1)).select("query_uuid")
    changed = batch.select("query_uuid").union(late).distinct()
    refresh_hours(searches, proxy, changed, archive, {"proxies": arrived})


def refresh_archive(spark: SparkSession, tables: str, archive: str, checkpoint: str,
                    max_files_per_trigger: int | None = None, processing_time: str | None = None) -> None:
    """Run the archive refresh stream (drain and stop by default)."""
    searches = stream_named(spark, tables, SEARCHES, max_files_per_trigger).select("query_uuid")
    writer = searches.writeStream.foreachBatch(lambda batch, _: refresh_archive_batch(spark, tables, batch, archive))
    run(writer, checkpoint, processing_time)


def stream_archive_refresh(spark: SparkSession, tables: str, archive: str | None = None,
                           checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the search archive current as searches stream in; return the archive afterwards."""
    root = run_dir(spark, "archive_refresh")
    archive = archive or f"{root}/archive"
    refresh_archive(spark, tables, archive, checkpoint or f"{root}/checkpoint", max_files_per_trigger)
    return read_archive_hours(spark, archive)
