"""Search archive rollup: searches with their proxy records, on 15 account and search keys.

Measures are sums and **exact** latency percentiles.  Spark's ``percentile``
keeps a value-to-count map per group and merges those maps map-side, and the
latencies are whole seconds, so a group's buffer holds at most a few hundred
distinct values however many searches it has: a hot account does not need
its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotelpulse.functions.labels import adults_total, children_total, processor_name
from hotelpulse.functions.time import epoch_second, parse_event_time, utc_date, utc_hour

ARCHIVE_KEY = [
    "search_date", "trade_id", "xml_book_login", "search_hour", "request_processor", "brand_id",
    "sales_channel_id", "search_geo_level", "geo_level1_id", "geo_level2_id", "arrival_date", "duration",
    "adults", "children", "success",
]
PERCENTILES = [0.5, 0.95, 0.99]


def archive_searches(searches: DataFrame) -> DataFrame:
    """Flatten current search rows to the fields the archive reads."""
    ri, rs = "request_info", "response_info"
    return searches.select(
        "query_uuid",
        "query_second",
        F.col(f"{ri}.start_utc_timestamp").alias("start_utc_timestamp"),
        F.col(f"{ri}.end_utc_timestamp").alias("end_utc_timestamp"),
        F.col(f"{ri}.trade_id").alias("trade_id"),
        F.col(f"{ri}.brand_id").alias("brand_id"),
        F.col(f"{ri}.sales_channel_id").alias("sales_channel_id"),
        F.col(f"{ri}.search_geo_level").alias("search_geo_level"),
        F.col(f"{ri}.geo_level1_id").alias("geo_level1_id"),
        F.col(f"{ri}.geo_level2_id").alias("geo_level2_id"),
        F.col(f"{ri}.arrival_date").alias("arrival_date"),
        F.col(f"{ri}.duration").alias("duration"),
        adults_total(f"{ri}.rooms").alias("adults"),
        children_total(f"{ri}.rooms").alias("children"),
        F.col(f"{rs}.success").alias("success"),
        F.col(f"{rs}.property_reference_count").alias("property_reference_count"),
        F.col(f"{rs}.property_count").alias("property_count"),
        F.col(f"{rs}.priced_room_count").alias("priced_room_count"),
    )


def archive_proxies(proxy: DataFrame, defaults_before_join: bool) -> DataFrame:
    """Proxy id, login, processor name and client times.

    With ``defaults_before_join`` the ``unknown``/``UnknownPlatform`` defaults
    are applied here, so a search without a proxy row keeps NULLs.
    """
    login, proc = F.col("xml_booking_login"), processor_name("request_processor")
    if defaults_before_join:
        login = F.coalesce(login, F.lit("unknown"))
        proc = F.coalesce(proc, F.lit("UnknownPlatform"))
    return proxy.select(
        F.col("query_uuid").alias("proxy_query_uuid"),
        F.col("query_second").alias("proxy_second"),
        login.alias("xml_book_login"),
        proc.alias("request_processor"),
        "client_request_utc_timestamp",
        "client_response_utc_timestamp",
    )


def archive_rows(searches: DataFrame, proxy: DataFrame, defaults_before_join: bool = True) -> DataFrame:
    """Searches left-joined to proxy rows with the archive's derived fields."""
    joined = archive_searches(searches).join(
        archive_proxies(proxy, defaults_before_join),
        F.col("query_uuid") == F.col("proxy_query_uuid"),
        "left",
    )
    if not defaults_before_join:
        joined = joined.withColumn("xml_book_login", F.coalesce("xml_book_login", F.lit("unknown"))).withColumn(
            "request_processor", F.coalesce("request_processor", F.lit("UnknownPlatform"))
        )
    search_date = F.coalesce(
        parse_event_time("client_request_utc_timestamp"), parse_event_time("start_utc_timestamp")
    )
    response = F.coalesce(
        parse_event_time("client_response_utc_timestamp"), parse_event_time("end_utc_timestamp")
    )
    return (
        joined.withColumn("search_date", search_date)
        .withColumn("total", F.unix_seconds(response) - F.unix_seconds(F.col("search_date")))
        .withColumn("processing", epoch_second("end_utc_timestamp") - epoch_second("start_utc_timestamp"))
        .withColumn("search_hour", utc_hour(F.col("search_date")))
    )


def _measures(with_priced_rooms: bool) -> list[Column]:
    out = [
        F.sum(F.col("property_reference_count").cast("bigint")).alias("property_reference_count"),
        F.sum(F.col("property_count").cast("bigint")).alias("property_count"),
    ]
    if with_priced_rooms:
        out.append(F.sum(F.col("priced_room_count").cast("bigint")).alias("priced_room_count"))
    out += [
        F.sum("total").alias("total_time"),
        F.percentile("total", PERCENTILES).alias("_total_p"),
        F.sum("processing").alias("processing_time"),
        F.percentile("processing", PERCENTILES).alias("_processing_p"),
        F.count(F.lit(1)).alias("search_count"),
    ]
    return out


def _spread(df: DataFrame, with_priced_rooms: bool, parts: tuple[str, ...]) -> DataFrame:
    sums = ["property_reference_count", "property_count"] + (["priced_room_count"] if with_priced_rooms else [])
    return df.select(
        *ARCHIVE_KEY, *sums,
        "total_time",
        *[F.col("_total_p")[i].alias(f"total_time_p{int(p * 100)}") for i, p in enumerate(PERCENTILES)],
        "processing_time",
        *[F.col("_processing_p")[i].alias(f"processing_time_p{int(p * 100)}") for i, p in enumerate(PERCENTILES)],
        "search_count", *parts,
    )


def rollup(rows: DataFrame, *parts: str) -> DataFrame:
    """Group on the 15 keys, ``search_date`` at full precision.

    ``parts`` name further columns that follow from the key, such as the table part a row belongs to.
    """
    return _spread(rows.groupBy(*ARCHIVE_KEY, *parts).agg(*_measures(False)), False, parts)


def rollup_hourly(rows: DataFrame, *parts: str) -> DataFrame:
    """Group with ``search_date`` cut to its UTC date, summing priced rooms too."""
    rows = rows.withColumn("search_date", utc_date(F.col("search_date")))
    return _spread(rows.groupBy(*ARCHIVE_KEY, *parts).agg(*_measures(True)), True, parts)


def as_archive_types(df: DataFrame) -> DataFrame:
    """Column types of the keyed archive table: a real date for ``arrival_date``.

    The arrival date is NULL unless its text is a valid ``yyyy-MM-dd``.  Convert rows
    before their rollup, so that searches with unreadable dates share a row.
    """
    arrival = utc_date(F.try_to_timestamp(F.concat("arrival_date", F.lit(" 00:00:00Z")), F.lit("yyyy-MM-dd HH:mm:ssX")))
    return df.withColumn("arrival_date", arrival)
