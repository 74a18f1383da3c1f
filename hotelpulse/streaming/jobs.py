"""Streaming jobs other than ingest: replayable scans, proxy readers, late data, sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotelpulse.decode.ingest import ENVELOPES
from hotelpulse.functions.time import parse_event_time
from hotelpulse.operators.enrich import LABELS, with_dimensions
from hotelpulse.plans import sqltext as S
from hotelpulse.session import run_dir
from hotelpulse.sources.dimensions import load_dimensions
from hotelpulse.streaming.common import run, stream_named


def _dirs(spark: SparkSession, name: str, out: str | None, checkpoint: str | None) -> tuple[str, str]:
    root = run_dir(spark, name)
    return out or f"{root}/out", checkpoint or f"{root}/checkpoint"


def message_stream_scan(spark: SparkSession, tables: str, queue: str = "SearchRequest",
                        out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Stream the raw messages of one queue to a Parquet folder; return what it holds.

    Bodies are copied unchanged; redeliveries stay separate rows.  The file
    sink commits each batch with the checkpoint, so a restart neither skips
    nor repeats an envelope.
    """
    out, checkpoint = _dirs(spark, "message_scan", out, checkpoint)
    scan = stream_named(spark, tables, ENVELOPES).where(F.col("queue") == queue).select(
        "ingest_seq", "body", "received_at"
    )
    run(scan.writeStream.format("parquet").option("path", out), checkpoint)
    return spark.read.parquet(out)


def union_proxy_streams(spark: SparkSession, tables: str, readers: int = 3,
                        out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Several readers share the proxy queue (each envelope to one reader); their union, kept whole.

    Each reader is its own stream source with its own offsets in the
    checkpoint; envelopes are split between them by ``ingest_seq``.
    """
    out, checkpoint = _dirs(spark, "proxy_readers", out, checkpoint)

    def reader(i: int) -> DataFrame:
        envelopes = stream_named(spark, tables, ENVELOPES).where(F.col("queue") == "QueryProxyRequest")
        return envelopes.where(F.pmod(F.col("ingest_seq"), F.lit(readers)) == i).select("ingest_seq", "body")

    parts = [reader(i) for i in range(readers)]
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part)
    run(merged.writeStream.format("parquet").option("path", out), checkpoint)
    return spark.read.parquet(out)


def stream_late_data(spark: SparkSession, tables: str, delay: str = "5 minutes",
                     out: str | None = None, checkpoint: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Five-minute search counts with an event-time allowance of ``delay``, emitted once per window.

    Append mode with a watermark: a window is written when the watermark
    passes its end and never revised; rows arriving later than the allowance
    may be left out.
    """
    out, checkpoint = _dirs(spark, "late_data", out, checkpoint)
    searches = stream_named(spark, tables, "search_request_second", max_files_per_trigger).select(
        parse_event_time("request_info.start_utc_timestamp").alias("event_time")
    )
    counts = (
        searches.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", "5 minutes"))
        .agg(F.count(F.lit(1)).alias("search_count"))
        .select(F.col("window.end").alias("time"), "search_count")
    )
    run(counts.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint)
    return spark.read.parquet(out)


def parquet_append_sink(spark: SparkSession, tables: str, out: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Append every proxy row's id and login to a Parquet folder, exactly once across restarts."""
    out, checkpoint = _dirs(spark, "proxy_logins", out, checkpoint)
    rows = stream_named(spark, tables, "query_proxy_request_second").select("query_uuid", "xml_booking_login")
    run(rows.writeStream.format("parquet").option("path", out), checkpoint)
    return spark.read.parquet(out)


def stream_booking_counts(spark: SparkSession, tables: str, delay: str = "5 minutes",
                          out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Bookings joined to the streaming proxy rows and to the dimensions, counted per window and group.

    Both streams carry a watermark; repeated deliveries of a stored key are
    dropped within it, and the left join is bounded in event time, so join
    state is dropped as the watermark moves.  Windows are emitted once, in
    append mode.
    """
    out, checkpoint = _dirs(spark, "booking_counts_stream", out, checkpoint)
    books = (
        stream_named(spark, tables, "book_request_second")
        .select("query_second", "query_uuid", "brand_id", "sales_channel_id", "trade_id",
                parse_event_time("start_utc_timestamp").alias("book_time"))
        .withWatermark("book_time", delay)
        .dropDuplicatesWithinWatermark(["query_second", "query_uuid"])
        .drop("query_second")
    )
    proxy = (
        stream_named(spark, tables, "query_proxy_request_second")
        .select("query_second", F.col("query_uuid").alias("proxy_query_uuid"), "xml_booking_login",
                parse_event_time("client_request_utc_timestamp").alias("proxy_time"))
        .withWatermark("proxy_time", delay)
        .dropDuplicatesWithinWatermark(["query_second", "proxy_query_uuid"])
        .drop("query_second")
    )
    labelled = with_dimensions(books, load_dimensions(spark, tables))
    joined = labelled.join(
        proxy,
        F.expr(
            "query_uuid = proxy_query_uuid AND proxy_time BETWEEN book_time - INTERVAL 1 MINUTE "
            "AND book_time + INTERVAL 1 MINUTE"
        ),
        "leftOuter",
    )
    counts = (
        joined.groupBy(F.window("book_time", "5 minutes"), *LABELS)
        .agg(F.count(F.lit(1)).alias("booking_count"))
        .select(F.col("window.end").alias("time"), *LABELS, "booking_count")
    )
    run(counts.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint)
    return spark.read.parquet(out)


PARQUET_APPEND_SINK_SQL = "SELECT query_uuid, xml_booking_login FROM query_proxy_request_second"
# Drained in one pass, every row is counted and a window is emitted once the
# watermark (latest event time minus five minutes) reaches its end.
STREAM_LATE_DATA_SQL = f"""
    WITH e AS (SELECT {S.ts('request_info.start_utc_timestamp')} AS ts FROM search_request_second),
    w AS (SELECT make_timestamp((epoch_us(ts) // 300000000 + 1) * 300000000) AS time FROM e WHERE ts IS NOT NULL)
    SELECT time, count(*) AS search_count FROM w
    WHERE time <= (SELECT max(ts) FROM e) - INTERVAL 5 MINUTE
    GROUP BY time"""
