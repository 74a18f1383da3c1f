"""Streaming ingest: queue envelopes decoded and upserted into the keyed request tables.

Each micro-batch of envelopes is cached once, decoded per queue, and its
storable rows are written as a new delta folder of the queue's table
(``<out>/<table>/batch=<id>``); rejected envelopes go to ``<out>/rejects``.
The current state of a table is its stored rows plus all deltas, resolved to
the highest ``ingest_seq`` per key, so replays and out-of-order batches give
the same state.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotelpulse.decode.ingest import ENVELOPES, store_batch
from hotelpulse.decode.messages import QUEUES
from hotelpulse.session import run_dir
from hotelpulse.sources.tables import merged_table
from hotelpulse.streaming.common import run, stream_named


def start_ingest(spark: SparkSession, tables: str, out: str, checkpoint: str,
                 queues: list[str] | None = None, processing_time: str | None = None,
                 max_files_per_trigger: int | None = None) -> None:
    """Run the ingest stream over ``message_envelopes`` (drain and stop by default)."""
    queues = list(queues or QUEUES)
    envelopes = stream_named(spark, tables, ENVELOPES, max_files_per_trigger)
    writer = envelopes.writeStream.foreachBatch(lambda df, bid: store_batch(df, bid, out, queues))
    run(writer, checkpoint, processing_time)


def table_state(spark: SparkSession, tables: str | None, out: str, queue: str) -> DataFrame:
    """Stored rows of a queue's table plus all written deltas, latest row per key."""
    return merged_table(spark, tables, out, QUEUES[queue][2])


def stream_ingest(spark: SparkSession, tables: str, out: str | None = None, checkpoint: str | None = None,
                  processing_time: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest all nine queues by stream; return the surviving key and ``ingest_seq`` per table.

    By default the stream drains what is available and stops; pass
    ``processing_time`` (e.g. ``"20 seconds"``) to keep it running on a
    schedule.  Rerunning with the same ``out`` and ``checkpoint`` resumes.
    """
    root = run_dir(spark, "stream_ingest")
    out = out or f"{root}/tables"
    checkpoint = checkpoint or f"{root}/checkpoint"
    start_ingest(spark, tables, out, checkpoint, processing_time=processing_time,
                 max_files_per_trigger=max_files_per_trigger)
    parts = []
    for queue, (_, _, table, key) in QUEUES.items():
        state = table_state(spark, tables, out, queue)
        source = F.col("source") if "source" in key else F.lit(None).cast("string")
        parts.append(state.select(F.lit(table).alias("table_name"), "query_second", "query_uuid",
                                  source.alias("source"), "ingest_seq"))
    return functools.reduce(DataFrame.unionByName, parts)


def request_table_upsert(spark: SparkSession, tables: str, out: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Upsert decoded searches into the search table by stream; return its final keys."""
    root = run_dir(spark, "search_upsert")
    out = out or f"{root}/tables"
    checkpoint = checkpoint or f"{root}/checkpoint"
    start_ingest(spark, tables, out, checkpoint, queues=["SearchRequest"])
    return table_state(spark, tables, out, "SearchRequest").select("query_second", "query_uuid", "ingest_seq", "host")
