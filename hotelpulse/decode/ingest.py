"""Decode queue envelopes into stored request rows, and quarantine what cannot be stored.

Envelopes are ``(ingest_seq, queue, body, received_at)``.  Each queue carries
one message type.  A body that does not decode, or whose event time is absent
or unreadable, is rejected with a reason; every other body becomes a typed row
bucketed by the epoch second of its event time.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hotelpulse.decode import codec
from hotelpulse.decode.messages import QUEUES, struct_type
from hotelpulse.functions.labels import normalize_rooms
from hotelpulse.functions.time import epoch_second
from hotelpulse.session import run_concurrently, run_dir
from hotelpulse.sources.tables import HOUR_COLUMN, merged_table, read_table

ENVELOPES = "message_envelopes"


def decoded_schema(message: str) -> T.StructType:
    return T.StructType(
        [T.StructField("ingest_seq", T.LongType()), T.StructField("decoded", T.BooleanType())]
        + list(struct_type(message).fields)
    )


def decode_envelopes(envelopes: DataFrame, queue: str) -> DataFrame:
    """Envelopes of one queue decoded to the message's columns, plus ``query_second``.

    ``decoded`` is false for a corrupt body; ``query_second`` is NULL when the
    event time is absent or unreadable.
    """
    message, time_path = QUEUES[queue][:2]
    bodies = envelopes.where(F.col("queue") == queue).select("ingest_seq", "body")
    out = bodies.mapInArrow(lambda it: codec.decode_batches(it, message), decoded_schema(message))
    return out.withColumn("query_second", epoch_second(F.col(time_path)))


def stored_rows(decoded: DataFrame, queue: str) -> DataFrame:
    """Decoded rows that can be stored, in the stored table's column order."""
    message = QUEUES[queue][0]
    fields = [f.name for f in struct_type(message).fields]
    ok = decoded.where(F.col("decoded") & F.col("query_second").isNotNull())
    if "rooms" in fields and message in ("BookRequest", "PreBookRequest"):
        ok = ok.withColumn("rooms", normalize_rooms("rooms"))
    return ok.select("query_second", *fields, "ingest_seq")


def decoded_queue(spark: SparkSession, tables: str, queue: str) -> DataFrame:
    """All storable rows of a queue, not yet resolved per key."""
    return stored_rows(decode_envelopes(read_table(spark, tables, ENVELOPES), queue), queue)


REJECTS = "rejects"


def store_batch(batch: DataFrame, batch_id: int, out: str, queues: list[str]) -> None:
    """Decode one batch of envelopes; write each queue's rows and the rejects as batch folders.

    Rows go to ``<out>/<table>/batch=<id>``, partitioned by event hour so
    later slices prune, and rejected envelopes, with body and reason, to
    ``<out>/rejects/batch=<id>``.  Each folder is overwritten, so writing the
    same batch again changes nothing.  The wanted queues are cached once; the rejects
    come from a lighter pass that only reads each body's event time (caching
    every decoded queue for both outputs measured slower).  When every queue
    is ingested, envelopes of an unknown queue are rejected as corrupt.
    """
    if set(queues) != set(QUEUES):
        batch = batch.where(F.col("queue").isin(queues))
    batch = batch.persist()

    def write_queue(queue: str) -> None:
        rows = stored_rows(decode_envelopes(batch, queue), queue)
        hour = F.floor(F.col("query_second") / F.lit(3600)).cast("bigint")
        (
            rows.withColumn(HOUR_COLUMN, hour).write.mode("overwrite").partitionBy(HOUR_COLUMN)
            .parquet(f"{out}/{QUEUES[queue][2]}/batch={batch_id}")
        )

    def write_rejects() -> None:
        rejects(batch).write.mode("overwrite").parquet(f"{out}/{REJECTS}/batch={batch_id}")

    try:
        run_concurrently([lambda q=q: write_queue(q) for q in queues] + [write_rejects])
    finally:
        batch.unpersist()


def _batch_id(batch_id: int | None) -> int:
    return int(time.time() * 1000) if batch_id is None else batch_id


def ingest_queue(spark: SparkSession, tables: str, queue: str, out: str | None = None,
                 batch_id: int | None = None) -> DataFrame:
    """Decode a queue's envelopes, store them under ``out`` and return them one per key.

    ``out`` is a folder of delta batches (a fresh one under the checkpoint
    folder by default); the latest delivery of each key wins.
    """
    out = out or run_dir(spark, "ingest")
    store_batch(read_table(spark, tables, ENVELOPES), _batch_id(batch_id), out, [queue])
    return merged_table(spark, None, out, QUEUES[queue][2])


def rejects(envelopes: DataFrame) -> DataFrame:
    """Envelopes that cannot be stored, with reason ``corrupt`` or ``no_event_time`` and their body."""
    specs = {q: (v[0], v[1]) for q, v in QUEUES.items()}
    schema = T.StructType([
        T.StructField("ingest_seq", T.LongType()), T.StructField("queue", T.StringType()),
        T.StructField("decoded", T.BooleanType()), T.StructField("event_time", T.StringType()),
        T.StructField("body", T.BinaryType()),
    ])
    checked = envelopes.select("ingest_seq", "queue", "body").mapInArrow(
        lambda it: codec.event_time_batches(it, specs), schema
    )
    reason = F.when(~F.col("decoded"), F.lit("corrupt")).when(
        epoch_second("event_time").isNull(), F.lit("no_event_time")
    )
    return checked.select("ingest_seq", "queue", reason.alias("reason"), "body").where(F.col("reason").isNotNull())


def ingest_book(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """BookRequest messages stored as booking rows, one per key."""
    return ingest_queue(spark, tables, "BookRequest", out)


def ingest_pre_book(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """PreBookRequest messages stored as pre-booking rows, one per key."""
    return ingest_queue(spark, tables, "PreBookRequest", out)


def ingest_search(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """SearchRequest messages stored as search rows (nested request and response), one per key."""
    return ingest_queue(spark, tables, "SearchRequest", out)


def ingest_supplier_search(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """SupplierSearchRequest messages stored as call rows, one per key and supplier."""
    return ingest_queue(spark, tables, "SupplierSearchRequest", out)


def ingest_supplier_pre_book(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """SupplierPreBookRequest messages stored as call rows, one per key and supplier."""
    return ingest_queue(spark, tables, "SupplierPreBookRequest", out)


def ingest_supplier_book(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """SupplierBookRequest messages stored as call rows, one per key and supplier."""
    return ingest_queue(spark, tables, "SupplierBookRequest", out)


def ingest_query_proxy(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """QueryProxyRequest messages stored as proxy rows (times kept as text), one per key."""
    return ingest_queue(spark, tables, "QueryProxyRequest", out)


def ingest_cmi(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """CMIRequest messages stored as CMI rows, one per key."""
    return ingest_queue(spark, tables, "CMIRequest", out)


def ingest_cmi_batch(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """CMIBatchRequest messages stored as CMI batch rows, one per key."""
    return ingest_queue(spark, tables, "CMIBatchRequest", out)


def ingest_rejects(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Quarantine envelopes of any queue that cannot be stored; return (ingest_seq, queue, reason).

    The rejects table under ``out`` keeps the body too, so a fixed decoder can
    replay them.
    """
    out = out or run_dir(spark, "rejects")
    envelopes = read_table(spark, tables, ENVELOPES)
    rejects(envelopes).write.mode("overwrite").parquet(f"{out}/{REJECTS}")
    return spark.read.parquet(f"{out}/{REJECTS}").select("ingest_seq", "queue", "reason")
