"""Executor-side message codec used inside ``mapInArrow``.

Message classes are built once per Python worker from the serialized
declarations, using the protobuf runtime, so decoding follows the wire format
exactly: unknown fields are skipped, repeated numbers may be packed or not,
and unknown enum numbers read as the enum's default.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

from hotelpulse.decode.messages import ENUMS, MESSAGES, file_descriptor_bytes, struct_type

_CLASSES: dict[str, type] = {}


def message_class(name: str) -> type:
    if not _CLASSES:
        from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

        pool = descriptor_pool.DescriptorPool()
        pool.Add(descriptor_pb2.FileDescriptorProto.FromString(file_descriptor_bytes()))
        for msg in MESSAGES:
            _CLASSES[msg] = message_factory.GetMessageClass(pool.FindMessageTypeByName(f"hotelpulse.{msg}"))
    return _CLASSES[name]


def _text(value):
    # proto2 parsing does not check UTF-8; text that is not valid UTF-8 comes
    # back as bytes, and such a body is not a valid encoding of the message.
    if isinstance(value, bytes):
        raise ValueError("string field is not valid UTF-8")
    return value


def to_record(msg, name: str) -> dict:
    """A decoded message as nested Python values, defaults filled in."""
    out = {}
    for field in MESSAGES[name]:
        fname, kind = field[0], field[1]
        value = getattr(msg, fname)
        if len(field) > 3:
            if kind == "string":
                out[fname] = [_text(v) for v in value]
            elif kind == "int32" or kind in ENUMS:
                out[fname] = list(value)
            else:
                out[fname] = [to_record(v, kind) for v in value]
        elif kind in MESSAGES:
            out[fname] = to_record(value, kind)
        elif kind == "string":
            out[fname] = _text(value)
        else:
            out[fname] = value
    return out


def decode(body: bytes | None, name: str) -> dict | None:
    """Decode one body; None when it is not a valid encoding of ``name``."""
    if body is None:
        return None
    try:
        return to_record(message_class(name).FromString(body), name)
    except Exception:
        return None


def field_at(record: dict, path: str):
    value = record
    for part in path.split("."):
        value = value[part]
    return value


def _arrow_type(spark_type):
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(spark_type)


def decode_batches(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[pa.RecordBatch]:
    """Decode ``body`` of each envelope batch into the message's columns.

    Output columns: ``ingest_seq``, ``decoded`` (false for a corrupt body,
    whose message columns are then NULL), then the message fields.
    """
    schema = struct_type(name)
    arrow_fields = [(f.name, _arrow_type(f.dataType)) for f in schema.fields]
    for batch in batches:
        seqs = batch.column("ingest_seq")
        records = [decode(b, name) for b in batch.column("body").to_pylist()]
        arrays = [seqs, pa.array([r is not None for r in records], pa.bool_())]
        for fname, atype in arrow_fields:
            arrays.append(pa.array([None if r is None else r[fname] for r in records], atype))
        yield pa.RecordBatch.from_arrays(arrays, names=["ingest_seq", "decoded", *[f for f, _ in arrow_fields]])


def event_time_batches(batches: Iterator[pa.RecordBatch], queues: dict) -> Iterator[pa.RecordBatch]:
    """For envelopes of any queue: the body, whether it decodes, and its event-time text.

    ``queues`` maps a queue name to ``(message, event_time_path)``.  An
    envelope of a queue not in the map counts as not decodable.
    """
    for batch in batches:
        decoded, times = [], []
        for queue, body in zip(batch.column("queue").to_pylist(), batch.column("body").to_pylist()):
            spec = queues.get(queue)
            record = decode(body, spec[0]) if spec else None
            decoded.append(record is not None)
            times.append(None if record is None else field_at(record, spec[1]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("ingest_seq"), batch.column("queue"), pa.array(decoded, pa.bool_()),
             pa.array(times, pa.string()), batch.column("body")],
            names=["ingest_seq", "queue", "decoded", "event_time", "body"],
        )
