"""Best-fit packing of documents into training sequences, with certified bin counts.

Documents are tokenised, cut where they exceed a sequence, and packed best-fit decreasing in
groups of bounded size.  A dual-feasible function maps lengths so that their sum bounds the
number of sequences from below; a group that reaches its bound is certified and done.  The
other groups put what lies in their unfilled sequences together, deal it out anew and run
again; the new packing is taken if it needs fewer sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotelpulse.llm.arrays import blocks
from hotelpulse.llm.tables import checkpointed
from hotelpulse.llm.vocabularies import byte_level

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
#: Pieces packed in one task.
GROUP_PIECES = 10_000
ROUNDS = 3

def cut(n: int, size: int = SEQUENCE_TOKENS) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document: whole sequences, after a shorter first piece if any."""
    first = n % size or size
    return [(0, first), *((start, size) for start in range(first, n, size))]


def tokenised(docs: DataFrame, vocabulary: str) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32.  Null text counts as empty."""

    def pieces(text: str | None) -> list[dict]:
        ids = np.array([*byte_level(vocabulary).encode(text or ""), END_OF_DOCUMENT], "<u4")
        return [{"start": a, "length": n, "ids_crc32": zlib.crc32(ids[a : a + n])} for a, n in cut(len(ids))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]))
        for batch in batches:
            for part in blocks(batch):
                found = pa.array([pieces(x.as_py()) for x in part.column("text")], kind)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), found], ["doc_id", "pieces"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, pieces array<struct<start:long,length:long,ids_crc32:long>>"
    cut_up = docs.select("doc_id", "text").mapInArrow(run, schema)
    return cut_up.select("doc_id", F.posexplode("pieces").alias("piece", "p")).select("doc_id", "piece", "p.*")


def lower_bound(lengths: np.ndarray, size: int = SEQUENCE_TOKENS) -> int:
    """The fewest sequences that any packing needs, by the best of a family of dual-feasible functions.

    For a threshold k, pieces over size - k count as whole sequences, pieces under k as nothing and the
    others by their length.
    """
    count = np.bincount(lengths, minlength=size + 1)
    total = np.concatenate(([0], np.cumsum(count * np.arange(size + 1))))
    number = np.concatenate(([0], np.cumsum(count)))
    k = np.arange(size // 2 + 1)
    whole = number[-1] - number[size - k + 1]
    middle = total[size - k + 1] - total[k]
    return int(np.max(whole + -(-middle // size)))


def best_fit_decreasing(lengths: np.ndarray, size: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, and the free room of each sequence."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    open_rooms = 0  # bit r is set if a sequence has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fitting = open_rooms >> n
        if fitting:
            r = n + (fitting & -fitting).bit_length() - 1
            chosen = by_room[r].pop()
            if not by_room[r]:
                open_rooms ^= 1 << r
        else:
            chosen, r = len(room), size
            room.append(size)
        sequence[i], offset[i] = chosen, size - r
        room[chosen] = r - n
        if r > n:
            by_room[r - n].append(chosen)
            open_rooms |= 1 << (r - n)
    return sequence, offset, np.array(room, np.int64)


def packed_groups(pieces: DataFrame, n: int, round_number: int) -> DataFrame:
    """`pieces` dealt into groups and packed; `settled` says whether a piece's place is final.

    Places are final in certified groups and in full sequences.
    """

    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy()
        sequence, offset, room = best_fit_decreasing(lengths)
        settled = (room[sequence] == 0) | (len(room) == lower_bound(lengths))
        first = (round_number << 56) + (key[0].as_py() << 24)
        new = {"sequence_id": pa.array(sequence + first), "offset": pa.array(offset), "settled": pa.array(settled)}
        return pa.table({c: table.column(c) for c in table.column_names if c != "group" and c not in new} | new)

    groups = F.pmod(F.xxhash64("doc_id", "piece", F.lit(round_number)), F.lit(n)).alias("group")
    id_type = pieces.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, settled boolean"
    return pieces.select("doc_id", "piece", "start", "length", "ids_crc32", groups).groupBy("group").applyInArrow(pack, schema)


def pack_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """One row per piece of a document with its sequence and its place there.

    `vocabulary` is the path of a byte-level vocabulary that all workers can read.  Texts may have any length.
    """
    pieces = checkpointed(tokenised(docs, vocabulary))
    done: list[DataFrame] = []
    left, best = pieces, None
    for number in range(ROUNDS):
        n = left.count() // GROUP_PIECES + 1
        packed = checkpointed(packed_groups(left, n, number))
        if best is not None:
            before, after = (x.select("sequence_id").distinct().count() for x in (best, packed))
            if after >= before:
                break
        done.append(packed.filter("settled"))
        best = left = packed.filter("NOT settled")
        if n == 1 or left.isEmpty():
            break
    every = best
    for x in done:
        every = every.unionByName(x)
    return every.drop("settled")
