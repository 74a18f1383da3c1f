"""Alignment of two tokenizers' tokens over a corpus, with the corpus-wide count of every linked pair.

Two tokens are linked where their bytes overlap.  The links of a text fall into groups at the
places where both tokenizers end a token.  How good a link is shows in how often the corpus
links the same two ids, so every document needs counts over all others.

Counting is external: tasks write their (pair, document) records as sorted, compressed runs,
dealt by the second tokenizer's id.  A heap merges the runs id by id and counts each pair;
the runs are then read once more against the totals, and what each pair adds to a document
streams back.  A frequent id's runs are spread over several tasks, and no task holds more
than `SLICE_BYTES` of them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotelpulse.llm.arrays import blocks
from hotelpulse.llm.tables import checkpointed
from hotelpulse.llm.vocabularies import byte_level, pieces

#: Second-tokenizer ids are dealt into so many parts.
PARTS = 8
#: Compressed runs that one task merges.
SLICE_BYTES = 16_000_000
#: A pair is stored as one number: the second tokenizer's id times this, plus the first one's.
SIDE = 1 << 20

GROUPED = "doc long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, part int, run long, records binary"


@lru_cache(maxsize=4)
def rendered(size: int, last: str) -> np.ndarray:
    """Every id as text, followed by a comma (even places) or by `last` (odd places)."""
    return np.array([f"{i}{end}" for i in range(size) for end in (",", last)], object)


def packed(pair: np.ndarray, doc: np.ndarray, count: np.ndarray, numbers: np.ndarray) -> bytes:
    """A compressed run: records sorted by pair, and the numbers of the documents that `doc` counts through."""
    head = np.array([len(pair), len(numbers)], np.int64)
    parts = (head, np.diff(pair, prepend=0), numbers, doc.astype(np.int32), count.astype(np.int32))
    return zstandard.compress(b"".join(p.tobytes() for p in parts), 1)


def unpacked(run: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data = zstandard.decompress(run)
    n, docs = np.frombuffer(data, np.int64, 2)
    wide = np.frombuffer(data, np.int64, n + docs, 16)
    narrow = np.frombuffer(data, np.int32, 2 * n, 16 + 8 * (n + docs))
    return np.cumsum(wide[:n]), narrow[:n], narrow[n:], wide[n:]


def token_groups(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str) -> DataFrame:
    """Aligned documents, and between them the runs of their linked pairs.

    A document's row has its number `doc`, the counts and `groups`: the ids of both tokenizers, group by group,
    as `a1,a2|b1;a3|b2`.  A run's row has only `part`, `run` and `records`.  Texts that are null, empty or that a
    tokenizer does not give back byte for byte have no tokens.
    """

    def aligned(part: pa.RecordBatch) -> Iterator[dict]:
        first, second = byte_level(byte_vocabulary), pieces(piece_vocabulary)
        texts = part.column("text").to_pylist()
        ids_a, ids_b, n_a, n_b, size = [], [], *np.zeros((3, len(texts)), np.int64)
        for i, text in enumerate(texts):
            if not text:
                continue
            data = f" {text}".encode()
            a, b = first.encode(f" {text}"), second.encode(text)
            if first.fast.decode_bytes(a) == data == b"".join([second.tokens[x] for x in b]):
                ids_a.append(np.array(a, np.int64))
                ids_b.append(np.array(b, np.int64))
                n_a[i], n_b[i], size[i] = len(a), len(b), len(data)
        if not ids_a:
            zero = np.zeros(len(texts), np.int64)
            yield {"n_a": zero, "n_b": zero, "n_groups": zero, "n_links": zero, "groups": [""] * len(texts)}
            return
        a, b = np.concatenate(ids_a), np.concatenate(ids_b)
        end_a = np.cumsum(np.array([len(x) for x in first.tokens])[a])
        end_b = np.cumsum(np.array([len(x) for x in second.tokens])[b])
        marks = np.zeros(int(end_a[-1]) + 1, np.int8)
        marks[end_a] = 1
        marks[end_b] += 2
        ends = np.flatnonzero(marks)  # each link is the stretch up to one of these
        in_a, in_b, both = (marks[ends] & 1).astype(bool), marks[ends] > 1, marks[ends] == 3
        text_end = np.cumsum(size)
        owner = np.searchsorted(text_end, ends)  # texts without tokens end where the one before does
        pair = b[np.cumsum(in_b) - in_b] * SIDE + a[np.cumsum(in_a) - in_a]

        closed = ends[both]
        group_a, group_b = np.searchsorted(closed, end_a), np.searchsorted(closed, end_b)
        upto_a, upto_b = (np.cumsum(np.bincount(g, minlength=len(closed))) for g in (group_a, group_b))
        shown = np.empty(len(a) + len(b), object)
        shown[np.arange(len(a)) + np.append(0, upto_b)[group_a]] = rendered(len(first.tokens), "|")[2 * a + (closed[group_a] == end_a)]
        shown[np.arange(len(b)) + upto_a[group_b]] = rendered(len(second.tokens), ";")[2 * b + (closed[group_b] == end_b)]
        bounds = np.append(0, np.cumsum(n_a + n_b))
        yield {
            "n_a": n_a, "n_b": n_b,
            "n_groups": np.bincount(owner[both], minlength=len(texts)), "n_links": np.bincount(owner, minlength=len(texts)),
            "groups": ["".join(shown[x:y])[:-1] for x, y in zip(bounds[:-1], bounds[1:], strict=True)],
        }

        numbers = part.column("doc").to_numpy()
        record, count = np.unique((pair << 23) + owner, return_counts=True)
        pair, owner = record >> 23, record & ((1 << 23) - 1)
        for p in range(PARTS):
            mine = np.flatnonzero(pair // SIDE % PARTS == p)
            if len(mine):
                yield {"part": [p], "run": [int(numbers[0])], "records": [packed(pair[mine], owner[mine], count[mine], numbers)]}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"groups": pa.string(), "part": pa.int32(), "records": pa.binary()}
        names = [column.split()[0] for column in GROUPED.split(", ")]
        for batch in batches:
            for part in blocks(batch):
                for rows in aligned(part):
                    if "groups" in rows:
                        rows |= {"doc": part.column("doc"), "doc_id": part.column("doc_id")}
                    n = len(next(iter(rows.values())))
                    columns = [pa.array(rows.get(c, [None] * n), kinds.get(c, pa.int64())) for c in names]
                    yield pa.RecordBatch.from_arrays(columns, names)

    numbered = docs.select(F.monotonically_increasing_id().alias("doc"), "doc_id", "text")
    return numbered.mapInArrow(run, GROUPED)


def merged_counts(runs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every pair in the runs and its count, in order.  A heap leads through the runs, one second-tokenizer id at a time."""
    cursors = []
    for run in runs:
        pair, _, count, _ = unpacked(run)
        first = np.flatnonzero(np.diff(pair, prepend=-1))
        pair, count = pair[first], np.add.reduceat(count.astype(np.int64), first)
        side = pair // SIDE
        start = np.flatnonzero(np.diff(side, prepend=-1))
        cursors.append((pair, count, side[start].tolist(), [*start.tolist(), len(pair)]))
    heap = [(cursor[2][0], i, 0) for i, cursor in enumerate(cursors)]
    heapq.heapify(heap)
    pairs, counts = [], []
    while heap:
        side, met = heap[0][0], []
        while heap and heap[0][0] == side:
            _, i, at = heap[0]
            pair, count, sides, start = cursors[i]
            met.append((pair[start[at] : start[at + 1]], count[start[at] : start[at + 1]]))
            if at + 1 < len(sides):
                heapq.heapreplace(heap, (sides[at + 1], i, at + 1))
            else:
                heapq.heappop(heap)
        if len(met) == 1:
            pair, count = met[0]
        else:
            pair, where = np.unique(np.concatenate([p for p, _ in met]), return_inverse=True)
            count = np.bincount(where, np.concatenate([c for _, c in met])).astype(np.int64)
        pairs.append(pair)
        counts.append(count)
    return np.concatenate(pairs), np.concatenate(counts)


def with_link_counts(grouped: DataFrame) -> DataFrame:
    """The documents of `token_groups` with `n_best` and `count_sum`; other columns of theirs are kept.

    `count_sum` adds up the corpus-wide counts of a document's links, `n_best` counts the links whose pair is the
    most frequent one of its second-tokenizer id, ties included.
    """
    stored = checkpointed(grouped)
    documents = stored.filter("part IS NULL").drop("part", "run", "records")
    runs = stored.filter("part IS NOT NULL").select("part", "run", "records")
    largest = runs.groupBy("part").agg(F.sum(F.length("records")).alias("size")).agg(F.max("size")).first()[0]
    slices = (largest or 0) // SLICE_BYTES + 1
    runs = runs.withColumn("slice", F.pmod(F.xxhash64("run"), F.lit(slices)).cast("int"))

    def count(rows: pa.Table) -> pa.Table:
        pair, found = merged_counts(rows.column("records").to_pylist())
        return pa.table({"pair": pair, "found": found})

    def contribute(rows: pa.Table, totals: pa.Table) -> pa.Table:
        totals = totals.sort_by("pair")
        known, total, best = (totals.column(c).to_numpy() for c in ("pair", "total", "best"))
        parts = []
        for run in rows.column("records"):
            pair, doc, count, numbers = unpacked(run.as_py())
            at = np.searchsorted(known, pair)
            links = count.astype(np.int64)
            good = np.bincount(doc, links * (total[at] == best[at]), len(numbers)).astype(np.int64)
            added = np.bincount(doc, links * total[at], len(numbers)).astype(np.int64)
            met = np.flatnonzero(added)
            parts.append(pa.table({"doc": numbers[met], "n_best": good[met], "count_sum": added[met]}))
        return pa.concat_tables(parts)

    totals = runs.groupBy("part", "slice").applyInArrow(count, "pair long, found long").groupBy("pair").agg(F.sum("found").alias("total"))
    side = F.floor(F.col("pair") / SIDE)
    totals = totals.withColumn("side", side).withColumn("best", F.max("total").over(Window.partitionBy("side")))
    every_slice = F.explode(F.sequence(F.lit(0), F.lit(int(slices - 1)))).alias("slice")
    totals = totals.select((F.col("side") % PARTS).cast("int").alias("part"), "pair", "total", "best", every_slice)
    added = (
        runs.groupBy("part", "slice").cogroup(totals.groupBy("part", "slice"))
        .applyInArrow(contribute, "doc long, n_best long, count_sum long")
        .groupBy("doc").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    )
    return documents.join(added, "doc", "left").drop("doc").na.fill(0, ["n_best", "count_sum"])
