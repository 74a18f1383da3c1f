"""Removal of repeated passages by suffix arrays.

Every byte that lies in a 100-byte string which also starts earlier in the corpus is removed.
The suffix arrays are sharded by content: each 100-byte window goes to the shard of the
smallest hash among its 16-byte strings, so all occurrences of a string meet in one shard,
and neighbouring windows travel together as one piece of text.  A first pass over these hashes
alone finds those that stand more than once, and only their pieces travel.

A shard's suffix array is built by induced sorting: suffixes are classified by whether they are
smaller than their right neighbour, the leftmost smaller ones are sorted first, and all others
follow from them in two linear passes, one bucket of first bytes at a time.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotelpulse.llm.arrays import MULTIPLIER, blocks, joined, mixed, runs, span_hashes

LENGTH = 100
ANCHOR = 16
#: Windows per piece at most, so that texts of few different strings are cut too.
PIECE_WINDOWS = 4096
#: Text per suffix array; the pieces of one key stay together.
SHARD_BYTES = 2_000_000
#: Frequent keys and pieces that a task remembers to send less; forgetting them changes no result.
REMEMBERED = 200_000
PIECE_COLUMNS = ["key", "doc_id", "version", "start", "size", "again", "piece"]


def in_document(key: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """One hash for each pair of a key and a document's number."""
    return mixed(key.view(np.uint64) + mixed(doc.astype(np.uint64)))


def gathered(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The concatenated slices data[start : start + size]."""
    before = np.cumsum(size) - size
    return data[np.repeat(start - before, size) + np.arange(int(size.sum()))]


def pieces(raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text number, first window, number of windows, key, whether the key's string stands there again) of each piece.

    Windows never cross texts.  Only a piece with its key's string twice can repeat itself.
    """
    n = len(raw) - LENGTH + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 5
    at = np.arange(len(raw) - ANCHOR + 1)
    hashes = least = span_hashes(raw, at, at + ANCHOR)
    width, reach = 1, LENGTH - ANCHOR + 1
    while width < reach:
        step = min(width, reach - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    doc = np.searchsorted(starts, np.arange(n), side="right") - 1
    whole = np.arange(n) + LENGTH < starts[doc + 1]  # a zero byte ends each text
    new = np.ones(n, bool)
    new[1:] = (least[1:] != least[:-1]) | (doc[1:] != doc[:-1]) | (whole[1:] != whole[:-1])
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, n))
    first, size = first[whole[first]], size[whole[first]]
    parts = -(-size // PIECE_WINDOWS)
    number = np.arange(int(parts.sum())) - np.repeat(np.cumsum(parts) - parts, parts)
    key = np.repeat(least[first], parts)
    cut = np.repeat(first, parts) + number * PIECE_WINDOWS
    left = np.minimum(np.repeat(size, parts) - number * PIECE_WINDOWS, PIECE_WINDOWS)
    if not len(cut):
        return (np.zeros(0, np.int64),) * 5
    span = left + LENGTH - ANCHOR
    found = gathered(hashes, cut, span) == np.repeat(key, span)
    again = np.add.reduceat(found.astype(np.int32), np.cumsum(span) - span) > 1
    return doc[cut], cut, left, key.view(np.int64), again


def ranks_of_names(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a string of names, doubling the compared length until it covers `LENGTH` bytes."""
    rank, step = names, 1
    while step < LENGTH and rank.max() + 1 < len(rank):
        after = np.zeros(len(rank), np.int64)
        after[:-step] = rank[step:] + 1 if step < len(rank) else 0
        rank = np.unique(rank * (len(rank) + 2) + after, return_inverse=True)[1]
        step *= 2
    return np.argsort(rank, kind="stable")


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Suffixes in order of their first `LENGTH` values at least; `text` ends with its only smallest value or several."""
    text = text.astype(np.int64)
    n = len(text)
    change = np.sign(np.diff(text, append=-1))  # the end is smaller than any value
    following = np.where(change != 0, np.arange(n), n - 1)
    smaller = change[np.minimum.accumulate(following[::-1])[::-1]] > 0
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    size = np.bincount(text, minlength=int(text.max()) + 1)
    tail = np.cumsum(size)
    head = tail - size

    def placed(order: np.ndarray, into: np.ndarray, free: np.ndarray, sign: int) -> None:
        """Put suffixes into their buckets at the free places, keeping their order."""
        if len(order):
            by = np.argsort(text[order], kind="stable")
            value = text[order[by]]
            number = np.arange(len(by)) - np.searchsorted(value, value)
            into[free[value] + sign * number] = order[by]
            free += sign * np.bincount(value, minlength=len(free))

    def induced(first: np.ndarray) -> np.ndarray:
        """All suffixes in order, given the order of the leftmost smaller ones."""
        result = np.full(n, -1)
        free = head.copy()
        seeds = first[np.argsort(text[first], kind="stable")]
        bounds = np.searchsorted(text[seeds], np.arange(len(size) + 1))
        placed(np.array([n - 1]), result, free, 1)  # the last suffix is larger than the end
        for value in np.flatnonzero(size):
            done = head[value]
            while done < free[value]:
                chunk, done = result[done : free[value]], free[value]
                before = chunk[chunk > 0] - 1
                placed(before[~smaller[before]], result, free, 1)
            before = seeds[bounds[value] : bounds[value + 1]] - 1
            placed(before[~smaller[before]], result, free, 1)
        larger_end = free.copy()
        free = tail - 1
        for value in np.flatnonzero(size)[::-1]:
            done = tail[value] - 1
            while done > free[value]:
                chunk, done = result[free[value] + 1 : done + 1][::-1], free[value]
                before = chunk[chunk > 0] - 1
                placed(before[smaller[before]], result, free, -1)
            chunk = result[head[value] : larger_end[value]][::-1]
            before = chunk[chunk > 0] - 1
            placed(before[smaller[before]], result, free, -1)
        return result

    if len(leftmost) < 2:
        return induced(leftmost)
    rough = induced(leftmost)
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    rough = rough[is_leftmost[rough]]
    number = np.searchsorted(leftmost, rough)
    ends = np.minimum(np.append(leftmost[1:], n - 1) + 1, n)
    hashes = span_hashes((text % 256).astype(np.uint8), leftmost, ends)[number]
    names = np.zeros(len(leftmost), np.int64)
    names[number] = np.concatenate(([0], np.cumsum(hashes[1:] != hashes[:-1])))
    return induced(leftmost[ranks_of_names(names)])


def repeated_windows(texts: list[bytes], order: np.ndarray) -> np.ndarray:
    """Which windows of the concatenated texts (a separator after each) also start earlier.

    `order` gives each text's place in the corpus.  Neighbours in the suffix array with a common prefix of
    `LENGTH` bytes form a class, of which the first window in the corpus is kept.
    """
    sizes = np.array([len(t) for t in texts]) + 1
    data = np.frombuffer(b"\0".join([*texts, b""]), np.uint8)
    ends = np.cumsum(sizes) - 1
    symbols = data.astype(np.int64) + 1
    symbols[ends] = 0
    piece = np.repeat(np.arange(len(texts)), sizes)
    full = np.arange(len(data)) + LENGTH <= ends[piece]
    suffixes = suffix_array(symbols)
    suffixes = suffixes[full[suffixes]]
    windows = span_hashes(data, suffixes, suffixes + LENGTH)
    same = np.concatenate(([False], windows[1:] == windows[:-1]))
    group = np.cumsum(~same)
    place = order[piece[suffixes]] * (PIECE_WINDOWS + LENGTH + 1) + suffixes - (ends - sizes + 1)[piece[suffixes]]
    by = np.lexsort((place, group))
    repeated = np.zeros(len(data), bool)
    repeated[suffixes[by]] = np.concatenate(([False], group[by][1:] == group[by][:-1]))
    return repeated


def shared_keys(docs: DataFrame) -> DataFrame:
    """(doc_id, keys): the keys of a document's pieces that stand more than once in the corpus.

    A task sends a frequent key to its meeting place a few times only; further sightings are known to be
    repeats and are spread over all partitions.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = np.zeros(0, np.int64)
        for batch in batches:
            for part in blocks(batch, size=500_000):
                doc, _, _, key, again = pieces(*joined(part.column("text")))
                by = np.argsort(key, kind="stable")
                number = np.empty(len(key), np.int64)
                number[by] = np.arange(len(key)) - np.searchsorted(key[by], key[by])
                known = (number > 1) | np.isin(key, frequent)
                frequent = np.union1d(frequent if len(frequent) < REMEMBERED else frequent[:0], key[number > 1])
                spread = np.where(known, np.arange(len(key)) + 1, 0)
                columns = [part.column("doc_id").take(pa.array(doc)), pa.array(key, pa.int64()), pa.array(again, pa.bool_()), pa.array(spread, pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "key", "again", "spread"])

    met = F.count("*").over(Window.partitionBy("key", "spread"))
    sightings = docs.mapInArrow(run, "doc_id long, key long, again boolean, spread int").withColumn("met", met)
    return sightings.filter("again or spread > 0 or met > 1").groupBy("doc_id").agg(F.collect_set("key").alias("keys"))


def content_pieces(docs: DataFrame) -> DataFrame:
    """(key, doc_id, version, start, size, again, piece) of the pieces with one of their document's `keys`.

    `version` tells texts with the same id apart.  A piece that the same task has met earlier in the corpus is
    a repeat as a whole: it goes without its text, and anywhere.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: dict[int, tuple[int, int]] = {}
        for batch in batches:
            for part in blocks(batch, size=500_000):
                raw, starts = joined(part.column("text"))
                doc, first, windows, key, again = pieces(raw, starts)
                keys = part.column("keys")
                owner = np.repeat(np.arange(len(keys)), pc.list_value_length(keys).to_numpy(zero_copy_only=False))
                wanted = np.isin(in_document(key, doc), in_document(keys.flatten().to_numpy(), owner))
                doc, first, windows, key, again = (x[wanted] for x in (doc, first, windows, key, again))
                size = windows + LENGTH - 1
                ids, start = part.column("doc_id").to_numpy()[doc], first - starts[doc]
                hashes = span_hashes(raw, first, first + size)
                if len(met) > REMEMBERED:
                    met.clear()
                places = zip(ids.tolist(), start.tolist(), strict=True)
                later = np.array([met.setdefault(h, place) < place for h, place in zip(hashes.tolist(), places, strict=True)], bool)
                key = np.where(later, (hashes + np.arange(len(key)).astype(np.uint64) * np.uint64(MULTIPLIER)).view(np.int64), key)
                shipped = np.where(later, 0, size)
                offsets = np.concatenate(([0], np.cumsum(shipped))).astype(np.int32)
                text = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(gathered(raw, first, shipped))])
                version = np.array([zlib.crc32(raw[a : b - 1]) for a, b in zip(starts[:-1], starts[1:], strict=True)], np.int64)[doc]
                columns = [pa.array(c, pa.int64()) for c in (key, ids, version, start, size)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(again | later, pa.bool_()), text], PIECE_COLUMNS)

    return docs.mapInArrow(run, "key long, doc_id long, version long, start long, size long, again boolean, piece binary")


def repeated_ranges(found: DataFrame) -> DataFrame:
    """(doc_id, version, start, end) of the bytes to remove, from pieces sorted by key within partitions."""

    def shard(rows: pa.Table) -> pa.RecordBatch:
        """Ranges to remove: later copies of a piece as a whole, and repeated windows of the different pieces."""
        rows = rows.take(pa.array(np.lexsort([rows.column(c).to_numpy() for c in ("version", "start", "doc_id")])))
        doc, version, start, size, key, again = (rows.column(c).to_numpy() for c in ("doc_id", "version", "start", "size", "key", "again"))
        texts = rows.column("piece").to_pylist()
        first: dict[bytes, int] = {}
        original = np.array([first.setdefault(t, i) if t else -1 for i, t in enumerate(texts)])
        copies = original != np.arange(len(texts))
        one = np.flatnonzero(~copies)
        same_row = (original >= 0) & (doc == doc[original]) & (start == start[original]) & (version == version[original])
        copies &= ~same_row  # a repeated row is not earlier than itself
        _, number, count = np.unique(key[one], return_inverse=True, return_counts=True)
        one = one[(count[number] > 1) | again[one]]
        different = [texts[i] for i in one]
        ranges = [(doc[copies], version[copies], start[copies], start[copies] + size[copies])]
        if different:
            begin, end = runs(repeated_windows(different, np.arange(len(different))))
            begins = np.concatenate(([0], np.cumsum([len(t) + 1 for t in different])))
            piece = np.searchsorted(begins, begin, side="right") - 1
            at = start[one][piece] + begin - begins[piece]
            ranges.append((doc[one][piece], version[one][piece], at, at + end - begin + LENGTH - 1))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*ranges, strict=True)], ["doc_id", "version", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Drops pieces whose key stands nowhere else, and sorts the others shard by shard."""
        held, size, tail = [], 0, None
        for batch in batches:
            rows = pa.Table.from_batches([batch] if tail is None else [tail, batch]).combine_chunks()
            key = rows.column("key").to_numpy()
            open_key = int(np.searchsorted(key, key[-1])) if len(key) else 0  # its pieces may go on in the next batch
            tail = rows.slice(open_key).combine_chunks().to_batches()[0] if len(key) else None
            rows, key = rows.slice(0, open_key), key[:open_key]
            met = rows.column("again").to_numpy().copy()
            met[1:] |= key[1:] == key[:-1]
            met[:-1] |= key[1:] == key[:-1]
            rows = rows.filter(pa.array(met))
            held.append(rows)
            size += rows.nbytes
            if size >= SHARD_BYTES:
                yield shard(pa.concat_tables(held))
                held, size = [], 0
        if tail is not None:
            held.append(pa.Table.from_batches([tail]))
        if sum(x.num_rows for x in held):
            yield shard(pa.concat_tables(held))

    return found.mapInArrow(run, "doc_id long, version long, start long, end long")


def without_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept (the remaining bytes) and its SHA-256.

    Null text counts as empty; documents without an id are left whole.  A string is judged on the whole input;
    its first occurrence, by document id and place, stays.  What stays can end inside a character.  A row that
    is repeated as a whole counts once; different texts with one id are ordered by their checksums.
    """
    texts = docs.select("doc_id", "text")
    named = texts.filter("doc_id IS NOT NULL")
    found = content_pieces(named.join(shared_keys(named), "doc_id")).repartition("key").sortWithinPartitions("key")
    ranges = repeated_ranges(found).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end", "version"))).alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, ranges in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "ranges")), strict=True):
                data, kept, at, spans = (text or "").encode(), [], 0, 0
                version = zlib.crc32(data)
                for r in ranges or ():
                    if r["version"] != version:
                        continue
                    if r["start"] > at or not spans:
                        kept.append(data[at : r["start"]])
                        spans += 1
                    at = max(at, r["end"])
                left = b"".join([*kept, data[at:]])
                rows.append((doc, len(data), len(data) - len(left), spans, hashlib.sha256(left).hexdigest(), left))
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
            kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)] if rows else [pa.array([], k) for k in kinds], names)

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    unnamed = texts.filter("doc_id IS NULL").withColumn("ranges", F.lit(None))
    return named.join(ranges, "doc_id", "left").unionByName(unnamed).mapInArrow(cut, schema)
