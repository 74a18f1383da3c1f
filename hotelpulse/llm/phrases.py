"""Removal of repeated phrases with automata.

Every word that lies in a run of 20 words which also starts earlier in the corpus is removed.
Documents are cut into pieces: neighbouring windows of 20 words whose smallest hash of five words
is the same string.  Equal windows are therefore in pieces of the same key.

A first pass sends hashes only.  A piece that stands earlier as a whole is a repeat.  A piece
whose key stands nowhere else has none.  The text of what is left goes to shards by key.  A shard
confirms which windows recur in it, compiles them into one Aho-Corasick automaton and streams all
its pieces through it to find every occurrence.
"""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotelpulse.llm.arrays import blocks, joined, mixed, powers, runs, span_hashes
from hotelpulse.llm.repeats import gathered
from hotelpulse.llm.tables import checkpointed

WINDOW = 20
ANCHOR = 5
#: Windows per piece at most, so that texts of few different words are cut too.
PIECE_WINDOWS = 512
#: Words per automaton, on average.
SHARD_WORDS = 100_000
#: Different pieces of a key that a shard takes; the windows of a more frequent key are dealt out one by one.
KEY_PIECES = 1_000
#: Different pieces of a key that a task sends to the key's meeting place; more are known to have company.
TASK_PIECES = 20
#: Pieces that a task remembers to send less; forgetting them changes no result.
REMEMBERED = 300_000

WHITE = np.isin(np.arange(256), [32, *range(9, 14)])
RANGES = "doc_id long, version long, start long, end long"


def sequence_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the sequences values[start:end]."""
    forth, back = powers(1 << max(16, len(values).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(mixed(values) * forth[: len(values)], out=sums[1:])
    return mixed((sums[end] - sums[start]) * back[start])


def cut(raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text number, first word, words, key, hash, whether the key's string stands there again) of each piece.

    Words are counted from the beginning of their text.
    """
    white = WHITE[raw]
    white[starts[1:] - 1] = True  # the byte after each text
    begin, end = runs(~white)
    words = span_hashes(raw, begin, end)
    n = len(words) - WINDOW + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 6
    at = np.arange(len(words) - ANCHOR + 1)
    anchors = least = sequence_hashes(words, at, at + ANCHOR)
    width, reach = 1, WINDOW - ANCHOR + 1
    while width < reach:
        step = min(width, reach - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    text = np.searchsorted(starts, begin, side="right") - 1
    whole = text[:n] == text[WINDOW - 1 :]
    new = np.ones(n, bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:n] != text[: n - 1]) | (whole[1:] != whole[:-1])
    opened = np.flatnonzero(new)
    number = np.arange(n) - np.repeat(opened, np.diff(np.append(opened, n)))
    first = np.flatnonzero(number % PIECE_WINDOWS == 0)
    last = np.append(first[1:], n)
    first, last = first[whole[first]], last[whole[first]]
    size = last - first + WINDOW - 1
    key = least[first]
    span = size - ANCHOR + 1
    found = gathered(anchors, first, span) == np.repeat(key, span)
    again = np.add.reduceat(found.astype(np.int32), np.cumsum(span) - span) > 1 if len(first) else np.zeros(0, bool)
    first_word = np.searchsorted(begin, starts[text[first]])
    hashes = sequence_hashes(words, first, first + size)
    return text[first], first - first_word, size, key.view(np.int64), hashes.view(np.int64), again


class Met:
    """The earliest place where a task has met each piece; a later place holds a repeat."""

    def __init__(self):
        self.places: dict[int, tuple] = {}

    def before(self, piece: int, place: tuple) -> bool:
        if len(self.places) > REMEMBERED:
            self.places.clear()
        return self.places.setdefault(piece, place) < place


def sightings(docs: DataFrame) -> DataFrame:
    """(meet, key, hash, doc_id, version, start, size, again) of every piece, without texts.

    `version` tells texts with the same id apart.  `meet` deals pieces to tasks: by key, or by hash for the pieces of
    a key that one task has met often.  It is null for repeats of a piece that the same task has met.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met, often = Met(), Counter()
        for batch in batches:
            for part in blocks(batch):
                raw, starts = joined(part.column("text"))
                text, start, size, key, hashes, again = cut(raw, starts)
                version = np.array([zlib.crc32(raw[a : b - 1]) for a, b in zip(starts[:-1], starts[1:], strict=True)], np.int64)[text]
                doc = part.column("doc_id").to_numpy()[text]
                meet: list[int | None] = []
                for i, (k, h, *place) in enumerate(zip(*(x.tolist() for x in (key, hashes, doc, version, start)), strict=True)):
                    if met.before(h, tuple(place)):
                        meet.append(None)
                        continue
                    if len(often) > REMEMBERED:
                        often = Counter({x: n for x, n in often.items() if n > TASK_PIECES})
                        often = often if len(often) < REMEMBERED // 2 else Counter()
                    often[k] += 1
                    meet.append(k if often[k] <= TASK_PIECES else h)
                    again[i] |= often[k] == TASK_PIECES  # tells the meeting place that more pieces may follow elsewhere
                columns = [pa.array(x, pa.int64()) for x in (meet, key, hashes, doc, version, start, size)]
                names = ["meet", "key", "hash", "doc_id", "version", "start", "size", "again"]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(again, pa.bool_())], names)

    schema = "meet long, key long, hash long, doc_id long, version long, start long, size long, again boolean"
    return docs.mapInArrow(run, schema)


def sorted_out(pieces: DataFrame) -> DataFrame:
    """The sightings that matter: whole repeats (`repeated`), and one of each piece that can share a window with others."""
    met = pieces.filter("meet IS NOT NULL").repartition("meet")
    place = F.rank().over(Window.partitionBy("meet", "key", "hash").orderBy("doc_id", "version", "start"))
    same_key = Window.partitionBy("meet", "key")
    company = (F.min("hash").over(same_key) != F.max("hash").over(same_key)) | F.max("again").over(same_key) | (F.col("meet") != F.col("key"))
    judged = met.withColumn("repeated", place > 1).withColumn("company", company).filter("repeated OR company")
    columns = ["doc_id", "version", "start", "size", "key", "repeated"]
    return judged.select(columns).unionByName(pieces.filter("meet IS NULL").withColumn("repeated", F.lit(True)).select(columns))


def piece_texts(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """(key, doc_id, version, start, words) of the pieces; `words` is null for a repeat, whose length is `size`.

    The pieces of a frequent key are cut again, into windows dealt by their own words.
    """
    frequent = pieces.groupBy("key").count().filter(F.col("count") > KEY_PIECES)
    parts = F.coalesce(F.ceil(F.col("count") / KEY_PIECES), F.lit(1)).alias("parts")
    dealt = pieces.join(frequent, "key", "left").select("doc_id", F.struct("version", "start", "size", "key", parts).alias("piece"))
    wanted = dealt.groupBy("doc_id").agg(F.collect_list("piece").alias("pieces"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = Met()
        for batch in batches:
            rows: list[tuple] = []
            for doc, text, found in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "pieces")), strict=True):
                data = (text or "").encode()
                words, version = data.split(), zlib.crc32(data)
                for p in found:
                    if p["version"] != version:
                        continue
                    start, end, key = p["start"], p["start"] + p["size"], p["key"]
                    if p["parts"] == 1:
                        rows.append((key, doc, version, start, end - start, b" ".join(words[start:end])))
                        continue
                    for at in range(start, end - WINDOW + 1):
                        window = b" ".join(words[at : at + WINDOW])
                        digest = int.from_bytes(hashlib.blake2b(window, digest_size=8).digest(), signed=True)
                        repeated = met.before(digest, (doc, version, at))
                        rows.append((key // 2 + digest % p["parts"], doc, version, at, WINDOW, None if repeated else window))
            names = ["key", "doc_id", "version", "start", "size", "words"]
            columns = list(zip(*rows, strict=True)) or [()] * 6
            kinds = [pa.int64()] * 5 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return docs.join(wanted, "doc_id").mapInArrow(run, "key long, doc_id long, version long, start long, size long, words binary")


def repeated_windows(rows: pa.Table) -> pa.Table:
    """Ranges of words in windows that stand earlier too, among the pieces of a shard."""
    rows = rows.sort_by([(c, "ascending") for c in ("doc_id", "version", "start")])
    numbers: dict[bytes, int] = {}
    pieces = [tuple([numbers.setdefault(w, len(numbers)) for w in text.split()]) for text in rows.column("words").to_pylist()]
    size = np.array([len(p) for p in pieces])
    before = np.cumsum(size) - size
    windows = size - WINDOW + 1
    at = np.repeat(before, windows) + np.arange(int(windows.sum())) - np.repeat(np.cumsum(windows) - windows, windows)
    values = np.fromiter((w for p in pieces for w in p), np.uint64, int(size.sum()))
    _, first, count = np.unique(sequence_hashes(values, at, at + WINDOW), return_index=True, return_counts=True)
    recurring = at[first[count > 1]]
    found = np.zeros((0, 2), np.int64)
    if len(recurring):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
        for number, start in enumerate(recurring.tolist()):
            automaton.add_word(tuple(values[start : start + WINDOW].tolist()), number)
        automaton.make_automaton()
        found = np.array([(number, start + end) for start, piece in zip(before.tolist(), pieces, strict=True) for end, number in automaton.iter(piece)])
    number, last = found.T
    piece = np.searchsorted(before, last, side="right") - 1
    doc, version, start = (rows.column(c).to_numpy()[piece] for c in ("doc_id", "version", "start"))
    start = start + last - before[piece] - WINDOW + 1
    order = np.lexsort((start, version, doc, number))
    number, doc, version, start = (x[order] for x in (number, doc, version, start))
    original = np.searchsorted(number, number)  # the window's first place
    later = (doc != doc[original]) | (version != version[original]) | (start != start[original])
    doc, version, start = (x[later] for x in (doc, version, start))
    order = np.lexsort((start, version, doc))
    doc, version, start = (x[order] for x in (doc, version, start))
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (version[1:] != version[:-1]) | (start[1:] > start[:-1] + WINDOW)
    opened = np.flatnonzero(new)
    end = start[np.append(opened[1:], len(doc)) - 1] + WINDOW if len(doc) else start
    return pa.table({"doc_id": doc[opened], "version": version[opened], "start": start[opened], "end": end})


def without_repeated_phrases(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and kept (the remaining words, joined by single spaces).

    Words are what ASCII white space separates; null text has none.  A phrase is judged on the whole input; its first
    occurrence, by document id and place, stays.  Documents without an id are left whole.  A row that is repeated as
    a whole counts once; different texts with one id are ordered by their checksums.  Texts may have any length.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    named = texts.filter("doc_id IS NOT NULL")
    pieces = checkpointed(sorted_out(sightings(named)))
    sent = piece_texts(named, pieces.filter("NOT repeated"))
    shards = pieces.filter("NOT repeated").agg(F.sum("size")).first()[0] or 0
    shard = F.pmod(F.xxhash64("key"), F.lit(shards // SHARD_WORDS + 1)).alias("shard")
    sent = checkpointed(sent)
    ranges = sent.filter("words IS NOT NULL").groupBy(shard).applyInArrow(repeated_windows, RANGES)
    known = pieces.filter("repeated").unionByName(sent.filter("words IS NULL"), allowMissingColumns=True)
    ranges = ranges.unionByName(known.select("doc_id", "version", "start", (F.col("start") + F.col("size")).alias("end")))
    found = ranges.groupBy("doc_id").agg(F.collect_list(F.struct("version", "start", "end")).alias("ranges"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist(), strict=True):
                data = (text or "").encode()
                words, version = data.split(), zlib.crc32(data) if ranges else 0
                stays = np.ones(len(words), bool)
                for r in ranges or ():
                    if r["version"] == version:
                        stays[r["start"] : r["end"]] = False
                kept = words if stays.all() else [words[i] for i in np.flatnonzero(stays)]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            columns = list(zip(*rows, strict=True)) or [()] * 3
            kinds = (pa.int64(), pa.int64(), pa.string())
            columns = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_words", "n_removed", "kept"])

    unnamed = texts.filter("doc_id IS NULL").withColumn("ranges", F.lit(None))
    every = named.join(found, "doc_id", "left").unionByName(unnamed)
    return every.mapInArrow(keep, "doc_id long, n_words long, n_removed long, kept string")
