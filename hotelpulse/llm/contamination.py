"""Benchmark decontamination by Wu-Manber multi-pattern search.

The patterns are all windows of 13 consecutive words of the benchmark items.  A table over
blocks of bytes says how far the search may skip: as far as no pattern can end a match there.
Where it may not skip, the block's hash selects the few patterns to compare with the text.
Many places of a block of documents are searched side by side in numpy.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotelpulse.llm.arrays import blocks, joined

WINDOW = 13
#: A document is contaminated if at least this part of its words lies in benchmark windows.
MIN_HIT_PERCENT = 5
#: Benchmark text per search table; a larger benchmark takes several passes over the documents.
TABLE_CHARS = 4_000_000

WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Bytes after lower-casing A-Z; all that is not part of a word becomes a space.
NORMAL = np.array([b if WORDS.match(bytes([b])) else b + 32 if 65 <= b <= 90 else 32 for b in range(256)], np.uint8)

HASH_BITS = 20
#: Bytes of text that one lane of the search walks through.
LANE = 1024


def benchmark_windows(items: list[tuple[object, str]]) -> dict[bytes, set[str]]:
    """Windows of words, one space between them, with the ids of the items that contain them."""
    found: dict[bytes, set[str]] = defaultdict(set)
    for item, text in items:
        words = WORDS.findall(NORMAL[np.frombuffer((text or "").encode(), np.uint8)].tobytes())
        for i in range(max(1, len(words) - WINDOW + 1) if words else 0):
            found[b" ".join(words[i : i + WINDOW])].add(str(item))
    return dict(found)


class PatternTable:
    """Shift table and buckets for patterns of similar length."""

    def __init__(self, patterns: dict[bytes, set[str]]):
        self.patterns = patterns
        self.length = min(map(len, patterns))
        self.block = min(8, self.length)
        heads = np.frombuffer(b"".join(p[: self.length] for p in patterns), np.uint8).reshape(-1, self.length)
        self.shift = np.full(1 << HASH_BITS, self.length - self.block + 1, np.int32)
        for end in range(self.block, self.length + 1):
            keys = self.hashed(heads.ravel(), np.arange(len(heads)) * self.length + end - self.block)
            self.shift[keys] = np.minimum(self.shift[keys], self.length - end)
        self.buckets: dict[int, list[bytes]] = defaultdict(list)
        for key, pattern in zip(keys.tolist(), patterns, strict=True):
            self.buckets[key].append(pattern)

    def hashed(self, text: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Hashes of the blocks that start at `at`."""
        h = np.zeros(len(at), np.uint64)
        for j in range(self.block):
            h = (h + text[at + j]) * np.uint64(0x9E3779B97F4A7C15)
            h ^= h >> np.uint64(29)
        return (h >> np.uint64(64 - HASH_BITS)).astype(np.int64)

    def candidates(self, text: np.ndarray) -> Iterator[tuple[int, int]]:
        """Places where the search can't skip, with the block's hash."""
        last = len(text) - self.length
        at = np.arange(0, max(0, last + 1), LANE)
        end = np.minimum(at + LANE, last + 1)
        while len(at):
            keys = self.hashed(text, at + self.length - self.block)
            step = self.shift[keys]
            stay = step == 0
            if stay.any():
                yield from zip(at[stay].tolist(), keys[stay].tolist(), strict=True)
            at = at + np.maximum(step, 1)
            inside = at < end
            at, end = at[inside], end[inside]

    def matches(self, text: np.ndarray, whole: bytes) -> Iterator[tuple[int, bytes]]:
        """Places where a pattern stands as whole words."""
        for at, key in self.candidates(text):
            if at and whole[at - 1] > 32:
                continue
            for pattern in self.buckets.get(key, ()):
                if whole.startswith(pattern, at) and whole[at + len(pattern)] <= 32:
                    yield at, pattern


def pattern_tables(windows: dict[bytes, set[str]]) -> list[PatternTable]:
    """Tables by length, doubling from one to the next, so that a few short patterns do not shorten every skip."""
    by_length: dict[int, dict[bytes, set[str]]] = defaultdict(dict)
    for pattern, items in windows.items():
        by_length[min(len(pattern).bit_length(), 6)][pattern] = items
    return [PatternTable(x) for _, x in sorted(by_length.items())]


def search(texts: pa.Array, tables: list[PatternTable]) -> tuple[np.ndarray, list[list[int]], list[list[str]]]:
    """Per text: its number of words, the words hit (by number) and the items found."""
    raw, starts = joined(texts)
    text = NORMAL[raw]
    text[starts[1:] - 1] = 0
    blank = text <= 32
    keep = np.ones(len(text), bool)
    keep[1:] = ~(blank[1:] & blank[:-1]) | (text[1:] == 0)  # one space between words
    text = text[keep]
    ends = np.flatnonzero(text == 0)
    blank = text <= 32
    first = np.flatnonzero(~blank & np.concatenate(([True], blank[:-1])))
    words_before = np.searchsorted(first, np.concatenate(([0], ends)))
    hits: list[set[int]] = [set() for _ in range(len(ends))]
    items: list[set[str]] = [set() for _ in range(len(ends))]
    whole = text.tobytes()
    for table in tables:
        for at, pattern in table.matches(text, whole):
            doc = int(np.searchsorted(ends, at))
            word = int(np.searchsorted(first, at) - words_before[doc])
            hits[doc].update(range(word, word + pattern.count(b" ") + 1))
            items[doc].update(table.patterns[pattern])
    return np.diff(words_before), [sorted(x) for x in hits], [sorted(x) for x in items]


def search_tables(benchmark: DataFrame) -> list[list[PatternTable]]:
    """Search tables over all items, each of bounded size.

    Items are fetched in hash-chosen groups of about `TABLE_CHARS`.  Items without an id are ignored.
    """
    rows = benchmark.select("item_id", "text").filter(F.col("item_id").isNotNull())
    chars = rows.agg(F.sum(F.char_length("text"))).first()[0] or 0
    n = chars // TABLE_CHARS + 1
    groups = [rows.filter(F.pmod(F.hash("item_id"), F.lit(n)) == i) if n > 1 else rows for i in range(n)]
    return [pattern_tables(x) for group in groups if (x := benchmark_windows([tuple(r) for r in group.collect()]))]


def with_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`docs` (with columns `row` and `text`) and `n_words`, the numbers of the `hit` words, and the `items` found."""
    spark = docs.sparkSession
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in docs.schema)}, n_words long, hit array<int>, items array<string>"

    def scan(tables) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in blocks(batch):
                    n, hit, items = search(part.column("text"), tables.value)
                    old = {f.name: part.column(i) for i, f in enumerate(part.schema)}
                    if "hit" in old:
                        hit = [sorted({*a, *b}) for a, b in zip(hit, old["hit"].to_pylist(), strict=True)]
                        items = [sorted({*a, *b}) for a, b in zip(items, old["items"].to_pylist(), strict=True)]
                    new = {"n_words": pa.array(n, pa.int64()), "hit": pa.array(hit, pa.list_(pa.int32())), "items": pa.array(items, pa.list_(pa.string()))}
                    yield pa.RecordBatch.from_pydict(old | new)

        return run

    for tables in search_tables(benchmark) or [[]]:
        docs = docs.mapInArrow(scan(spark.sparkContext.broadcast(tables)), schema)
    return docs


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: words, words inside benchmark windows, the items found and the verdict.

    Null text has no words and is clean.
    """
    found = with_hits(docs.select("doc_id", "text"), benchmark)
    n_hit = F.size("hit").cast("long")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        ((n_hit > 0) & (100 * n_hit >= MIN_HIT_PERCENT * F.col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their columns unchanged."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"), "text")
    clean = with_hits(rows, benchmark).filter(100 * F.size("hit") < F.greatest(MIN_HIT_PERCENT * F.col("n_words"), F.lit(1)))
    return clean.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns])
