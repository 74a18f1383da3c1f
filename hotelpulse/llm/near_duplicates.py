"""Near-duplicate documents: n-gram Jaccard similarity by a parity-sketch join.

A document is its set of five-word shingles.  Two sets with a Jaccard similarity of 0.75 or
more differ in at most a seventh of their summed sizes.  Per size band, shingles are dealt by
their hash into more groups than two such sets can differ in, and each group is sketched by
the XOR of its hashes: every bit is a parity, and equal groups have equal sketches.  By the
pigeonhole principle two similar documents share sketches, on average those of two groups in
five, so a fixed number of groups is enough to join on: that all of them differ has a
probability below 1e-8.  Each document is first compared with its neighbour and with the first
one in every place where it meets others.  Where that leaves several groups in one place, the
documents outside the largest are compared with one of its members, and where groups are still
apart, with all others there, in blocks.  Very crowded
places, as a passage in many documents makes, are split by the sketch of a second group before.

A second parity sketch holds one bit for each shingle's hash.  The Hamming distance of two
such sketches is at most the number of shingles in which the sets differ, so it rules out most
pairs cheaply; the shingles of the others are compared.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotelpulse.llm.arrays import blocks, joined, mixed, runs, span_hashes
from hotelpulse.llm.tables import stored

SHINGLE_WORDS = 5
#: Similar means 100 * shared >= SIMILAR_PERCENT * all shingles of both.
SIMILAR_PERCENT = 75
#: Sets up to this size use each shingle as a group of its own.
SMALL_SET = 32
BAND_RATIO = 1.6
#: Groups of a band whose sketches are join keys.
KEY_GROUPS = 40
SKETCH_BITS = 8
#: Members at a key that are also compared with the one before them.
FEW = 8
#: Parity sketches compared with as many others at once.
BLOCK_SETS = 256
#: Places with more sets outside their largest group are split by a second sketch; two similar sets share fewer than
#: two sketches with a probability below 1e-7.
CROWD = 1000

#: Links that a task turns into stars at once.
TASK_LINKS = 1_000_000

#: ASCII letters in lower case, white space as zero; a zero byte in a text keeps a value of its own (255 is not UTF-8).
WORD_BYTES = np.array([0 if b in (32, *range(9, 14)) else b + 32 if 65 <= b <= 90 else b or 255 for b in range(256)], np.uint8)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All distinct shingle hashes, sorted within each text, and where each text's set starts (and the end)."""
    raw, starts = joined(texts)
    data = WORD_BYTES[raw]
    data[starts[1:] - 1] = 0
    start, end = runs(data > 0)
    words = span_hashes(data, start, end)
    first = np.searchsorted(start, starts)
    size = np.diff(first)
    doc = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(words)) - first[doc]
    used = np.minimum(size, SHINGLE_WORDS)[doc]
    at = np.flatnonzero(place + used <= size[doc])
    shingles = used[at].astype(np.uint64)
    for k in range(SHINGLE_WORDS):
        inside = k < used[at]
        shingles = np.where(inside, mixed(shingles * np.uint64(31) + words[np.minimum(at + k, len(words) - 1)]), shingles)
    order = np.lexsort((shingles, doc[at]))
    shingles, doc = shingles[order], doc[at][order]
    new = np.ones(len(doc), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (doc[1:] != doc[:-1])
    return shingles[new], np.searchsorted(doc[new], np.arange(len(size) + 1))


def band_of(n: int) -> int:
    """The size band of a set; band k holds sizes from BAND_RATIO**k."""
    return int(np.log(n) / np.log(BAND_RATIO) + 1e-9)


def sketch_keys(shingles: np.ndarray) -> np.ndarray:
    """Join keys of one set: a sketch per group in its size band, and in the next one if a similar set may lie there.

    Empty groups have no key.
    """
    n = len(shingles)
    if not n:
        return shingles
    keys = [shingles] if n <= SMALL_SET / 0.75 else []
    band = band_of(n)
    for b in (band, band + 1):
        largest = BAND_RATIO ** (b + 1)
        if largest <= SMALL_SET or (b > band and n < 0.75 * BAND_RATIO**b - 1):
            continue
        differences = int(2 * largest * (100 - SIMILAR_PERCENT) / (100 + SIMILAR_PERCENT))
        groups = int(1.12 * differences) + 4
        group = (shingles >> np.uint64(20)) % np.uint64(groups)
        used = np.flatnonzero(group < KEY_GROUPS)
        if len(used):
            order = used[np.argsort(group[used], kind="stable")]
            filled, first = np.unique(group[order], return_index=True)
            sketch = np.bitwise_xor.reduceat(shingles[order], first)
            keys.append(mixed(sketch + filled * np.uint64(0x9E3779B97F4A7C15) + np.uint64(b)))
    return np.concatenate(keys)


def signatures(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash per set; equal for equal sets."""
    sums = np.concatenate(([0], np.cumsum(mixed(shingles + np.uint64(1)), dtype=np.uint64))).astype(np.uint64)
    return mixed(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def parity_bits(shingles: np.ndarray) -> bytes:
    """One bit for each hash value modulo a power of two: the parity of its shingles.

    With `SKETCH_BITS` bits or more for each shingle, few differences fall on the same bit and go unseen.
    """
    bits = max(64, SKETCH_BITS << len(shingles).bit_length())
    counts = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits(counts & 1).tobytes()


def fewest_differences(x: np.ndarray, y: np.ndarray) -> int:
    """Hamming distance of two parity sketches, the longer one folded to the length of the other."""
    size = min(len(x), len(y))
    x, y = (np.bitwise_xor.reduce(z.reshape(-1, size), axis=0) for z in (x, y))
    return int(np.bitwise_count(x ^ y).sum())


def may_be_similar(fewest: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether sets of these summed sizes that differ in `fewest` shingles at least can be similar."""
    return (100 + SIMILAR_PERCENT) * fewest <= (100 - SIMILAR_PERCENT) * sizes


def sized_sets(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, signature, parity) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                shingles, first = shingle_sets(part.column("text"))
                parity = [parity_bits(shingles[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
                columns = [part.column("doc_id"), pa.array(np.diff(first), pa.int64()), pa.array(signatures(shingles, first)), pa.array(parity)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "signature", "parity"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, signature long, parity binary")


def meeting_places(docs: DataFrame) -> DataFrame:
    """(key, signature) for every sketch of every document; equal sets within a block of text count once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                shingles, first = shingle_sets(part.column("text"))
                names, one = np.unique(signatures(shingles, first), return_index=True)
                keys = [sketch_keys(shingles[first[i] : first[i + 1]]) for i in one]
                members = np.repeat(names, [len(k) for k in keys])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(members)], ["key", "signature"])

    return docs.select("text").mapInArrow(run, "key long, signature long")


def shared_places(places: DataFrame) -> DataFrame:
    """(key, signature, before, first, rank, n_sets) of the different sets at every key where several meet."""
    at_key = Window.partitionBy("key").orderBy("signature")
    met = places.select(
        "key",
        "signature",
        F.lag("signature").over(at_key).alias("before"),
        F.first("signature").over(at_key).alias("first"),
        F.dense_rank().over(at_key).alias("rank"),
    )
    counted = met.withColumn("n_sets", F.max("rank").over(Window.partitionBy("key")))
    return counted.filter((F.col("n_sets") > 1) & (F.col("before").isNull() | (F.col("before") != F.col("signature"))))


def first_pairs(met: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) of signatures: each with the first one at its key and, where few meet, with the one before it."""
    partners = F.when(F.col("rank") <= FEW, F.array_distinct(F.array("before", "first"))).otherwise(F.array("first"))
    return met.filter("rank > 1").select(F.explode(partners).alias("a"), F.col("signature").alias("b")).distinct()


def one_of_each(sets: DataFrame) -> DataFrame:
    """(signature, n, parity) of every different set.  Joins with it shuffle, so that no sketches pass through the driver."""
    return sets.groupBy("signature").agg(F.first("n_shingles").alias("n"), F.first("parity").alias("parity"))


def possible_pairs(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose sizes and parity sketches allow for similar sets."""

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = ([np.frombuffer(v.as_buffer(), np.uint8) for v in batch.column(c)] for c in ("x", "y"))
            fewest = np.array([fewest_differences(*both) for both in zip(x, y, strict=True)], np.int64)
            yield batch.select(["a", "b"]).filter(pa.array(may_be_similar(fewest, batch.column("size").to_numpy()), pa.bool_()))

    one = one_of_each(sets)
    left = one.select(F.col("signature").alias("a"), F.col("n").alias("n_a"), F.col("parity").alias("x")).hint("merge")
    right = one.select(F.col("signature").alias("b"), F.col("n").alias("n_b"), F.col("parity").alias("y")).hint("merge")
    sized = pairs.join(left, "a").join(right, "b")
    close = 100 * F.least("n_a", "n_b") >= SIMILAR_PERCENT * F.greatest("n_a", "n_b")
    return sized.filter(close).select("a", "b", (F.col("n_a") + F.col("n_b")).alias("size"), "x", "y").mapInArrow(possible, "a long, b long")


def packed_sets(docs: DataFrame, sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """(signature, shingles) of one document for each set that stands in a pair."""
    one_each = sets.groupBy("signature").agg(F.min("doc_id").alias("doc_id"))
    needed = pairs.select(F.explode(F.array("a", "b")).alias("signature")).distinct().join(one_each, "signature")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                shingles, first = shingle_sets(part.column("text"))
                whole = [shingles[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("signature"), pa.array(whole, pa.binary())], ["signature", "shingles"])

    texts = docs.select("doc_id", "text").join(needed, "doc_id").select("signature", "text")
    return texts.mapInArrow(packed, "signature long, shingles binary")


def similar_pairs(packed: DataFrame, pairs: DataFrame) -> DataFrame:
    """The candidate pairs whose shingle sets are similar."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate((x, y)), kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                similar.append(100 * shared >= SIMILAR_PERCENT * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(similar))

    left = packed.select(F.col("signature").alias("a"), F.col("shingles").alias("x")).hint("merge")
    right = packed.select(F.col("signature").alias("b"), F.col("shingles").alias("y")).hint("merge")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(compared, "a long, b long")


def smallest_reached(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(nodes, the smallest node that each reaches) for links a[i] - b[i]."""
    nodes, at = np.unique(np.concatenate((a, b)), return_inverse=True)
    i, j = at[: len(a)], at[len(a) :]
    label = np.arange(len(nodes))
    while True:
        before, least = label, np.minimum(label[i], label[j])
        label = label.copy()
        for ends in (i, j, before[i], before[j]):
            np.minimum.at(label, ends, least)
        label = label[label]
        if (label == before).all():
            return nodes, nodes[label]


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link; the component is its smallest node.

    Each task first turns its links into stars around their smallest nodes.  Then, round by round, the smallest node
    around a node is linked with the larger ones there, and the smaller nodes around a node with the smallest of them.
    Both replace links by as many others, so a round never has more rows than the stars of the tasks.
    """

    def stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(node, centre) for all nodes in up to `TASK_LINKS` links, centres included."""
        held, size = [], 0
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                held.append([batch.column(c).to_numpy() for c in ("a", "b")])
                size += batch.num_rows
            if size and (batch is None or size >= TASK_LINKS):
                reached = smallest_reached(*(np.concatenate(c) for c in zip(*held, strict=True)))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in reached], ["a", "b"])
                held, size = [], 0

    a, b, at, other, least = (F.col(c) for c in ("a", "b", "at", "other", "least"))
    near = stored(links.select("a", "b").distinct().mapInArrow(stars, "a long, b long"))
    while True:
        ends = near.select(F.inline(F.array(F.struct(a.alias("at"), b.alias("other")), F.struct(b.alias("at"), a.alias("other")))))
        around = ends.withColumn("least", F.least(at, F.min("other").over(Window.partitionBy("at"))))
        larger = around.filter(other >= at).select(other.alias("a"), least.alias("b"), (least != at).alias("moved"))
        below = larger.withColumn("least", F.min("b").over(Window.partitionBy("a")))
        smaller = below.select(F.when(b == least, a).otherwise(b).alias("a"), least.alias("b"), (F.col("moved") | (b != least)).alias("moved"))
        near = stored(smaller.groupBy("a", "b").agg(F.max("moved").alias("moved")))
        if near.filter("moved").isEmpty():
            return near.select(a.alias("node"), b.alias("component"))


def joined_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The components of `groups`, themselves (node, component), after further links."""
    return components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))


def split_places(members: DataFrame) -> DataFrame:
    """(key, node, group, n_members, largest) of the places where several groups meet; of places with the same members, one."""
    sizes = members.groupBy("key", "group").agg(F.count("*").alias("n_group"), F.sum(F.xxhash64("node").cast("decimal(20)")).alias("names"))
    places = sizes.groupBy("key").agg(
        F.max(F.struct("n_group", "group")).alias("largest"), F.sum("n_group").alias("n_members"), F.count("*").alias("n_groups"), F.sum("names").alias("names")
    )
    different = places.filter("n_groups > 1").groupBy("names", "n_members").agg(F.min(F.struct("key", "largest")).alias("place"))
    return members.join(different.select("place.*", "n_members"), "key")


def grouped_members(met: DataFrame, groups: DataFrame) -> DataFrame:
    """(key, node, group) of the sets at keys where more than three meet; a set without links is its own group."""
    linked = groups.select(F.col("node").alias("signature"), F.col("component").alias("linked"))
    joined_up = met.filter("n_sets > 3").join(linked, "signature", "left")
    return joined_up.select("key", F.col("signature").alias("node"), F.coalesce("linked", "signature").alias("group"))


def centre_pairs(met: DataFrame, groups: DataFrame) -> DataFrame:
    """Each set outside the largest group at a key, with one set of that group; keys choose different ones.

    Large families of similar documents grow together this way, with a number of pairs in proportion to the sets.
    """
    placed = stored(split_places(grouped_members(met, groups)))
    inside = F.col("group") == F.col("largest.group")
    centres = placed.filter(inside).groupBy("key").agg(F.min_by("node", F.xxhash64("node", "key")).alias("centre"))
    pairs = placed.filter(~inside).select("key", "node").join(centres, "key")
    return pairs.select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct()


def pairs_between_groups(met: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Possible pairs of different groups that meet at a key, beside the first pairs.

    The members outside a key's largest group are compared with all members of the other groups.  Only sketches
    are compared, block by block, so that a crowded key makes few rows.
    """
    placed = stored(split_places(grouped_members(met, groups)))
    crowded = F.col("n_members") - F.col("largest.n_group") > CROWD
    further = met.select(F.col("signature").alias("node"), F.col("key").alias("second"))
    finer = placed.filter(crowded).join(further, "node").filter(F.col("second") != F.col("key"))
    finer = finer.select(F.xxhash64(F.least("key", "second"), F.greatest("key", "second")).alias("key"), "node", "group").distinct()
    split = placed.filter(~crowded).unionByName(split_places(stored(finer))).withColumn("outside", F.col("group") != F.col("largest.group"))
    sketched = split.join(one_of_each(sets).withColumnRenamed("signature", "node").hint("merge"), "node")
    n_blocks = F.ceil(F.when(F.col("outside"), F.col("n_members") - F.col("largest.n_group")).otherwise(F.col("largest.n_group")) / BLOCK_SETS)
    block = F.pmod(F.xxhash64("node"), n_blocks)
    blocked = stored(sketched.groupBy("key", "outside", block.alias("block")).agg(F.collect_list(F.struct("node", "group", "n", "parity")).alias("sets")))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((0, 2), np.int64)]
            for ours, theirs, both_outside in zip(*(batch.column(c) for c in ("ours", "theirs", "outside")), strict=True):
                node, group, n, parity = (theirs.values.field(c) for c in ("node", "group", "n", "parity"))
                node, group, n = (c.to_numpy() for c in (node, group, n))
                sketches = [np.frombuffer(v.as_buffer(), np.uint8) for v in parity]
                lengths = np.array([len(v) for v in sketches])
                ours = ours.as_py()
                for length in np.unique(lengths):
                    at = np.flatnonzero(lengths == length)
                    table = np.stack([sketches[i] for i in at])
                    for one in ours:
                        sketch = np.frombuffer(one["parity"], np.uint8)
                        size = min(length, len(sketch))
                        folded = np.bitwise_xor.reduce(table.reshape(len(at), -1, size), axis=1)
                        fewest = np.bitwise_count(folded ^ np.bitwise_xor.reduce(sketch.reshape(-1, size), axis=0)).sum(axis=1, dtype=np.int64)
                        possible = may_be_similar(fewest, n[at] + one["n"]) & (group[at] != one["group"])
                        possible &= 100 * np.minimum(n[at], one["n"]) >= SIMILAR_PERCENT * np.maximum(n[at], one["n"])
                        if both_outside.as_py():
                            possible &= node[at] > one["node"]
                        partners = node[at][possible]
                        found.append(np.column_stack((np.full(len(partners), one["node"]), partners)))
            a, b = np.concatenate(found).T
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    ours = blocked.filter("outside").select("key", F.col("sets").alias("ours"))
    theirs = blocked.select("key", "outside", F.col("sets").alias("theirs"))
    return ours.join(theirs, "key").select("ours", "theirs", "outside").mapInArrow(compared, "a long, b long").distinct()


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, and component_id, the smallest id that links of similarity reach.

    Texts with fewer than five words are one shingle.  Null and blank texts have none and stand alone.
    """
    sets = stored(sized_sets(docs))
    met = stored(shared_places(meeting_places(docs)))
    first = stored(possible_pairs(sets, first_pairs(met)))
    groups = components(similar_pairs(packed_sets(docs, sets, first), first))
    more = stored(possible_pairs(sets, centre_pairs(met, groups)))
    groups = joined_groups(groups, similar_pairs(packed_sets(docs, sets, more), more))
    rest = stored(pairs_between_groups(met, groups, sets))
    linked = joined_groups(groups, similar_pairs(packed_sets(docs, sets, rest), rest)).withColumnRenamed("node", "signature")
    grouped = sets.filter("n_shingles > 0").join(linked, "signature", "left").withColumn("component", F.coalesce("component", "signature"))
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    placed = grouped.join(smallest, "component").select("doc_id", "n_shingles", "component_id")
    return placed.unionByName(sets.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each group, with its columns unchanged; documents without an id stay."""
    dropped = duplicate_groups(docs).filter("component_id != doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
