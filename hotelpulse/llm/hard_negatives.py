"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Both searches, for an anchor's positives and for its negatives, prune by coordinates.  Vectors
are dealt into buckets of similar length.  A bucket keeps a sorted list of values for each
coordinate.  A score bound and the bucket's greatest length limit the angle between an anchor
and a match, and so the values that a match can have in the anchor's largest coordinates.  Only
rows in all of these value ranges are scored.  A bucket is scored whole where each range takes
in most of it: picking rows would cost more than it saves.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotelpulse.llm.tables import checkpointed

#: Components are rounded down to multiples of 1 / SCALE.
SCALE = 256
#: Vectors of one bucket, and anchors searched there in one task.
BUCKET_ROWS = 10_000
ANCHOR_ROWS = 10_000
#: Coordinates of an anchor, the largest first, that limit its matches.
FOCUS = 4
#: Rows of a bucket scored first, to start with a high bound.
FIRST_ROWS = 256
POSITIVES = NEGATIVES = 5


def whole_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """(vec_id, label, vector): rows with a label and finite components, rounded down to whole numbers.

    A repeated id counts once, with its smallest label and vector.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    kept = rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    one = kept.groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"))).alias("row"))
    return one.select("vec_id", "row.label", "row.vector")


def in_buckets(rows: DataFrame) -> tuple[DataFrame, int]:
    """`rows` with their `bucket`, and the number of buckets.

    Lengths of a bucket differ by less than a tenth.  Frequent lengths fill several buckets.
    """
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    step = F.floor(F.log(F.greatest(square, F.lit(1.0))) * 5).cast("int")  # a few thousand steps at most
    rows = rows.withColumn("step", step)
    first, buckets = {}, 0
    for length, n in rows.groupBy("step").count().orderBy("step").collect():
        first[length] = (buckets, -(-n // BUCKET_ROWS))
        buckets += first[length][1]
    if not first:
        return rows.select("vec_id", "label", "vector", F.lit(0).alias("bucket")), 0
    places = F.create_map(*[F.lit(x) for length, place in first.items() for x in (length, F.array(F.lit(place[0]), F.lit(place[1])))])
    place = F.element_at(places, F.col("step"))
    bucket = place[0] + F.pmod(F.xxhash64("vec_id"), place[1]).cast("int")
    return rows.select("vec_id", "label", "vector", bucket.alias("bucket")), buckets


class Bucket:
    """Vectors with their sorted coordinate lists."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.length = float(np.sqrt((vectors * vectors).sum(1).max(initial=0)))
        self.order = np.argsort(vectors, axis=0)
        self.values = np.take_along_axis(vectors, self.order, axis=0)

    def candidates(self, anchor: np.ndarray, bound: float) -> np.ndarray:
        """Rows that can score `bound` or more with the anchor; no such row is missing."""
        length = float(np.sqrt(anchor @ anchor))
        if not length or not self.length:
            return np.arange(len(self.vectors) if bound <= 0 else 0)
        cosine = bound / (length * self.length)
        if cosine > 1 + 1e-9:
            return np.arange(0)
        reach = np.arccos(np.clip(cosine, -1, 1))
        ranges = []
        for f in np.argsort(-np.abs(anchor), kind="stable")[:FOCUS]:
            angle = np.arccos(np.clip(anchor[f] / length, -1, 1))
            low = self.length * np.cos(min(np.pi, angle + reach)) - 1e-6 * self.length
            high = self.length * np.cos(max(0.0, angle - reach)) + 1e-6 * self.length
            start, end = np.searchsorted(self.values[:, f], low, "left"), np.searchsorted(self.values[:, f], high, "right")
            ranges.append((end - start, start, end, f, low, high))
        size, start, end, f, *_ = min(ranges)
        if 2 * size > len(self.vectors):
            return np.arange(len(self.vectors))
        rows = self.order[start:end, f]
        for *_, f, low, high in ranges:
            values = self.vectors[rows, f]
            rows = rows[(values >= low) & (values <= high)]
        return rows


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width))
    start = 0
    for chunk in vectors.chunks:
        filled = np.arange(width) < pc.list_value_length(chunk).to_numpy(zero_copy_only=False)[:, None]
        out[start : start + len(chunk)][filled] = chunk.flatten().to_numpy(zero_copy_only=False)
        start += len(chunk)
    return out


def first_of(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """The `n` rows of highest score, ties by smaller id."""
    if len(rows) > n:
        rows = rows[scores[rows] >= np.partition(scores[rows], -n)[-n]]
    return rows[np.lexsort((ids[rows], -scores[rows]))][:n]


def searched(rows: DataFrame, buckets: int, anchors: DataFrame, lists: Callable, n: int) -> DataFrame:
    """(anchor_id, list, found_id, score, rank): the best rows of every bucket for each of an anchor's lists.

    `lists(anchor)` gives (number, lowest score, highest score) of each list and whether it takes rows of the
    anchor's label or of the others.
    """

    def search(bucket_rows: pa.Table, anchor_rows: pa.Table) -> pa.Table:
        found: list[tuple] = []
        width = max(pc.max(pc.list_value_length(t.column("vector"))).as_py() or 0 for t in (bucket_rows, anchor_rows))
        bucket = Bucket(matrix(bucket_rows.column("vector"), width))
        ids, labels = (bucket_rows.column(c).to_numpy() for c in ("vec_id", "label"))
        vectors = matrix(anchor_rows.column("vector"), width)
        for vector, anchor in zip(vectors, anchor_rows.drop_columns("vector").to_pylist(), strict=True):
            wanted, same_label = lists(anchor)
            allowed = ((labels == anchor["label"]) == same_label) & (ids != anchor["vec_id"])
            scores = np.full(len(ids), np.nan)  # rows without a score fit no list

            def best(checked: np.ndarray, low: float, high: float) -> np.ndarray:
                return first_of(checked[(scores[checked] >= low) & (scores[checked] <= high)], scores, ids, n)

            scores[:FIRST_ROWS] = bucket.vectors[:FIRST_ROWS] @ vector
            start = np.flatnonzero(allowed[:FIRST_ROWS])
            bounds = []
            for _, low, high in wanted:
                top = best(start, low, high)
                bounds.append(max(low, scores[top[-1]]) if len(top) == n else low)
            bound = min(bounds, default=np.inf)
            checked = bucket.candidates(vector, bound)
            whole = len(checked) == len(ids)
            scores[checked] = (bucket.vectors if whole else bucket.vectors[checked]) @ vector
            checked = np.flatnonzero(allowed & (scores >= bound))
            for number, low, high in wanted:
                found += [(anchor["vec_id"], number, int(ids[i]), int(scores[i])) for i in best(checked, low, high)]
        columns = list(zip(*found, strict=True)) or [()] * 4
        return pa.table({c: pa.array(v, pa.int64()) for c, v in zip(("anchor_id", "list", "found_id", "score"), columns, strict=True)})

    shares = anchors.count() // ANCHOR_ROWS + 1
    share = F.pmod(F.xxhash64("vec_id"), F.lit(shares)).cast("int")
    own = anchors.select(*[F.col(c).alias(c) for c in anchors.columns])  # columns apart from those of `rows`
    sent = own.withColumn("share", share).withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(max(buckets - 1, 0)))))
    dealt = rows.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    found = dealt.groupBy("bucket", "share").cogroup(sent.groupBy("bucket", "share")).applyInArrow(
        search, "anchor_id long, list long, found_id long, score long"
    )
    best = Window.partitionBy("anchor_id", "list").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= n)


def mined(rows: DataFrame, is_anchor: Column, least: int = 80, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor.

    `rows` come from `whole_vectors`.  Scores are inner products, exact below 2**53.  An anchor's positives are the
    best other rows of its label.  Each gets the best rows of other labels that score no more than the positive and
    at least `least` percent of it.  Ties go to the smaller id.  An anchor without positives has no rows.
    """
    rows, buckets = in_buckets(checkpointed(rows))
    anchors = rows.filter(is_anchor).drop("bucket")

    def of_label(anchor: dict) -> tuple[list, bool]:
        return [(0, -np.inf, np.inf)], True

    def near_positives(anchor: dict) -> tuple[list, bool]:
        return [(p["found_id"], least * p["score"] / 100, p["score"]) for p in anchor["positives"]], False

    best = checkpointed(searched(rows, buckets, anchors, of_label, positives))
    listed = best.groupBy("anchor_id").agg(F.collect_list(F.struct("found_id", "score")).alias("positives"))
    with_positives = anchors.join(listed, anchors["vec_id"] == listed["anchor_id"]).drop("anchor_id")
    found = searched(rows, buckets, with_positives, near_positives, negatives)
    scores = best.select("anchor_id", F.col("found_id").alias("list"), F.col("score").alias("positive_score"))
    return found.join(scores, ["anchor_id", "list"]).select(
        "anchor_id", F.col("list").alias("positive_id"), "rank", F.col("found_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
