"""Toxic spans and document scores by a linear-chain conditional random field.

Each word of a sentence is toxic or not.  The field scores words by their identity and first
letters, which inflected forms share, and pairs of neighbours by their tags; forward-backward gives each word's marginal probability.  Their
sum and maximum make a document's score, and probable words its offending spans.

Only documents carry labels.  The words and stems that mark toxic training documents, chosen one after
another until they explain nearly all of them, are the labelled tokens the field learns from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotelpulse.llm.arrays import blocks, joined, runs, span_hashes

#: The model is fitted on at most this many labelled documents of each class, of at most this many characters.
TRAINING_DOCS = 1_500
TRAINING_CHARS = 4_000
#: A marking word must explain this many toxic documents more than the clean ones it meets, each of which counts so often.
MIN_EXPLAINED = 3
#: ...and at least this part of the toxic documents.
MIN_EXPLAINED_PART = 0.01
CLEAN_COST = 3
PENALTY = 0.05
BUCKETS = 1 << 20
STEPS = 60
#: Lengths in bytes of the word beginnings that are features beside the whole word.
STEMS = (4, 5)

#: Lower-case letters, digits and all non-ASCII bytes form words; other bytes are zero.
LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 0 for b in range(256)], np.uint8)
BREAKS = np.isin(np.arange(256), list(b".!?\n\0"))


@dataclass
class Words:
    """The words of a block of texts, in order."""

    start: np.ndarray
    end: np.ndarray
    buckets: np.ndarray  # a column for each feature of a word
    doc: np.ndarray
    sentence: np.ndarray  # where each sentence starts, and the end

    @classmethod
    def of(cls, raw: np.ndarray, starts: np.ndarray) -> Words:
        data = LETTERS[raw]
        start, end = runs(data > 0)
        parts = [span_hashes(data, start, end), *(span_hashes(data, start, np.minimum(start + n, end)) + np.uint64(n) for n in STEMS)]
        buckets = (np.stack(parts, axis=1) % np.uint64(BUCKETS)).astype(np.int64)
        number = np.cumsum(BREAKS[raw])[start]
        first = np.flatnonzero(np.diff(number, prepend=-1))
        return cls(start, end, buckets, np.searchsorted(starts, start, side="right") - 1, np.append(first, len(start)))


@dataclass
class Field:
    """Score of tag 1 over tag 0 for any word and by bucket, and transition scores [from, to]."""

    bias: float
    emission: np.ndarray
    transition: np.ndarray

    def marginals(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Probability of tag 1 per word, and the expected transitions [from, to] over all sentences.

        Sentences run side by side, longest first; each step handles one word of every sentence that has it.
        """
        odds = np.exp(np.clip(self.bias + self.emission[words.buckets].sum(1), -30, 30))
        t = np.exp(self.transition)
        length = np.diff(words.sentence)
        order = np.argsort(-length, kind="stable")
        first, length = words.sentence[:-1][order], length[order]
        active = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), side="left")
        ahead, behind = odds.copy(), np.ones(len(odds))
        for k in range(1, len(active)):
            at = first[: active[k]] + k
            before = ahead[at - 1]
            ahead[at] = odds[at] * (t[0, 1] + t[1, 1] * before) / (t[0, 0] + t[1, 0] * before)
        for k in range(len(active) - 2, -1, -1):
            at = first[: active[k + 1]] + k
            after = odds[at + 1] * behind[at + 1]
            behind[at] = (t[1, 0] + t[1, 1] * after) / (t[0, 0] + t[0, 1] * after)
        both = ahead * behind
        inner = np.ones(len(odds), bool)
        inner[words.sentence[:-1]] = False
        at = np.flatnonzero(inner)
        left, right = ahead[at - 1], odds[at] * behind[at]
        pairs = np.array([[np.full(len(at), t[0, 0]), t[0, 1] * right], [t[1, 0] * left, t[1, 1] * left * right]])
        return both / (1 + both), (pairs / pairs.sum((0, 1))).sum(-1)


def marking_buckets(words: Words, toxic: np.ndarray) -> np.ndarray:
    """Buckets of the words and stems that explain the toxic documents.

    First those that mark at least half as many documents as the best one, then one after another
    for the documents that are not yet explained.
    """
    n = len(toxic)
    bucket, doc = np.divmod(np.unique(words.buckets * n + words.doc[:, None]), n)
    sign = np.where(toxic[doc] == 1, 1, -CLEAN_COST)
    marked = np.bincount(bucket, sign, BUCKETS)
    least = max(MIN_EXPLAINED, MIN_EXPLAINED_PART * toxic.sum())
    candidates = marked >= least
    docs_of: dict[int, set[int]] = {}
    for b, d in zip(bucket[candidates[bucket]].tolist(), doc[candidates[bucket]].tolist(), strict=True):
        docs_of.setdefault(b, set()).add(d)
    bad = set(np.flatnonzero(toxic).tolist())
    chosen = [b for b in docs_of if 2 * marked[b] >= marked.max()]
    for b in chosen:
        bad -= docs_of[b]
    explained = lambda b: len(docs_of[b] & bad) - CLEAN_COST * len([d for d in docs_of[b] if not toxic[d]])
    while docs_of and explained(best := max(docs_of, key=lambda b: (explained(b), b))) >= least:
        chosen.append(best)
        bad -= docs_of[best]
    return np.array(chosen, np.int64)


def fitted(words: Words, tags: np.ndarray) -> Field:
    """The field fitted to tagged words: adaptive gradient steps (Adam) on their log-likelihood, small weights preferred."""
    columns = words.buckets.T
    gather = lambda x: sum(np.bincount(c, x, BUCKETS) for c in columns)
    inner = np.ones(len(tags), bool)
    inner[words.sentence[:-1]] = False
    at = np.flatnonzero(inner)
    pairs = np.bincount(2 * tags[at - 1] + tags[at], minlength=4).reshape(2, 2)
    wanted = gather(tags)
    weights, mean, square = (np.zeros(BUCKETS + 5) for _ in range(3))
    weights[0] = -4.0
    unpacked = lambda: Field(float(weights[0]), weights[5:], weights[1:5].reshape(2, 2))
    for step in range(1, STEPS + 1):
        p, expected = unpacked().marginals(words)
        slope = np.concatenate(([tags.sum() - p.sum()], (pairs - expected).ravel(), wanted - gather(p))) - PENALTY * weights
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        weights = weights + 0.3 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-3)
    return unpacked()


def features(p: np.ndarray, doc: np.ndarray, n: int) -> np.ndarray:
    """Per document: 1, the largest marginal and the logarithm of one more than their sum."""
    largest = np.zeros(n)
    np.maximum.at(largest, doc, p)
    return np.stack([np.ones(n), largest, np.log1p(np.bincount(doc, p, n))], axis=1)


def document_weights(x: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression of the labels on document features, by Newton steps with a small penalty."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (toxic - p) - 0.1 * w
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), slope)
    return w


def trained(docs: DataFrame, labels: DataFrame) -> tuple[Field, np.ndarray]:
    """Field and document weights from a bounded sample of the labels, chosen by a hash of the id.

    The sample's ids are sent to the documents, so that no text is shuffled.
    """
    by_doc = labels.filter(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [by_doc.filter(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCS) for k in (0, 1)]
    short = docs.select("doc_id", "text").filter(F.char_length("text").between(1, TRAINING_CHARS))
    labelled = short.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
    rows = sorted({(r["text"], r["toxic"]) for r in labelled.select("text", "toxic").collect()})
    toxic = np.array([label for _, label in rows], np.int64)
    raw, starts = joined(pa.array([text for text, _ in rows], pa.string()))
    words = Words.of(raw, starts)
    tags = np.isin(words.buckets, marking_buckets(words, toxic)).any(1) & (toxic[words.doc] == 1) if len(rows) else np.zeros(0, bool)
    field = fitted(words, tags.astype(np.int64))
    return field, document_weights(features(field.marginals(words)[0], words.doc, len(rows)), toxic)


def toxicity(docs: DataFrame, field: Field, weights: np.ndarray) -> DataFrame:
    """One row per document: `score` (0 to 1) and `spans`, the offending words as (start, end) in code points.

    Null text counts as empty; a text without words scores as one without toxic words.
    """
    model = docs.sparkSession.sparkContext.broadcast((field, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field, weights = model.value
        for batch in batches:
            for part in blocks(batch):
                raw, starts = joined(part.column("text"))
                words = Words.of(raw, starts)
                p = field.marginals(words)[0]
                score = 1 / (1 + np.exp(-features(p, words.doc, part.num_rows) @ weights))
                points = np.cumsum((raw & 0xC0) != 0x80)  # code points up to and with each byte
                spans: list[list[dict]] = [[] for _ in range(part.num_rows)]
                for i in np.flatnonzero(p >= 0.5).tolist():
                    doc = int(words.doc[i])
                    before = int(points[starts[doc]]) - 1
                    spans[doc].append({"start": int(points[words.start[i]]) - 1 - before, "end": int(points[words.end[i] - 1]) - before})
                kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score), pa.array(spans, kind)], ["doc_id", "score", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, score double, spans array<struct<start:int,end:int>>")


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores of all documents by a model that never saw the held-out fifth (by the id's CRC-32) of the labels."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))
    scored = toxicity(docs, *trained(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
