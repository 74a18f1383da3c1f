"""Repeated phrases, tokenizer alignment and hard negatives against brute force on small made-up tables."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hotelpulse.llm import alignment, hard_negatives, phrases
from hotelpulse.llm.vocabularies import byte_level

DOCS = "doc_id long, text string, words string, doc string, pieces string"
RNG = random.Random(11)


def prose(n: int) -> str:
    return " ".join(RNG.choice("abcdefghij") + RNG.choice(["", "é", "nd", "st"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    passage, line, long = prose(60), prose(24), prose(2000)
    sharing = [f"{prose(12)} {line} {prose(15)}" for _ in range(30)]
    return [None, "", " \n\t ", "one", passage, f"{prose(30)}\n{passage} {prose(30)}", long, long + " end", long, "x " * 300, "x " * 90,
            "é😀 ▁  " * 40, "</s> <|endoftext|> <unk>", *sharing]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "w", None, "p") for i, t in enumerate(texts)], DOCS).repartition(5)


@pytest.mark.parametrize("limit", [1, 1000])
def test_repeated_phrases_are_removed_once_seen(docs, texts, limit, monkeypatch):
    monkeypatch.setattr(phrases, "KEY_PIECES", limit)  # the smaller limit deals out the windows of frequent keys
    monkeypatch.setattr(phrases, "TASK_PIECES", limit)
    monkeypatch.setattr(phrases, "SHARD_WORDS", 2000)
    got = {r["doc_id"]: r for r in phrases.without_repeated_phrases(docs).collect()}
    seen: set[tuple[bytes, ...]] = set()
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        stays = np.ones(len(words), bool)
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                stays[k : k + 20] = False
            seen.add(window)
        kept = b" ".join(w for w, s in zip(words, stays, strict=True) if s).decode()
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["kept"]) == (len(words), int((~stays).sum()), kept)


def test_repeated_rows_count_once_and_empty_tables_work(spark, docs):
    text = prose(50)
    twice = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text)], "doc_id long, text string")
    kept = sorted((r["doc_id"] or 0, r["n_removed"]) for r in phrases.without_repeated_phrases(twice).collect())
    assert kept == [(0, 0), (1, 0), (1, 0), (2, 50)]
    assert phrases.without_repeated_phrases(docs.limit(0)).count() == 0


def test_aligned_tokens_and_their_counts(docs, texts):
    folder = os.environ["TOKENIZER_DIR"]
    names = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    got = {r["doc_id"]: r for r in alignment.with_link_counts(alignment.token_groups(docs, *names)).collect()}
    first, second = byte_level(names[0]), SentencePieceProcessor(model_file=names[1])
    links: dict[int, list[tuple[int, int]]] = {}
    for i, text in enumerate(texts):
        links[i] = []
        if not text or "▁" in text:  # the second vocabulary reads this mark as a space
            assert (got[i]["n_a"], got[i]["n_b"], got[i]["n_links"], got[i]["groups"]) == (0, 0, 0, "")
            continue
        spans = []
        for ids, size in (
            (first.encode(f" {text}"), lambda x: len(first.tokens[x])),
            (second.encode(text), lambda x: 1 if second.is_byte(x) else len(second.id_to_piece(x).replace("▁", " ").encode())),
        ):
            ends = np.cumsum([size(x) for x in ids]).tolist()
            spans.append(list(zip([0, *ends], ends, ids, strict=False)))
        links[i] = [(a, b) for s, e, a in spans[0] for t, f, b in spans[1] if s < f and t < e] if len(text) < 2000 else []
        groups = [[side.split(",") for side in group.split("|")] for group in got[i]["groups"].split(";")]
        assert [int(a) for g in groups for a in g[0]] == [a for *_, a in spans[0]]
        assert [int(b) for g in groups for b in g[1]] == [b for *_, b in spans[1]]
        assert len(groups) == got[i]["n_groups"] == len({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        if links[i]:
            assert got[i]["n_links"] == len(links[i])


def test_link_counts_cover_the_whole_table(spark):
    rows = [(1, "an ant"), (2, "an ant an"), (3, None)]
    folder = os.environ["TOKENIZER_DIR"]
    names = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    grouped = alignment.token_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), *names)
    got = {r["doc_id"]: r for r in alignment.with_link_counts(grouped).collect()}
    links = {}
    for i, _ in rows:
        groups = [g.split("|") for g in got[i]["groups"].split(";") if g]
        assert all("," not in side for g in groups for side in g)  # one token to one token
        links[i] = [tuple(g) for g in groups]
    counts = Counter(x for found in links.values() for x in found)
    best = {b: max(n for (_, d), n in counts.items() if d == b) for _, b in counts}
    for i, found in links.items():
        assert got[i]["count_sum"] == sum(counts[x] for x in found)
        assert got[i]["n_best"] == sum(counts[x] == best[x[1]] for x in found)


def test_long_white_space_gets_the_same_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ours, text = byte_level(path), f"a{' ' * 150_000}b\n"
    assert ours.encode(text) == ours.fast.encode_ordinary(text)
    assert len(ours.encode("\n" * 1_500_000)) > 0
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    text = "it's  <|endoftext|> é\t\n 12 ½ ..."
    assert ours.encode(text) == plain.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("bucket_rows", [40, 10_000])
def test_hard_negatives_equal_brute_force(spark, bucket_rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", bucket_rows)
    monkeypatch.setattr(hard_negatives, "FIRST_ROWS", 8)
    values = np.random.default_rng(5).normal(size=(300, 6)) * np.random.default_rng(6).choice([0.1, 1, 3], (300, 1))
    values[50:90] = values[50]  # ties
    rows = [(i, i % 3, v.tolist(), "x") for i, v in enumerate(values)]
    odd = [(901, None, [1.0] * 6, "x"), (902, 1, None, "x"), (903, 1, [float("nan")] * 6, "x"), (904, 1, [None] + [1.0] * 5, "x")]
    table = spark.createDataFrame(rows + rows[:5] + odd, "vec_id long, label int, embedding array<double>, bucket string")
    mined = hard_negatives.mined(hard_negatives.whole_vectors(table), F.col("vec_id") % 25 == 0)
    got = {tuple(r) for r in mined.collect()}
    whole = np.floor(256 * values).astype(np.int64)
    expected = set()
    for a in range(0, 300, 25):
        score = whole @ whole[a]
        order = np.lexsort((np.arange(300), -score))
        for p in [i for i in order if i % 3 == a % 3 and i != a][:5]:
            close = [i for i in order if i % 3 != a % 3 and 80 * score[p] <= 100 * score[i] <= 100 * score[p]][:5]
            expected |= {(a, p, rank, n, score[p], score[n]) for rank, n in enumerate(close, 1)}
    assert got == expected and expected


def test_no_vectors_give_no_negatives(spark):
    table = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.mined(hard_negatives.whole_vectors(table), F.lit(True)).count() == 0


def test_a_bucket_picks_rows_only_where_its_value_ranges_leave_many_out():
    vectors = np.floor(np.random.default_rng(7).normal(size=(400, 8)) * 256)
    bucket = hard_negatives.Bucket(vectors)
    for anchor in vectors[:40]:
        scores = vectors @ anchor
        for bound in (np.sort(scores)[-2], np.sort(scores)[-20], 0.0, -np.inf):
            rows = bucket.candidates(anchor, bound)
            assert len(set(rows)) == len(rows) and set(np.flatnonzero(scores >= bound)) <= set(rows)
            assert len(rows) <= 200 or len(rows) == 400
    assert any(len(bucket.candidates(anchor, anchor @ anchor)) < 200 for anchor in vectors)


def test_vectors_of_any_length_fill_a_matrix():
    lists = [[1.0, 2.0], [], [3.0], [4.0, 5.0, 6.0]]
    column = pa.chunked_array([pa.array([[9.0], *lists[:2]])[1:], pa.array(lists[2:])])
    assert hard_negatives.matrix(column, 3).tolist() == [[1, 2, 0], [0, 0, 0], [3, 0, 0], [4, 5, 6]]
    assert hard_negatives.matrix(column[:0], 0).shape == (0, 0)
