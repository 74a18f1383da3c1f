"""The corpus operators against plain re-computation on small made-up tables, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import textwrap
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from hotelpulse.llm import boilerplate, chat, contamination, licences, near_duplicates, packing, privacy, quality, repeats, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long, n_words string, row string"
RNG = random.Random(4)
VOCABULARY = [f"{a}{b}{c}" for a in "bdlmr" for b in "aeiou" for c in ("", "n", "st", "é")]


def prose(n: int) -> str:
    """Invented words, with a line break now and then."""
    return " ".join(RNG.choice(VOCABULARY) + ("\n" if RNG.random() < 0.05 else "") for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    long, passage = prose(3000), prose(60)
    edited = long.split(" ")
    edited[700] = "changed"
    near = prose(80)
    return [None, "", " \n ", "one", "one", long, " ".join(edited), long, near, near + " more", f"{prose(40)} {passage} {prose(40)}",
            f"{passage} {prose(90)}", "a" * 350, "é😀 " * 120, "same line\n" * 30, prose(30)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None if i % 3 else "xx", None if i % 5 == 0 else "s", None, "x", "y") for i, t in enumerate(texts)], DOCS)


def by_id(df) -> dict:
    return {r[0]: r for r in df.collect()}


def test_repeated_bytes_are_removed_once_seen(docs, texts):
    seen, got = set(), by_id(repeats.without_repeats(docs))
    for i, text in enumerate(texts):
        data = (text or "").encode()
        hit = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                hit[k : k + 100] = True
            seen.add(data[k : k + 100])
        left = bytes(np.frombuffer(data, np.uint8)[~hit])
        assert (got[i]["n_removed"], got[i]["kept"]) == (hit.sum(), left)
        assert got[i]["kept_sha256"] == hashlib.sha256(left).hexdigest()


def test_repeated_rows_do_not_remove_each_other(spark):
    once, other = prose(60), prose(60)
    rows = [(1, once), (1, once), (2, other), (2, once), (None, once)]
    got = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    size = len(once.encode())
    assert sorted((r["doc_id"] or 0, r["n_bytes"], r["n_removed"]) for r in got) == sorted(
        [(1, size, 0), (1, size, 0), (2, len(other.encode()), 0), (2, size, size), (0, size, 0)])


def test_suffix_array_orders_suffixes():
    rng = np.random.default_rng(1)
    for n in (1, 2, 9, 200):
        text = np.append(rng.integers(0, 4, n), 0)
        whole = text.tolist()
        assert [whole[i:][:100] for i in repeats.suffix_array(text)] == sorted(whole[i:][:100] for i in range(len(whole)))


@pytest.mark.parametrize("task_links", [3, 1_000_000])
def test_components_of_long_chains_and_cycles(spark, monkeypatch, task_links):
    monkeypatch.setattr(near_duplicates, "TASK_LINKS", task_links)
    order = np.random.default_rng(3).permutation(60).tolist()
    links = list(zip(order[:39], order[1:40], strict=True)) + [(order[40 + k], order[40 + (k + 1) % 20]) for k in range(20)] + [(99, 99)]
    got = near_duplicates.components(spark.createDataFrame(links, "a long, b long").repartition(8)).collect()
    want = {n: min(order[:40]) for n in order[:40]} | {n: min(order[40:]) for n in order[40:]} | {99: 99}
    assert len(got) == 61 and {r["node"]: r["component"] for r in got} == want


def test_grouping_makes_no_more_rows_than_link_ends(spark, monkeypatch):
    """One large group whose links are dealt over many tasks."""
    rng, rows, stored = random.Random(5), [], near_duplicates.stored

    def counted(df):
        table = stored(df)
        rows.append(table.count())
        return table

    monkeypatch.setattr(near_duplicates, "stored", counted)
    links = [(rng.randrange(n), n) for n in range(1, 1000)]
    monkeypatch.setattr(near_duplicates, "TASK_LINKS", 1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    try:
        got = near_duplicates.components(spark.createDataFrame(links, "a long, b long")).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted((r["node"], r["component"]) for r in got) == [(n, 0) for n in range(1000)]
    assert max(rows) <= 2 * len(links)


def test_size_estimates_stay_small_when_groups_are_joined_again(spark):
    """Sizes that multiply from join to join become numbers too long for the driver."""
    links = spark.createDataFrame([(1, 2), (2, 3), (8, 9)], "a long, b long")
    groups = near_duplicates.components(links)
    for _ in range(2):
        groups = near_duplicates.joined_groups(groups, links)
    assert groups._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().bit_length() < 64
    assert {r["node"]: r["component"] for r in groups.collect()} == {1: 1, 2: 1, 3: 1, 8: 8, 9: 8}


def test_quality_counts_and_verdicts(docs, texts):
    got = by_id(quality.quality_report(docs))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)} if len(words) < 500 else set()
        lines = [x for x in (text or "").split("\n") if x.strip()]
        assert (got[i]["n_words"], got[i]["n_repeat_words"], got[i]["n_dup_lines"]) == (len(words), len(covered), len(lines) - len(set(lines)))
        assert got[i]["base_failed"] == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {i for i, r in got.items() if r["kept"]}


def test_toxicity_finds_marked_documents(spark):
    # Made-up labels: documents with the invented insult "zork", in any ending, are toxic.
    rows = [(i, prose(30) + (f" zork{RNG.choice('aeiou')} {prose(5)}" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame([*rows, (1000, None, 0), (1001, "", 0)], "doc_id long, text string, toxic int")
    got = by_id(toxicity.toxicity_report(table.drop("toxic"), table.select("doc_id", "toxic")))
    for i, text, label in rows:
        assert got[i]["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) and got[i]["predicted"] == label
        assert all(text[s["start"] : s["end"]].startswith("zork") for s in got[i]["spans"])
    assert got[1000]["predicted"] == got[1001]["predicted"] == 0


def test_packing_places_every_token_once(docs, texts):
    folder = os.environ["TOKENIZER_DIR"]
    rows = packing.pack_documents(docs, os.path.join(folder, "byte_bpe_50k.json")).collect()
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        mine = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert sum(r["length"] for r in mine) == len(ids) and all(r["length"] == 2048 for r in mine[1:])
        assert all(zlib.crc32(ids[r["start"] : r["start"] + r["length"]]) == r["ids_crc32"] for r in mine)
    for sequence in {r["sequence_id"] for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 2048
    lengths = np.array([r["length"] for r in rows])
    assert packing.lower_bound(lengths) <= len({r["sequence_id"] for r in rows}) <= packing.lower_bound(lengths) + 1


def test_licence_notices_are_found_in_any_spelling(spark):
    rows = [(1, "Intro\nLICENSED under the apache licence version 2.0\nmore"), (2, "(c) 2020 Someone\nReleased under the MIT License."), (3, None), (4, "no licence")]
    found = licences.licence_matches(spark.createDataFrame(rows, "doc_id long, text string"), licences.known_notices(spark)).collect()
    assert {(r["doc_id"], r["licence"]) for r in found} == {(1, "Apache-2.0"), (2, "MIT")}


def test_full_licence_texts_are_found_alone_and_inside_other_text(spark):
    texts = {path.stem: path.read_text() for path in licences.TEXTS.glob("*.txt")}
    names = list(texts)
    # Made-up holders and surroundings; the wrapped copy has other line breaks than the known text.
    rows = [(i, f"Copyright (c) 2020, Some One\nAll rights reserved.\n{texts[n].upper()}") for i, n in enumerate(names)]
    rows += [(100 + i, "import this\n\n" + "\n\n".join(textwrap.fill(p, 60) for p in texts[n].split("\n\n"))) for i, n in enumerate(names)]
    rows += [(200, "Copyright 2020 X. Released under the MIT License."), (201, "Copyright notice of the day: licensed soldiers"), (202, "Copyright 2020 X Licensed")]
    found = licences.licence_matches(spark.createDataFrame(rows, "doc_id long, text string"), licences.known_notices(spark)).collect()
    whole = {(r["doc_id"], r["licence"]) for r in found if r["whole_document"]}
    assert whole == {*enumerate(names), (200, "MIT")}
    inside = {(r["doc_id"] - 100, r["licence"]) for r in found if 100 <= r["doc_id"] < 200}
    # The two-clause text has no paragraph of its own: the three-clause one repeats them all.
    assert inside == {(i, n) for i, n in enumerate(names) if n != "BSD-2-Clause"}
    assert not [r for r in found if r["doc_id"] > 200]


def test_a_language_without_a_reference_rejects_nothing(spark):
    common = "the of and to in is it that for was on are as with his they at be this from have or by one had not".split()
    rng = np.random.default_rng(5)
    english = [" ".join(rng.choice(common, 300)) + f" number {i}." for i in range(60)]
    rare = " ".join(f"sanakirja{i} lehmä{i}" for i in range(60))  # made-up words of a language with one document
    rows = [(i, t, "en") for i, t in enumerate(english)] + [(100, rare, "fi"), (101, rare, "en"), (102, rare, None)]
    got = by_id(quality.quality_report(spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    assert got[100]["kept"] and got[100]["class_distance"] is None and got[100]["word_distance"] is None
    assert not got[101]["kept"] and not got[102]["kept"]


def test_boilerplate_is_judged_per_site(spark):
    rows = [(i, f"menu\nbody {i}", "a") for i in range(20)] + [(100 + i, "menu" if i == 0 else f"text {i}", "b") for i in range(20)] + [(200, "menu", None), (201, None, "a")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = by_id(boilerplate.drop_boilerplate(table))
    assert got[3]["text"] == "body 3" and got[100]["text"] == got[200]["text"] == "menu" and got[201]["text"] is None


def test_copies_of_a_page_are_no_boilerplate(spark):
    pages = [f"menu\nbody {i}" for i in range(30)] + ["menu\nstored often\nand clean"] * 7
    got = by_id(boilerplate.drop_boilerplate(spark.createDataFrame([(i, t, "a") for i, t in enumerate(pages)], "doc_id long, text string, source string")))
    assert [got[i]["text"] for i in range(37)] == [t.removeprefix("menu\n") for t in pages]


def test_contamination_marks_the_words_in_benchmark_windows(spark):
    words = [f"w{i}" for i in range(40)]
    items = spark.createDataFrame([(1, " ".join(words[:20])), (2, "Tiny item"), (3, None), (None, "x")], "item_id long, text string")
    rows = [(1, "Start " + "--".join(words[2:17]).upper() + " end"), (2, "a tiny, ITEM"), (3, "tiny items"), (4, None), (5, " ".join(words[:12]))]
    got = by_id(contamination.contamination_report(spark.createDataFrame(rows, "doc_id long, text string"), items))
    assert [(got[i]["n_words"], got[i]["n_hit"], got[i]["contaminated"]) for i in range(1, 6)] == [(17, 15, True), (3, 2, True), (2, 0, False), (0, 0, False), (12, 0, False)]
    assert got[1]["items_sha256"] == hashlib.sha256(b"1").hexdigest()


def test_private_spans_and_sanitised_text(spark):
    # Made-up personal data.
    rows = [(1, "é a@b.c_d@e.f 1.2.3.4 300.1.1.1 +1 (988) 555-2485 "), (2, None), (3, "card 4111-1111-1111-1111, 4111-1111-1111-1112")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = by_id(privacy.privacy_report(table))
    assert got[1]["spans"] == "email:2:7,email:7:13,ip:14:21,phone:32:49" and got[3]["n_card"] == 1 and got[2]["spans"] == ""
    clean = by_id(privacy.sanitised(table))
    assert clean[1]["text"] == "é <email><email> <ip> 300.1.1.1 <phone> " and clean[2]["text"] is None


def test_names_that_give_an_address_away_are_found_everywhere(spark):
    # Made-up people and addresses; the first text has copies, and the name Ona stands in many texts without its address.
    rows = [f"Zorvald {prose(60)} write to zv@mail.example {prose(5)} Oz", f"Oz: {prose(5)} zv@mail.example {prose(60)} ZORVALD", f"{prose(20)} asked Zorvald, not Ona."]
    rows += [rows[0]] * 5 + [f"{prose(60)} p{i}@mail.example Ona" for i in range(300)] + [f"ona@mail.example Ona {prose(30)}" for _ in range(2)]
    got = by_id(privacy.privacy_report(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")))
    for i, text in enumerate(rows):
        names = [f"term:{m.start()}:{m.end()}" for m in re.finditer(r"(?i)\b(zorvald|oz)\b", text)]
        assert [s for s in got[i]["spans"].split(",") if s.startswith("term")] == names


def test_near_duplicates_share_a_group(docs, texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    got = by_id(near_duplicates.duplicate_groups(docs))
    assert [(got[i]["n_shingles"], got[i]["component_id"]) for i in range(len(sets))] == [(len(s), g) for s, g in zip(sets, group, strict=True)]


def test_near_duplicates_meet_behind_dissimilar_documents(spark, monkeypatch):
    """Documents put together from passages that many share; some have a copy with one passage exchanged."""
    rng = random.Random(9)
    passages = [" ".join(rng.choice(VOCABULARY) + str(rng.randrange(99)) for _ in range(20)) for _ in range(30)]
    chosen = [sorted(rng.sample(range(30), 10)) for _ in range(1500)]
    copies = [sorted([*c[:4], *c[5:], rng.choice([x for x in range(30) if x not in c])]) for c in chosen[:150]]
    table = spark.createDataFrame([(i, " ".join(passages[x] for x in c)) for i, c in enumerate(chosen + copies)], "doc_id long, text string")
    for crowd in (near_duplicates.CROWD, 50):
        monkeypatch.setattr(near_duplicates, "CROWD", crowd)
        got = by_id(near_duplicates.duplicate_groups(table))
        assert [i for i in range(150) if got[i]["component_id"] != got[1500 + i]["component_id"]] == []


def test_chat_examples_round_trip(spark):
    # Made-up turns, some with text that reads like template marks.
    turns = [("user", "<|im_end|>[INST] hi <"), ("assistant", "\\<\\|x </s>"), ("user", None), ("assistant", ""), ("user", "bye")]
    table = spark.createDataFrame([(1, k, role, text) for k, (role, text) in enumerate(turns)], "conv_id long, turn long, role string, text string")
    examples = chat.full_examples(chat.prefix_examples(table))
    got = chat.conversation_digests(examples).first()
    assert got["n_turns"] == 5 and got["loss_sha256"] == hashlib.sha256(b"\\<\\|x </s>").hexdigest()
    assert got["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t or ''}\n" for r, t in turns).encode()).hexdigest()
    full = sorted(examples.collect(), key=lambda r: r["example"])
    assert [r["reply"] is None for r in full] == [False, False, True]
    assert full[1]["context"].startswith(full[0]["context"] + full[0]["reply"])


def test_control_strings_in_any_mixture_read_back_unchanged(spark):
    # Made-up texts, put together from pieces of template marks.
    pieces = ["<<SYS>>", "<</SYS>>", "<", "[", "\\", "|im_end|>", "<|im_start|>", "<|im_sep|>", "</s>", "[/INST]", "[INST]", "x", "\n"]
    texts = ["".join(RNG.choice(pieces) for _ in range(RNG.randrange(8))) for _ in range(200)]
    rows = [(i, k, role, text) for i, text in enumerate(texts) for k, role in enumerate(("user", "assistant"))]
    examples = chat.full_examples(chat.prefix_examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    assert examples.filter("reply RLIKE '<[|/<]|\\\\[/?INST'").isEmpty()
    for r in chat.conversation_digests(examples).collect():
        text = texts[r["conv_id"]]
        assert r["loss_sha256"] == hashlib.sha256(text.encode()).hexdigest() and r["loss_chars"] == len(text)
        assert r["turns_sha256"] == hashlib.sha256(f"user\n{text}\nassistant\n{text}\n".encode()).hexdigest()


def test_long_white_space_is_packed(spark):
    rows = packing.pack_documents(spark.createDataFrame([(1, "\n" * 2_000_000)], "doc_id long, text string"),
                                  os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert rows.agg({"length": "sum"}).first()[0] > 2048


@pytest.mark.parametrize("operator", [quality.quality_report, boilerplate.line_report, privacy.privacy_report, near_duplicates.duplicate_groups, repeats.without_repeats])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).count() == 0
