"""Information-theoretic sanitisation of personal data.

Patterns find the protected entities: e-mail and IP addresses, payment cards and phone
numbers.  Other words can give an entity away too, such as the name of an address's owner.
Over all documents of the corpus, the pointwise mutual information of a word and an entity, as
a part of the entity's own information, says how much of the entity the word discloses: 1 if
the word stands only in documents with that entity, 0 if it is as common in all others.  Words
above a threshold become spans wherever they stand, also in documents without the entity, and
`sanitised` replaces all spans by their kind.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotelpulse.llm.columns import carried, let, text_or_empty
from hotelpulse.llm.tables import checkpointed
from hotelpulse.sources.dimensions import bounded_broadcast

KINDS = ("email", "ip", "card", "phone", "term")

#: Patterns by kind, with a cheap test that a text can match.  Possessive repeats, and the condition that an
#: address starts at the start of its run of characters, keep matching linear in the text; they find the same matches.
PATTERNS = {
    "email": (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "."),
    "card": (r"[0-9](?:[ -]?[0-9])++", None),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", "+"),
}
WORD_CHARS = r"\p{L}\p{M}"

#: A disclosing word and its entity stand together in at least this many different texts; once can be chance...
MIN_TEXTS = 2
#: ...and the word gives away at least this part of the entity's information.
MIN_DISCLOSURE = 0.9
#: Rows of short lists that are sent to every executor, so that texts need not be shuffled.
BROADCAST_ROWS = 1_000_000
#: The same for rows that hold a text's words or their places, which are much longer.
BROADCAST_TEXTS = 100_000


def matches(text: Column, pattern: str, wanted: Callable[[Column], Column] | None = None) -> Column:
    """Leftmost non-overlapping matches as an array of (start, end, value); code points, end exclusive.

    With `wanted`, only the matches whose value it accepts.
    """

    def located(found: Column) -> Column:
        between = F.transform(F.split(text, pattern), lambda x: F.char_length(x))
        start = F.lit(0)
        empty = F.array().cast("array<struct<start:int,end:int,value:string>>")
        first = F.struct(start.alias("at"), empty.alias("spans"))

        def step(state: Column, x: Column) -> Column:
            begin = state["at"] + x["gap"]
            end = begin + F.char_length(x["value"])
            span = F.struct(begin.alias("start"), end.alias("end"), x["value"].alias("value"))
            longer = F.array_append(state["spans"], span)
            return F.struct(end.alias("at"), (F.when(wanted(x["value"]), longer).otherwise(state["spans"]) if wanted else longer).alias("spans"))

        pairs = F.zip_with(found, F.slice(between, 1, F.size(found)), lambda v, g: F.struct(v.alias("value"), g.alias("gap")))
        return F.when(F.size(found) == 0, empty).otherwise(F.aggregate(pairs, first, step)["spans"])

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), located)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the card checksum."""
    figures = F.transform(F.filter(F.split(F.reverse(number), ""), lambda x: x != ""), lambda x: x.cast("int"))
    weighed = F.transform(figures, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(weighed, F.lit(0), lambda a, b: a + b) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    """Whether a match is kept; a failing match is dropped, not searched again."""
    if kind == "ip":
        return value.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9]?)(?:\.|$)){4}$")
    if kind == "card":
        return let(digits(value), lambda d: F.when(F.length(d).between(14, 19), luhn(d)).otherwise(False))
    if kind == "phone":
        return F.length(digits(value)).between(10, 15)
    return F.lit(True)


def entities(text: Column, kind: str) -> Column:
    """Valid matches of one kind."""
    pattern, needed = PATTERNS[kind]
    possible = F.contains(text, F.lit(needed)) if needed else text.rlike(r"[0-9](?:[ -]?[0-9]){13}")
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return F.when(possible, F.filter(matches(text, pattern), lambda m: valid(kind, m["value"]))).otherwise(none)


def text_key() -> Column:
    """A hash of the text; copies have the same."""
    return F.xxhash64(text_or_empty()).alias("text_key")


def mentions(docs: DataFrame) -> DataFrame:
    """One row per document with its base spans: start, kind (index in `KINDS`), end and entity."""

    def located(k: int, kind: str) -> Column:
        def mention(m: Column) -> Column:
            entity = F.lower(m["value"]) if kind in ("email", "ip") else digits(m["value"])
            return F.struct(m["start"].alias("start"), F.lit(k).alias("kind"), m["end"].alias("end"), entity.alias("entity"))

        return F.transform(entities(F.col("text"), kind), lambda m: mention(m))

    spans = [located(k, kind) for k, kind in enumerate(PATTERNS)]
    return docs.select("doc_id", text_key(), text_or_empty().alias("text")).select("doc_id", "text_key", F.sort_array(F.concat(*spans)).alias("spans"))


def different_words() -> Column:
    """The lower-case words of a text, each once, without those inside e-mail addresses."""
    text = text_or_empty()
    outside = F.when(F.contains(text, F.lit("@")), F.regexp_replace(text, PATTERNS["email"][0], " ")).otherwise(text)
    return F.array_remove(F.array_distinct(F.split(F.lower(outside), f"[^{WORD_CHARS}]+")), "")


def disclosing_words(docs: DataFrame, found: DataFrame) -> DataFrame:
    """(word) of the words that give an entity away, judged on all documents; `found` are their mentions.

    Copies of a text count once: each of n copies has a share of 1/n.
    """
    named = found.select("text_key", F.explode("spans").alias("s")).select("text_key", "s.kind", "s.entity").distinct()
    by_entity = named.groupBy("kind", "entity").agg(F.count("*").alias("n_entity")).filter(F.col("n_entity") >= MIN_TEXTS)
    recurring = checkpointed(named.join(by_entity, ["kind", "entity"]))
    copies = found.groupBy("text_key").agg(F.count("*").alias("n_copies"))
    n = copies.count()
    shared = docs.select("text", text_key()).join(bounded_broadcast(copies.filter("n_copies > 1"), BROADCAST_ROWS), "text_key", "left")
    texts = shared.select("text_key", "text", (1 / F.coalesce("n_copies", F.lit(1))).alias("share"))
    number = F.round(F.sum("share"))

    together = texts.join(bounded_broadcast(recurring, BROADCAST_ROWS), "text_key").select("kind", "entity", "n_entity", "share", F.explode(different_words()).alias("word"))
    pairs = checkpointed(together.groupBy("kind", "entity", "n_entity", "word").agg(number.alias("n_both")).filter(F.col("n_both") >= MIN_TEXTS))
    candidates = bounded_broadcast(pairs.select("word").distinct(), BROADCAST_ROWS)
    by_word = texts.select("share", F.explode(different_words()).alias("word")).join(candidates, "word").groupBy("word").agg(number.alias("n_word"))
    information = F.log(F.lit(float(n)) / F.col("n_entity"))
    mutual = F.log(F.col("n_both") * F.lit(float(n)) / (F.col("n_entity") * F.col("n_word")))
    return pairs.join(by_word, "word").filter((information > 0) & (mutual >= MIN_DISCLOSURE * information)).select("word").distinct()


def places_of_words(docs: DataFrame, words: DataFrame) -> DataFrame:
    """(text_key, terms): all places of the words in every text that has one, as (start, kind, end)."""
    standing = docs.select(text_key(), F.explode(different_words()).alias("word")).join(bounded_broadcast(words, BROADCAST_ROWS), "word")
    wanted = checkpointed(standing.groupBy("text_key").agg(F.collect_set("word").alias("words")))
    texts = docs.select("text", text_key()).join(bounded_broadcast(wanted, BROADCAST_TEXTS), "text_key")
    found = matches(F.col("text"), f"[{WORD_CHARS}]++", lambda value: F.array_contains("words", F.lower(value)))
    terms = F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index("term")).alias("kind"), m["end"].alias("end")))
    return texts.select("text_key", terms.alias("terms")).groupBy("text_key").agg(F.first("terms").alias("terms"))


def private_spans(docs: DataFrame) -> DataFrame:
    """One row per document: its base spans and all spans, as sorted arrays of (start, kind, end).

    Null text counts as empty.  `kind` is an index in `KINDS`.  Disclosing words inside a base span are part of it.
    """
    found = checkpointed(mentions(docs))
    terms = checkpointed(places_of_words(docs, checkpointed(disclosing_words(docs, found))))
    base = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    joined = found.select("doc_id", "text_key", base.alias("base")).join(bounded_broadcast(terms, BROADCAST_TEXTS), "text_key", "left")
    apart = F.filter("terms", lambda t: ~F.exists("base", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    every = F.when(F.col("terms").isNull(), F.col("base")).otherwise(F.sort_array(F.concat("base", apart)))
    return joined.select("doc_id", "base", every.alias("spans"))


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def privacy_report(docs: DataFrame) -> DataFrame:
    """One row per document: base spans by kind and in a digest, and all spans written out."""
    spans = private_spans(docs)
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")
    return spans.select(
        "doc_id",
        *[count(k).alias(f"n_{kind}") for k, kind in enumerate(PATTERNS)],
        F.sha2(written(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def sanitised(docs: DataFrame) -> DataFrame:
    """`docs` with every private span in `text` replaced by its kind in angle brackets.

    Where spans overlap, the first one is replaced and the rest of the others is removed.
    """
    spans = private_spans(docs).select(F.col("doc_id").alias("id"), "spans")
    rows = carried(docs, "doc_id", "text").join(spans, F.col("doc_id") == F.col("id"), "left")
    names = F.array(*map(F.lit, KINDS))
    text = F.col("text")

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        mark = F.when(s["start"] >= state["at"], F.concat(F.lit("<"), F.get(names, s["kind"]), F.lit(">"))).otherwise("")
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["text"], gap, mark).alias("text"))

    done = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step)
    tail = lambda d: F.concat(d["text"], F.substring(text, d["at"] + 1, F.char_length(text)))
    clean = F.when(text.isNotNull() & (F.size("spans") > 0), let(done, tail)).otherwise(text)
    return rows.select(*[clean.alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns])
