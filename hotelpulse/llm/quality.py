"""Quality rules: repetition and length rules, then the divergence of a document from its language.

A language's reference holds the shares of five character classes and of its most
frequent short words, counted over the whole corpus.  A document is rejected when the
Jensen-Shannon distance of its own shares from the reference exceeds a limit.  Each
comparison needs a least length, since the shares of a short text are noise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotelpulse.llm.columns import carried, let, text_or_empty, words
from hotelpulse.llm.tables import checkpointed
from hotelpulse.sources.dimensions import bounded_broadcast

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SYMBOLS = r"[#*$%&|<>]+"

#: Character classes, by the pattern that removes them; white space and all other characters make two more.
CLASSES = {"upper": r"\p{Lu}+", "digit": r"[0-9]+", "punctuation": r"\p{Punct}+"}

#: Function words are short; a short vocabulary also keeps the counting inside each task.
MAX_COMMON_WORD_LENGTH = 4
COMMON_WORDS = 24
#: A language needs this many words for a reference; documents of others are not compared.
MIN_REFERENCE_WORDS = 5_000
#: References sent to every executor; more languages are joined by shuffling.
BROADCAST_LANGUAGES = 10_000

MIN_CLASS_CHARS = 200
MAX_CLASS_DISTANCE = 0.3
MIN_COMPARED_WORDS = 50
MAX_WORD_DISTANCE = 0.4


def repeated_words(tokens: Column, window: int = REPEAT_WINDOW) -> Column:
    """Words inside `window`-word windows that occur twice or more, the first occurrence included."""
    count = F.size(tokens) - window + 1
    hashes = F.transform(F.sequence(F.lit(1), count), lambda i: F.xxhash64(F.slice(tokens, i, window)))

    def covered(starts: Column) -> Column:
        """Words covered by windows at ascending `starts`."""
        steps = F.transform(starts, lambda s, k: F.least(F.coalesce(F.get(starts, k + 1) - s, F.lit(window)), F.lit(window)))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def repeats(ordered: Column) -> Column:
        same = lambda x, k: x["h"].eqNullSafe(F.get(ordered, k)["h"])
        hit = F.filter(ordered, lambda x, k: same(x, k - 1) | same(x, k + 1))
        return let(F.sort_array(F.transform(hit, lambda x: x["i"])), covered)

    def total(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(let(ordered, repeats))

    return F.when(count < 2, 0).otherwise(let(hashes, total)).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def word_chars(tokens: Column) -> Column:
    return F.char_length(F.array_join(tokens, "")).cast("long")


def removed_chars(text: Column, pattern: str) -> Column:
    return (F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))).cast("long")


def short_words(tokens: Column) -> Column:
    """The words up to the length of function words, in lower case."""
    return F.transform(F.filter(tokens, lambda w: F.char_length(w) <= MAX_COMMON_WORD_LENGTH), lambda w: F.lower(w))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two arrays of shares."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    both = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.aggregate(both, F.lit(0.0), lambda s, x: s + x) / 2, F.lit(0.0)))


def class_counts(text: Column, word_chars: Column) -> Column:
    """Characters by class: those of `CLASSES`, white space, and all others."""
    named = [*[removed_chars(text, pattern) for pattern in CLASSES.values()], F.char_length(text) - word_chars]
    return let(F.array(F.char_length(text).cast("long"), *named), lambda c: F.array(*[c[i + 1] for i in range(len(named))], c[0] - sum(c[i + 1] for i in range(len(named)))))


def shares(counts: Column) -> Column:
    """Counts as parts of their sum."""
    total = F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b)
    return let(F.greatest(total, F.lit(1)), lambda n: F.transform(counts, lambda c: c / n))


def language_references(docs: DataFrame) -> DataFrame:
    """Class shares and common words with their shares per language; language '' stands for the whole corpus.

    Counted over all documents in one pass.  Only languages with enough text have a row.
    """
    text = text_or_empty()
    lang = F.coalesce(F.col("lang"), F.lit("")) if "lang" in docs.columns else F.lit("")
    tokens = F.col("words")
    classes = F.transform(class_counts(F.col("text"), word_chars(tokens)), lambda n, i: F.struct(F.concat(F.lit(":"), i.cast("string")).alias("word"), n.alias("n")))
    total = F.struct(F.lit(":words").alias("word"), F.size(tokens).cast("long").alias("n"))
    counted = F.concat(F.transform(short_words(tokens), lambda w: F.struct(w.alias("word"), F.lit(1).cast("long").alias("n"))), classes, F.array(total))
    split = docs.select(lang.alias("lang"), text.alias("text")).withColumn("words", words(F.col("text")))
    by_word = split.select("lang", F.explode(counted).alias("c")).groupBy("lang", "c.word").agg(F.sum("c.n").alias("n"))
    by_word = by_word.select(F.explode(F.array_distinct(F.array("lang", F.lit("")))).alias("lang"), "word", "n").groupBy("lang", "word").agg(F.sum("n").alias("n"))

    is_class = F.col("word").startswith(":")
    by_lang = Window.partitionBy("lang", "is_class")
    ranked = by_word.withColumn("is_class", is_class).withColumn("rank", F.row_number().over(by_lang.orderBy(F.desc("n"), "word")))
    top = ranked.filter(is_class | (F.col("rank") <= COMMON_WORDS)).groupBy("lang").agg(
        F.array(*[F.coalesce(F.sum(F.when(F.col("word") == f":{i}", F.col("n"))), F.lit(0)) for i in range(len(CLASSES) + 2)]).alias("classes"),
        F.max(F.when(F.col("word") == ":words", F.col("n"))).alias("n_words"),
        F.sort_array(F.collect_list(F.when(~is_class, F.struct("rank", "word", "n")))).alias("common"),
    )
    enough = top.filter((F.col("n_words") >= MIN_REFERENCE_WORDS) & (F.size("common") == COMMON_WORDS))
    rest = F.array(F.col("n_words") - F.aggregate("common", F.lit(0).cast("long"), lambda a, x: a + x["n"]))
    return enough.select(
        "lang",
        shares(F.col("classes")).alias("class_shares"),
        F.col("common.word").alias("common_words"),
        shares(F.concat(F.col("common.n"), rest)).alias("word_shares"),
        "n_words",
    )


def with_reference(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """`rows` with the reference of their `lang`, or of the whole corpus where they name no language.

    A language with too little text has no reference: another language's words say nothing about its documents.
    """
    references = checkpointed(language_references(docs).drop("n_words"))
    return rows.withColumn("lang", F.coalesce("lang", F.lit(""))).join(bounded_broadcast(references, BROADCAST_LANGUAGES), "lang", "left")


def measured(docs: DataFrame) -> DataFrame:
    """Each document (whole in `row`) with its counts, distances and verdict.

    Null text counts as empty.  Empty and very short texts fail; a language too small for a
    reference has null distances, which reject nothing.
    """
    rows = carried(docs, "doc_id", "lang", "text").withColumn("text", text_or_empty())
    text, tokens = F.col("text"), F.col("words")
    counted = rows.withColumn("words", words(text)).select(
        "row",
        "doc_id",
        "lang",
        F.size(tokens).cast("long").alias("n_words"),
        word_chars(tokens).alias("word_chars"),
        removed_chars(text, SYMBOLS).alias("n_symbols"),
        repeated_lines(text).alias("n_dup_lines"),
        let(tokens, repeated_words).alias("n_repeat_words"),
        class_counts(text, word_chars(tokens)).alias("classes"),
        short_words(tokens).alias("short"),
    )
    n_chars = F.aggregate("classes", F.lit(0).cast("long"), lambda a, b: a + b)
    common = F.array(*[F.size("short") - F.size(F.array_remove("short", F.col("common_words")[i])) for i in range(COMMON_WORDS)])
    found = let(common, lambda c: F.concat(c, F.array(F.col("n_words").cast("int") - F.aggregate(c, F.lit(0), lambda a, b: a + b))))
    distances = with_reference(counted, docs).select(
        *[c for c in counted.columns if c not in ("classes", "short", "lang")],
        F.when(F.col("class_shares").isNotNull() & (n_chars >= MIN_CLASS_CHARS), js_distance(shares(F.col("classes")), F.col("class_shares"))).alias("class_distance"),
        F.when(F.col("word_shares").isNotNull() & (F.col("n_words") >= MIN_COMPARED_WORDS), js_distance(shares(found), F.col("word_shares"))).alias("word_distance"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    near = lambda distance, most: F.coalesce(F.col(distance) <= most, F.lit(True))
    return distances.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & near("class_distance", MAX_CLASS_DISTANCE) & near("word_distance", MAX_WORD_DISTANCE)
    )


def quality_report(docs: DataFrame) -> DataFrame:
    """One row per document: counts, whether a repetition or length rule failed, distances and the verdict."""
    return measured(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "class_distance", "word_distance"
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass every rule, with their columns unchanged."""
    return measured(docs).filter("kept").select("row.*")
