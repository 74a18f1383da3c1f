"""Line deduplication by site-relative frequency.

Menus, footers and notices stand on a large part of a site's pages.  Per site, the pages
that contain a line are divided by the site's pages; lines above a ratio are dropped from
every page of that site.  The same line stays where it is rare.  Copies of a page count as one
page, since a text that is stored often is no boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotelpulse.llm.columns import carried, let, text_or_empty
from hotelpulse.llm.tables import checkpointed
from hotelpulse.sources.dimensions import bounded_broadcast

#: A line on more than this part of a site's pages is boilerplate.
MAX_RATIO = 0.1
#: Lines on fewer pages are kept, so that small sites do not lose their text.
MIN_PAGES = 5
#: Sites whose boilerplate is sent to every executor; more sites are joined by shuffling.
BROADCAST_SITES = 20_000
#: Texts with copies whose numbers are sent to every executor; beyond that, pages are shuffled to them.
BROADCAST_COPIES = 1_000_000


def line_keys(lines: Column) -> Column:
    """A hash per line without outer blanks; null for blank lines."""
    return F.transform(lines, lambda line: let(F.trim(line), lambda x: F.when(x != "", F.xxhash64(x))))


def boilerplate(docs: DataFrame, site: str, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """One row per site: the hashes of its boilerplate lines.

    A site has at most (mean lines per page / `max_ratio`) such lines, however many pages it has.
    The null key counts the pages themselves; counting is done per task before the shuffle.  Each of n copies
    has a share of 1/n in all counts.
    """
    keys = F.array_append(F.array_compact(F.array_distinct(line_keys(F.split("text", "\n")))), F.lit(None).cast("long"))
    pages = docs.select(F.col(site).alias("site"), text_or_empty().alias("text")).filter(F.col("site").isNotNull()).withColumn("text_key", F.xxhash64("text"))
    copies = checkpointed(pages.groupBy("site", "text_key").agg(F.count("*").alias("n_copies")).filter("n_copies > 1"))
    shared = pages.join(bounded_broadcast(copies, BROADCAST_COPIES), ["site", "text_key"], "left")
    lines = shared.select("site", (1 / F.coalesce("n_copies", F.lit(1))).alias("share"), F.explode(keys).alias("line"))
    counted = lines.groupBy("site", "line").agg(F.round(F.sum("share")).alias("n"))
    totals = counted.filter(F.col("line").isNull()).select("site", F.col("n").alias("n_pages"))
    frequent = counted.filter(F.col("line").isNotNull() & (F.col("n") >= min_pages)).join(totals, "site")
    return frequent.filter(F.col("n") > max_ratio * F.col("n_pages")).groupBy("site").agg(F.collect_list("line").alias("boilerplate"))


def with_clean_text(docs: DataFrame, site: str) -> DataFrame:
    """Each page (whole in `row`) with its line counts and its text without boilerplate lines."""
    found = checkpointed(boilerplate(docs, site))
    pages = carried(docs, "doc_id", "text").withColumn("site", F.col(f"row.`{site}`"))
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line: ~F.coalesce(F.array_contains("boilerplate", F.xxhash64(F.trim(line))), F.lit(False)))
    joined = pages.join(bounded_broadcast(found, BROADCAST_SITES), "site", "left")
    counted = joined.withColumn("kept", F.when(F.col("boilerplate").isNull(), lines).otherwise(kept))
    n_lines = F.coalesce(F.size(lines), F.lit(0))
    return counted.select(
        "row",
        "doc_id",
        n_lines.cast("long").alias("n_lines"),
        (n_lines - F.coalesce(F.size("kept"), F.lit(0))).cast("long").alias("n_dropped"),
        F.array_join("kept", "\n").alias("clean"),
    )


def line_report(docs: DataFrame, site: str = "source") -> DataFrame:
    """One row per page: lines, dropped lines and the remaining text.

    Null text stays null and has no lines.  Pages without a site are left as they are.
    """
    return with_clean_text(docs, site).select("doc_id", "n_lines", "n_dropped", F.col("clean").alias("text"))


def drop_boilerplate(docs: DataFrame, site: str = "source") -> DataFrame:
    """`docs` with boilerplate lines removed from `text`; `n_chars` follows the new text."""
    new = {"text": F.col("clean"), "n_chars": F.char_length("clean").cast("long")}
    columns = [new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns]
    return with_clean_text(docs, site).select(*columns)
