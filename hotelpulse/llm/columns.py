"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space as a Java character class body: space, tab, newline, vertical tab, form feed, return.
WHITE = r"\x20\x09-\x0D"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once, also where `body` uses it inside a lambda."""
    return F.element_at(F.transform(F.array(value), lambda x: body(x)), 1)


def text_or_empty(text: str = "text") -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def words(text: Column) -> Column:
    """The maximal runs of characters that are not ASCII white space."""
    return F.array_remove(F.split(text, f"[{WHITE}]+"), "")


def carried(docs: DataFrame, *columns: str) -> DataFrame:
    """`docs` with each row whole in the column `row` beside the named columns, so that new columns cannot clash.

    A named column that `docs` lacks is null text.
    """
    named = [F.col(c) if c in docs.columns else F.lit(None).cast("string").alias(c) for c in columns]
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *named)
