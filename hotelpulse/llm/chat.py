"""Chat formatting by prefix-target expansion.

Every assistant turn becomes one training example: all turns before it are its context and
only the reply is trainable.  `full_examples` writes every example with its whole context.
`prefix_examples` is the compact form for storage: a row holds only the part of the context
that the rows before it lack.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, ROLE_END, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    """Text in which no control string of the common chat templates is left: a backslash follows every `<` and `[`."""
    return F.replace(F.replace(text, F.lit("<"), F.lit("<\\")), F.lit("["), F.lit("[\\"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\"), F.lit("<")), F.lit("[\\"), F.lit("["))


def prefix_examples(conversations: DataFrame) -> DataFrame:
    """One row per assistant turn, in order, and one for turns after the last reply (its `reply` is null).

    Turns are ordered by `turn`, then role and text; nulls come first.  Null roles and texts count as
    empty.  Only `reply` is trainable.
    """
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    is_reply = F.col("role") == "assistant"
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    numbered = turns.withColumn("example", F.coalesce(F.sum(is_reply.cast("long")).over(before), F.lit(0)))
    opening = F.concat(F.lit(START), escaped(F.col("role")), F.lit(ROLE_END))
    part = F.struct(
        is_reply.alias("is_reply"),
        "turn",
        "role",
        "text",
        F.when(is_reply, opening).otherwise(F.concat(opening, escaped(F.col("text")), F.lit(END))).alias("context"),
        F.when(is_reply, escaped(F.col("text"))).alias("reply"),
    )
    parts = numbered.groupBy("conv_id", "example").agg(F.sort_array(F.collect_list(part)).alias("parts"))
    return parts.select(
        "conv_id", "example", F.array_join("parts.context", "").alias("context"), F.element_at("parts", -1)["reply"].alias("reply")
    )


def full_examples(examples: DataFrame) -> DataFrame:
    """Examples with their whole context written out: `conv_id`, `example`, `context`, `reply`.

    The text of a long conversation is repeated in each of its examples.  Turns after the last reply follow in a row
    of their own, whose `reply` is null.
    """
    before = Window.partitionBy("conv_id").orderBy("example").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.array_join(F.collect_list(F.concat("context", F.coalesce("reply", F.lit("")), F.lit(END))).over(before), "")
    return examples.withColumn("context", F.concat(earlier, "context"))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What `full_examples` say, read back from their text: one row per conversation.

    Turns are read from the last example, which holds all of them, and trained text from the replies.
    `formatted_chars` counts the text of all examples.
    """
    stored = F.concat("context", F.coalesce(F.concat("reply", F.lit(END)), F.lit("")))
    replies = F.sort_array(F.collect_list(F.struct("example", "reply")))["reply"]
    whole = examples.withColumn("text", stored).groupBy("conv_id").agg(
        F.max_by("text", "example").alias("text"), replies.alias("replies"), F.sum(F.char_length("text")).alias("formatted_chars")
    )
    turns = F.filter(F.split("text", r"<\|im_end\|>"), lambda x: x != "")
    parts = F.transform(turns, lambda t: F.split(F.substr(t, F.lit(len(START) + 1)), r"<\|im_sep\|>", 2))
    read = F.transform(parts, lambda p: F.concat(unescaped(p[0]), F.lit("\n"), unescaped(p[1]), F.lit("\n")))
    trained = F.array_join(F.transform("replies", lambda r: unescaped(F.coalesce(r, F.lit("")))), "")
    return whole.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(read, "").cast("binary"), 256).alias("turns_sha256"),
        F.char_length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained.cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
