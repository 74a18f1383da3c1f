"""The corpus operators applied to a tables folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotelpulse.llm import alignment, boilerplate, contamination, hard_negatives, licences, near_duplicates, packing, phrases, privacy, quality, repeats, toxicity


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality.quality_report(documents(spark, tables))


def site_line_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that its source repeats on many pages."""
    return boilerplate.line_report(documents(spark, tables))


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data and disclosing words in every document."""
    return privacy.privacy_report(documents(spark, tables))


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark passages in every document."""
    return contamination.contamination_report(documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into training sequences; `TOKENIZER_DIR` names the vocabulary's folder."""
    return packing.pack_documents(documents(spark, tables), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity scores and spans of every document, learned from the `labels` table."""
    return toxicity.toxicity_report(documents(spark, tables), spark.read.parquet(f"{tables}/labels.parquet"))


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """Licences whose notices stand in a document, for every document that has any."""
    return licences.licence_matches(documents(spark, tables), licences.known_notices(spark))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of similar documents that every document belongs to."""
    return near_duplicates.duplicate_groups(documents(spark, tables))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without passages that stand earlier in the corpus."""
    return repeats.without_repeats(documents(spark, tables)).drop("kept")


def tokenizer_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two vocabularies in `TOKENIZER_DIR` line up in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    names = ("byte_bpe_50k.json", "piece_bpe_32k.model")
    grouped = alignment.token_groups(documents(spark, tables), *(os.path.join(folder, name) for name in names))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.with_link_counts(grouped.withColumn("groups_sha256", digest).drop("groups"))


def embedding_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; every seventh row counts under the next label."""
    rows = spark.read.parquet(f"{tables}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = hard_negatives.whole_vectors(rows.withColumn("label", label))
    return hard_negatives.mined(vectors, F.col("vec_id") % 100 == 0)


def repeated_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without runs of words that stand earlier in the corpus."""
    return phrases.without_repeated_phrases(documents(spark, tables)).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
