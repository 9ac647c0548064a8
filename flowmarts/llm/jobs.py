"""Jobs over a folder of corpus tables. Each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmarts.llm import (
    classifier,
    decontamination,
    fill_middle,
    mixing,
    pages,
    personal_data,
    quality_rules,
    repeated_lines,
    secrets,
    simhash,
    tokens,
)
from flowmarts.llm.common import read_table


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.documents_with_components(read_table(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the combined quality rules for every document."""
    return quality_rules.document_verdicts(read_table(spark, tables_dir, "documents"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token shards of all documents in training order; returns their table of contents."""
    return tokens.training_files(read_table(spark, tables_dir, "documents"))


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data.document_personal_data(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return pages.extracted_pages(read_table(spark, tables_dir, "pages"))


def secrets_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials found in every document."""
    return secrets.document_secrets(read_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learned quality score of every document."""
    return classifier.document_scores(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items contained in documents."""
    return decontamination.leaked_items(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from every document when sources are mixed to their target weights."""
    return mixing.document_shares(read_table(spark, tables_dir, "documents"))


def middle_filling_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is rearranged for learning to fill in its middle, with digests of the
    result and of the text restored from it."""
    docs = read_table(spark, tables_dir, "documents")
    made = docs.select("doc_id", fill_middle.fill_in_middle(F.col("text"), F.col("doc_id")).alias("made")).select("doc_id", "made.*")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(fill_middle.original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts of every document, and the digest of its text without lines that many share."""
    return repeated_lines.line_report(read_table(spark, tables_dir, "documents"))
