"""From raw documents to token files for training a language model.

``STAGES`` lists the steps. Each function takes the session, the documents that the step before
has kept, and the folder of the other tables; all but the last return documents with the same
columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowmarts.llm import decontamination, mixing, quality_rules, simhash, tokens
from flowmarts.llm.common import read_table, saved


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the combined quality rules reject."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target weights."""
    return mixing.mixed(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token shards and return their table of contents."""
    return tokens.training_files(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table. Every stage is written as Parquet below the
    shared folder, so a failure costs no more than the stage it happens in."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
