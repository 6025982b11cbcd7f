"""Turn raw documents into a clean, mixed training corpus.

Five stages, each on everything the one before it kept: drop toxic documents, drop repeated
lines, keep one of each group of near-duplicate documents, drop documents that hold benchmark
items, and mix the sources to target weights. Every stage is written as Parquet and read back,
so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from vitrine.llm import decontamination, lines, mixing, simhash, toxicity
from vitrine.session import materialize
from vitrine.sources.tables import read_table

#: Documents at least this likely to be toxic go.
MAX_TOXICITY = 0.4


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents that the classifier, fitted on the labelled ones, does not reject."""
    model = toxicity.fit(docs, read_table(spark, base, "labels"))
    return docs.filter(toxicity.toxicity_score(model, F.col("text")) < MAX_TOXICITY)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents without repeated lines; those of which nothing is left go."""
    found = lines.drop_repeated_lines(docs)
    left = found.filter((F.col("removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    return decontamination.drop_leaks(docs, read_table(spark, base, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The mixed corpus in shards, as blocks of text."""
    return mixing.mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base), name)
    return docs
