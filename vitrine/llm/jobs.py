"""Runnable corpus jobs ``job(spark, base_dir) -> DataFrame``, one per query, reading
``<base_dir>/<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from vitrine.llm import alignment, decontamination, language_model, licenses, lines, minhash, mixing, packing, rendering, simhash, toxicity, warc
from vitrine.session import materialize
from vitrine.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the group of near copies it belongs to."""
    groups = simhash.near_duplicate_groups(read_table(spark, base, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """What a corpus mixed to source weights takes of every document, in words."""
    sizes = materialize(mixing.document_sizes(read_table(spark, base, "documents")), "mix_sizes")
    targets = mixing.source_targets(sizes)
    taken = mixing.draw_blocks(sizes, targets).groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return mixing.with_targets(sizes, targets).join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source")


def license_scan(spark: SparkSession, base: str) -> DataFrame:
    """The license that every document is, and the licenses that its lines state."""
    return licenses.scan_licenses(read_table(spark, base, "documents"), licenses.known_licenses(spark))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The visible text of every page."""
    return rendering.render_pages(read_table(spark, base, "pages"))


def edited_documents(spark: SparkSession, base: str) -> DataFrame:
    """How far each document's fingerprint moves when half of its text is replaced."""
    return minhash.edited_fingerprints(read_table(spark, base, "documents"))


def web_archive(spark: SparkSession, base: str) -> DataFrame:
    """What the archives hold of every page after writing them and reading them back."""
    captures = warc.assemble_captures(warc.read_records(warc.write_archives(read_table(spark, base, "pages"))))
    page_id = F.regexp_extract(F.col("metadata")[0]["fields"], r"page-id: (-?\d+)", 1).cast("long")
    rows = materialize(captures.select(
        "record_id", page_id.alias("page_id"), "response.payload_bytes", "response.payload_digest", "response.record_type",
        F.col("response.refers_to").alias("holder")), "captures")
    holders = rows.select(F.col("record_id").alias("holder"), F.col("page_id").alias("refers_to"))
    return rows.join(holders, "holder", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def toxic_documents(spark: SparkSession, base: str, threshold: float = 0.3) -> DataFrame:
    """Every document's toxicity score, learned from three quarters of the labels."""
    docs = read_table(spark, base, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.fit(docs, read_table(spark, base, "labels").filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every document's probability under a language model of four fifths of the documents."""
    docs = read_table(spark, base, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    model = language_model.train(docs.filter(~held_out))
    return language_model.score_documents(model, docs).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """The benchmark items that each document holds."""
    return decontamination.find_leaks(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the lines that an earlier place in the corpus holds already."""
    return lines.drop_repeated_lines(read_table(spark, base, "documents")).select("doc_id", "removed_lines", "text")


def aligned_tokens(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level vocabulary and of a sentence-piece model answer to each other in every
    document; ``tokenizers`` is their folder, by default that of ``TOKENIZER_DIR``."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return alignment.align_tokenizers(read_table(spark, base, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                                      os.path.join(folder, "piece_bpe_32k.model"))


def packed_sequences(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Where every document's tokens stand in training sequences of 2048 tokens."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return packing.pack_documents(read_table(spark, base, "documents"), os.path.join(folder, "word_bpe_49k.json"))
