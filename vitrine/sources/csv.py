"""The wide CSV export: reading every cell as text, and checking its header."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from vitrine.museum.fields import CSV_HEADER_MAP, CSV_ID_HEADER
from vitrine.sources.landing import file_heads

# Options that keep every cell exactly as written: quoted multi-line cells, doubled
# quotes, leading and trailing spaces; an empty cell reads as null.
CSV_TEXT_OPTIONS = {
    "header": "true", "multiLine": "true", "quote": '"', "escape": '"', "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "FAILFAST",
    "enforceSchema": "false", "maxCharsPerColumn": "-1", "encoding": "UTF-8",
}


def read_wide_csv(spark: SparkSession, path: str, header_map: Sequence[tuple[str, str]] = CSV_HEADER_MAP,
                  id_header: str = CSV_ID_HEADER, repartition: int | None = None) -> DataFrame:
    """One row per data line of the CSV files under ``path``: ``source_file`` (its
    file name), ``object_id`` and each mapped column, all as text.

    A multi-line CSV file cannot be split, so each file is read by one task;
    ``repartition`` spreads the rows before further work.
    """
    schema = ", ".join(f"`{h}` string" for h in [id_header, *[h for h, _ in header_map]])
    df = spark.read.options(**CSV_TEXT_OPTIONS).schema(schema).csv(path)
    out = df.select(F.col("_metadata.file_name").alias("source_file"), F.col(f"`{id_header}`").alias("object_id"),
                    *[F.col(f"`{h}`").alias(name) for h, name in header_map])
    return out.repartition(repartition) if repartition else out


def header_lines(spark: SparkSession, path: str, prefix_bytes: int = 65536) -> DataFrame:
    """The first line of each file under ``path`` (read from its first bytes)."""
    head = F.split(F.col("head"), "\r?\n", 2)
    return file_heads(spark, path, prefix_bytes).select(F.col("path").alias("file"), F.regexp_replace(head[0], "^﻿", "").alias("header"))


def header_drift(headers: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Per file, header columns that differ from ``expected``: 'renamed' (another name
    at the position of an expected name that is absent), 'added' (a name not
    expected) or 'missing' (an expected name that is absent). Quotes around a
    name are removed before comparing."""
    split = F.split(F.col("header"), ",", -1)
    found = headers.select("file", F.posexplode(split).alias("pos", "raw")).select(
        "file", "pos", F.regexp_replace(F.trim(F.col("raw")), '^"|"$', "").alias("name"))
    wanted = headers.select("file", F.posexplode(F.array(*[F.lit(n) for n in expected])).alias("pos", "expected"))
    present = found.select("file", F.col("name").alias("expected")).distinct()
    missing = wanted.join(present, on=["file", "expected"], how="left_anti")
    known = wanted.select("file", F.col("expected").alias("name")).distinct()
    added = found.join(known, on=["file", "name"], how="left_anti")
    renamed = added.join(missing, on=["file", "pos"], how="inner").select(
        "file", "pos", "name", "expected", F.lit("renamed").alias("change"))
    only_added = added.join(renamed.select("file", "pos"), on=["file", "pos"], how="left_anti").select(
        "file", "pos", "name", F.lit(None).cast("string").alias("expected"), F.lit("added").alias("change"))
    only_missing = missing.join(renamed.select("file", "pos"), on=["file", "pos"], how="left_anti").select(
        "file", "pos", F.lit(None).cast("string").alias("name"), "expected", F.lit("missing").alias("change"))
    return renamed.unionByName(only_added).unionByName(only_missing)
