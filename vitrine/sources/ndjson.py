"""Gzip NDJSON export and import."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from vitrine.functions.payload import JSON_EXACT


def ndjson_lines(df: DataFrame, json_cols: Sequence[str] = ()) -> Column:
    """Each row as one JSON object with its nulls; ``json_cols`` hold JSON text and are nested as values."""
    cols = [F.try_parse_json(F.col(c)).alias(c) if c in json_cols else F.col(c) for c in df.columns]
    return F.to_json(F.struct(*cols), JSON_EXACT)


def write_ndjson(df: DataFrame, path: str, rows_per_file: int = 5000, json_cols: Sequence[str] = ()) -> DataFrame:
    """Writes one JSON object per row to gzip text files of at most ``rows_per_file``
    lines in a new folder ``path``; null fields are written as JSON null and
    ``json_cols`` (JSON text) are nested as JSON values. Returns one row per file
    with its line count, read back from what was written."""
    lines = df.select(ndjson_lines(df, json_cols).alias("value"))
    (lines.write.mode("errorifexists").option("compression", "gzip")
     .option("maxRecordsPerFile", rows_per_file).text(path))
    return ndjson_file_counts(df.sparkSession, path)


def ndjson_file_counts(spark: SparkSession, path: str) -> DataFrame:
    """Lines per file of an NDJSON folder."""
    return (spark.read.text(path).groupBy(F.col("_metadata.file_name").alias("file_name"))
            .agg(F.count(F.lit(1)).alias("line_count")))


def read_ndjson(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """NDJSON files read with an explicit schema; a malformed line fails the load."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def read_deliveries(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """NDJSON files in folders ``delivery=<name>`` below ``path``, with ``delivery`` and, for a line that is no
    JSON object of ``schema``, its text in ``broken``. Nested values come as JSON text where the schema has a string."""
    return spark.read.schema(f"{schema}, broken string, delivery string").option("columnNameOfCorruptRecord", "broken").options(
        **JSON_EXACT).json(path)
