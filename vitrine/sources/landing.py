"""Landing-area checks: a verdict for each expected source file."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from vitrine.llm.storage import read_stream

# First bytes of a Git-LFS pointer file that stands in for the real content.
LFS_POINTER_PREFIX = "version https://git-lfs.github.com/spec/"


def file_heads(spark: SparkSession, path: str, prefix_bytes: int) -> DataFrame:
    """``(path, file_name, size_bytes, head)`` of each file under ``path``; ``head`` is its first bytes
    as text. No more than these are read, so files may be of any size."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads = []
            for file in batch.column("path").to_pylist():
                with read_stream(quote(file, safe="/:@")) as data:
                    heads.append(data.read(prefix_bytes).decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(heads, pa.string())], [*batch.schema.names, "head"])

    files = spark.read.format("binaryFile").load(path).select(
        "path", F.col("_metadata.file_name").alias("file_name"), F.col("length").alias("size_bytes"))
    return files.mapInArrow(read, "path string, file_name string, size_bytes long, head string")


def validate_source_files(spark: SparkSession, folder: str, expected: Sequence[str], min_bytes: int = 50 << 20,
                          header_token: str = "Object ID", prefix_bytes: int = 4096) -> DataFrame:
    """Verdict per expected file name, first match wins: 'missing', 'lfs_pointer',
    'too_small' (under ``min_bytes``), 'no_id_header' (``header_token`` not in the
    first line), else 'ok'; with the size found."""
    files = file_heads(spark, folder, prefix_bytes).select("file_name", "size_bytes", F.col("head").alias("__head"))
    wanted = spark.createDataFrame([(n,) for n in expected], "file_name string")
    j = wanted.join(files, on="file_name", how="left")
    first_line = F.split(F.col("__head"), "\r?\n", 2)[0]
    verdict = (F.when(F.col("size_bytes").isNull(), "missing")
               .when(F.col("__head").startswith(LFS_POINTER_PREFIX), "lfs_pointer")
               .when(F.col("size_bytes") < min_bytes, "too_small")
               .when(~first_line.contains(header_token), "no_id_header")
               .otherwise("ok"))
    return j.select("file_name", "size_bytes", verdict.alias("verdict"))
