"""Members of compressed tar archives, read without unpacking to disk."""

from __future__ import annotations

import io
import tarfile
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

_MEMBER_SCHEMA = "archive string, member_path string, body binary"


def _members(prefixes: Sequence[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, content in zip(batch["path"], batch["content"]):
                rows = []
                with tarfile.open(fileobj=io.BytesIO(content), mode="r:*") as tar:
                    for info in tar:
                        if not info.isfile() or not any(info.name.startswith(p) for p in prefixes):
                            continue
                        rows.append((archive, info.name, tar.extractfile(info).read()))
                        if len(rows) >= 1000:
                            yield pd.DataFrame(rows, columns=["archive", "member_path", "body"])
                            rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=["archive", "member_path", "body"])
    return run


def read_archive_members(spark: SparkSession, path: str, prefixes: Sequence[str],
                         partitions: int | None = None) -> DataFrame:
    """One row per archive member under one of ``prefixes``: archive, member path,
    entity (the last folder of the matched prefix) and body as UTF-8 text.

    Each archive is read by one task (a compressed stream cannot be split); the
    members are then spread over ``partitions`` for the work that follows.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    members = files.mapInPandas(_members(list(prefixes)), _MEMBER_SCHEMA)
    entity = F.coalesce(*[F.when(F.col("member_path").startswith(p), F.lit(p.rstrip("/").rsplit("/", 1)[-1]))
                          for p in prefixes])
    out = members.select("archive", "member_path", entity.alias("entity"),
                         F.decode(F.col("body"), "UTF-8").alias("body"))
    return out.repartition(partitions) if partitions else out
