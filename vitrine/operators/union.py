"""Conforming several sources to one schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order, cast; absent columns become typed nulls."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def conform_union(frames: Mapping[str, DataFrame], schema: StructType,
                  source_col: str = "source_system") -> DataFrame:
    """Union of sources mapped to ``schema``, each tagged with its name; duplicates stay."""
    out = None
    for source, df in frames.items():
        part = conform(df.withColumn(source_col, F.lit(source)), schema)
        out = part if out is None else out.unionByName(part)
    return out
