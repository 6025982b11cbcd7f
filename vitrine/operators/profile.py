"""Generic profiling aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def column_profile(df: DataFrame, columns: Sequence[str] | None = None, rsd: float = 0.02) -> DataFrame:
    """One row per column: rows, exact null count and approximate distinct count of
    non-null values (HyperLogLog++, relative standard deviation ``rsd``).

    Rows are unpivoted to ``(column_name, value)`` inside each task and grouped by
    column, so each task keeps one small sketch per column and shuffles one row
    per column; one scan profiles every column whatever its cardinality.
    """
    columns = list(columns or df.columns)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    long = df.select(F.explode(pairs).alias("__kv")).select("__kv.column_name", "__kv.value")
    return long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("value").isNull()).alias("nulls"),
        F.approx_count_distinct("value", rsd).alias("approx_distinct"))


def percent(part, whole, digits: int) -> F.Column:
    """``part / whole * 100`` rounded half up to ``digits``; null when ``whole`` is 0."""
    return F.round(F.try_divide(part.cast("decimal(38,10)") * 100, whole.cast("decimal(38,10)")), digits).cast("double")
