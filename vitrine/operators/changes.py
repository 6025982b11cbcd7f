"""What changed between two states of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def table_changes(before: DataFrame, after: DataFrame, key: str, ignore: Sequence[str] = ()) -> DataFrame:
    """One row per key that was added, removed or changed: ``change``, ``changed_columns`` and the row's
    columns, from ``after`` or, for removed keys, from ``before``.

    Both tables hold a key once and have the same columns; two nulls are equal. One join, by key.
    """
    compared = sorted(c for c in before.columns if c != key and c not in ignore)
    row = F.struct(*before.columns)
    both = before.select(key, row.alias("old")).join(after.select(key, row.alias("new")), key, "full")
    differs = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in compared]
    none = F.array().cast("array<string>")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return (both.withColumn("change", change)
            .withColumn("changed_columns", F.when(F.col("change") == "changed", F.array_compact(F.array(*differs))).otherwise(none))
            .filter((F.col("change") != "changed") | (F.size("changed_columns") > 0))
            .select("change", "changed_columns", F.coalesce("new", "old").alias("row")).select("change", "changed_columns", "row.*"))
