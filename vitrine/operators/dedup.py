"""Keeping one row per key under a total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def dedup_by_key(df: DataFrame, keys: Sequence[str | Column], order_by: Sequence[Column]) -> DataFrame:
    """The first row of each key group under ``order_by``.

    Planned as a partial top-1 before the shuffle and a final top-1 after it, so a
    hot key is reduced inside every map task before any row crosses the network.
    Give ``order_by`` a total order when the winner must be reproducible.
    """
    rank = "__dedup_rank"
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank, F.row_number().over(window)).filter(F.col(rank) == 1).drop(rank)
