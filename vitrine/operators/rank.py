"""Numbering rows 1..n under a global order without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from vitrine.session import materialize


def global_rank(df: DataFrame, order_by: Sequence[Column], name: str = "rank") -> DataFrame:
    """Adds ``name`` = 1-based position of each row under ``order_by`` (give a total
    order).

    The frame is range-partitioned by the order and written once with each row's
    position in its partition. Sampling the range bounds again could deal the rows
    out differently, so counting and numbering both read the written rows. A
    per-partition offset (one row per partition, so its size is bounded by the
    partition count) is broadcast back. No task ever holds more than one partition,
    unlike ``row_number()`` over an unpartitioned window.
    """
    part, pos = "__rank_part", "__rank_pos"
    # monotonically_increasing_id() counts from 0 in the low 33 bits of each partition
    ordered = materialize(df.orderBy(*order_by).withColumns({
        part: F.spark_partition_id(),
        pos: F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) + 1}), "ranked")
    sizes = ordered.groupBy(part).agg(F.max(pos).alias("__n"))
    offsets = sizes.select(part, (F.sum("__n").over(Window.orderBy(part)) - F.col("__n")).alias("__offset"))
    return (ordered.join(F.broadcast(offsets), on=part, how="inner")
            .withColumn(name, (F.col("__offset") + F.col(pos)).cast("bigint"))
            .drop(part, pos, "__offset"))


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order_by`` numbered 1..k. Planned as a bounded
    top-k per task then a merge of at most ``k`` rows per task."""
    head = df.orderBy(*order_by).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order_by)).cast("int"))
