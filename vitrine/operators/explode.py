"""Exploding parallel delimited lists aligned by position."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def explode_aligned(df: DataFrame, anchor: str, others: Sequence[str], sep: str = "|",
                    keep: Sequence[str] = (), position_col: str = "position") -> DataFrame:
    """One row per token of ``anchor``, the other lists read at the same position.

    The delimiter is literal. Tokens are trimmed of spaces and empty tokens stay ''.
    A short or null list gives null at that position; a null anchor gives no row.
    ``position_col`` is 1-based.
    """
    pattern = re.escape(sep)
    exploded = df.select(
        *keep,
        *[F.split(F.col(c), pattern, -1).alias(f"__list_{c}") for c in others],
        F.posexplode(F.split(F.col(anchor), pattern, -1)).alias("__pos", "__token"),
    )
    return exploded.select(
        *keep,
        (F.col("__pos") + 1).cast("int").alias(position_col),
        F.trim(F.col("__token")).alias(anchor),
        *[F.trim(F.get(F.col(f"__list_{c}"), F.col("__pos"))).alias(c) for c in others],
    )
