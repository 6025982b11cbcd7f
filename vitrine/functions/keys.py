"""Surrogate keys: MD5 hex of values joined by '-', nulls replaced by a sentinel."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Text that stands for a null part of a key, so null and '' hash apart.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: Column | str, null_text: str = SURROGATE_NULL) -> Column:
    """Lower-case hex MD5 of the parts as text, joined by '-'."""
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"),
                        F.lit(null_text)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))
