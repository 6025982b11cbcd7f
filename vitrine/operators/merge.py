"""Keyed merges on immutable tables: upserts, revivals, tombstones, watermarks.

Parquet tables cannot be updated in place, so each merge returns the next table
as a plan: staged rows replace or extend the target through an anti join on the
key, which shuffles both sides once on the key and never broadcasts either.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def upsert(target: DataFrame, staged: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Every staged row replaces all target rows with its key; other target rows stay.

    ``staged`` must hold one row per key and the target's columns.
    """
    keys = _keys(key)
    kept = target.join(staged.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(staged.select(*target.columns))


def merge_snapshot(target: DataFrame, staged: DataFrame, key: str, payload_cols: Sequence[str],
                   batch_id: str, now: datetime, source: str,
                   extracted_col: str = "_extracted_at", batch_col: str = "_batch_id",
                   source_col: str = "_source_system") -> DataFrame:
    """Upsert of a deduplicated staging table: a match always takes the new payload,
    load time and batch, changed or not; keys absent from ``staged`` stay as they were."""
    stamped = staged.select(
        key, *payload_cols,
        F.lit(now).cast("timestamp_ntz").alias(extracted_col),
        F.lit(source).alias(source_col),
        F.lit(batch_id).alias(batch_col),
    )
    return upsert(target, stamped.select(*target.columns), key)


def stamp_revived(staged: DataFrame, key: str, payload_cols: Sequence[str], batch_id: str, now: datetime,
                  source: str) -> DataFrame:
    """Staged rows with load time, batch and source, and a cleared tombstone."""
    return staged.select(
        key, *payload_cols,
        F.lit(now).cast("timestamp_ntz").alias("_extracted_at"),
        F.lit(source).alias("_source_system"),
        F.lit(batch_id).alias("_batch_id"),
        F.lit(False).alias("_is_deleted"),
        F.lit(None).cast("timestamp_ntz").alias("_deleted_at"),
        F.lit(None).cast("string").alias("_deletion_reason"),
    )


def merge_with_revival(target: DataFrame, staged: DataFrame, key: str, payload_cols: Sequence[str],
                       batch_id: str, now: datetime, source: str) -> DataFrame:
    """``merge_snapshot`` for tombstoned tables: a returning key is revived."""
    stamped = stamp_revived(staged, key, payload_cols, batch_id, now, source)
    return upsert(target, stamped.select(*target.columns), key)


def soft_delete_absent(target: DataFrame, live_in_load: Column, now: datetime,
                       reason: str = "snapshot_anti_join") -> DataFrame:
    """Tombstones live rows for which ``live_in_load`` is false.

    Rows already tombstoned, or whose flag is null, keep their values, so an older
    tombstone keeps its time. No join is needed: the flag comes from the merge.
    """
    hit = (F.col("_is_deleted") == F.lit(False)) & ~F.coalesce(live_in_load, F.lit(False))
    return target.withColumns({
        "_is_deleted": F.when(hit, F.lit(True)).otherwise(F.col("_is_deleted")),
        "_deleted_at": F.when(hit, F.lit(now).cast("timestamp_ntz")).otherwise(F.col("_deleted_at")),
        "_deletion_reason": F.when(hit, F.lit(reason)).otherwise(F.col("_deletion_reason")),
    })


def merge_counts(target: DataFrame, staged_keys: DataFrame, key: str,
                 deleted_col: str | None = None) -> DataFrame:
    """Staged, inserted and updated key counts of a load, and revived keys when the
    target has a tombstone column. One aggregate over a left join of distinct keys."""
    before_cols = [F.col(key), F.lit(True).alias("__present")]
    if deleted_col:
        before_cols.append(F.coalesce(F.col(deleted_col), F.lit(False)).alias("__was_deleted"))
    before = target.select(*before_cols).dropDuplicates([key])
    joined = staged_keys.select(key).distinct().join(before, on=key, how="left")
    present = F.coalesce(F.col("__present"), F.lit(False))
    aggs = [
        F.count(F.lit(1)).alias("staged_rows"),
        F.count_if(~present).alias("inserted_rows"),
        F.count_if(present).alias("updated_rows"),
    ]
    if deleted_col:
        aggs.append(F.count_if(present & F.col("__was_deleted")).alias("revived_rows"))
    else:
        aggs.append(F.lit(0).cast("bigint").alias("revived_rows"))
    return joined.agg(*aggs)


def incremental_merge(target: DataFrame, source: DataFrame, key: str, watermark_col: str,
                      floor: datetime = datetime(1900, 1, 1)) -> DataFrame:
    """Upserts source rows strictly newer than the target's high-water mark.

    The mark is a scalar subquery over the target (``floor`` when it is empty), so
    it never leaves the plan. Rows at or before the mark are skipped; target rows
    are never deleted. A source whose schema differs from the target's fails.
    """
    _require_same_schema(target.schema, source.schema)
    mark = target.agg(F.coalesce(F.max(watermark_col), F.lit(floor).cast("timestamp_ntz"))).scalar()
    candidates = source.filter(F.col(watermark_col) > mark)
    return upsert(target, candidates, key)


def _require_same_schema(expected: StructType, actual: StructType) -> None:
    want = [(f.name, f.dataType.simpleString()) for f in expected.fields]
    got = [(f.name, f.dataType.simpleString()) for f in actual.fields]
    if want != got:
        raise ValueError(f"schema change: target has {want}, source has {got}")
