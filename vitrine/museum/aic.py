"""Loads of the JSON source's dump into artwork and agent Bronze."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, functions as F

from vitrine.museum.fields import AIC
from vitrine.operators.dedup import dedup_by_key
from vitrine.operators.merge import merge_snapshot, soft_delete_absent, stamp_revived
from vitrine.sources.json_docs import parse_json_documents


def staged_documents(docs: DataFrame, key: str, limit: int | None = None) -> DataFrame:
    """Valid documents of a dump, one per id (the greatest member path wins)."""
    parsed = parse_json_documents(docs, limit=limit)
    one = dedup_by_key(parsed, ["id"], [F.col("member_path").desc()])
    return one.select(F.col("id").alias(key), F.col("doc").alias("raw_payload"))


def _is_empty(df: DataFrame) -> bool:
    return df.limit(1).count() == 0


def load_artworks(bronze: DataFrame, staged: DataFrame, batch_id: str, now: datetime,
                  tombstone: bool = True) -> DataFrame:
    """Upserts staged artworks (reviving tombstoned ids) and, when ``tombstone``, marks
    every other live row deleted with reason 'snapshot_anti_join'. An empty dump
    returns Bronze unchanged. Rows absent from the dump come from one anti join, so
    their tombstones need no second join."""
    if _is_empty(staged):
        return bronze
    kept = bronze.join(staged.select("artwork_id"), on="artwork_id", how="left_anti")
    if tombstone:
        kept = soft_delete_absent(kept, F.lit(False), now)
    stamped = stamp_revived(staged, "artwork_id", ["raw_payload"], batch_id, now, AIC)
    return kept.unionByName(stamped.select(*bronze.columns))


def load_agents(bronze: DataFrame, staged: DataFrame, batch_id: str, now: datetime) -> DataFrame:
    """Upserts staged agents by id; agents are never deleted."""
    if _is_empty(staged):
        return bronze
    return merge_snapshot(bronze, staged, "agent_id", ["raw_payload"], batch_id, now, AIC)


def load_counts(bronze: DataFrame, staged: DataFrame, key: str, tombstone: bool) -> DataFrame:
    """Staged, inserted, updated, revived and tombstoned counts of one load, from one
    full join of the staged keys with Bronze and one aggregate. Revivals and
    tombstones need a ``_is_deleted`` column; without it they are 0. An empty dump
    tombstones nothing."""
    has_flag = "_is_deleted" in bronze.columns
    before = bronze.select(
        key, F.lit(True).alias("__present"),
        (F.coalesce(F.col("_is_deleted"), F.lit(False)) if has_flag else F.lit(False)).alias("__was_deleted"),
        ((F.col("_is_deleted") == F.lit(False)) if has_flag else F.lit(False)).alias("__live"))
    now_staged = staged.select(key).distinct().withColumn("__staged", F.lit(True))
    j = now_staged.join(before, on=key, how="full")
    st = F.coalesce(F.col("__staged"), F.lit(False))
    pr = F.coalesce(F.col("__present"), F.lit(False))
    out = j.agg(F.count_if(st).alias("staged_rows"), F.count_if(st & ~pr).alias("inserted_rows"),
                F.count_if(st & pr).alias("updated_rows"),
                F.count_if(st & pr & F.col("__was_deleted")).alias("revived_rows"),
                F.count_if(~st & F.coalesce(F.col("__live"), F.lit(False))).alias("__absent_live"))
    tomb = F.when(F.lit(tombstone) & (F.col("staged_rows") > 0), F.col("__absent_live")).otherwise(F.lit(0))
    return out.select("staged_rows", "inserted_rows", "updated_rows", "revived_rows",
                      tomb.cast("bigint").alias("tombstoned_rows"))
