"""Periods in which a source or the Gold layer was not refreshed in time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window, functions as F

from vitrine.museum.throttling import epoch_micros

#: Hours that may pass between two refreshes.
SOURCE_LIMIT, GOLD_LIMIT = 192, 30


def refresh_times(load_log: DataFrame, run_steps: DataFrame) -> DataFrame:
    """``(target, refreshed_at, limit_hours)`` of every successful load and Gold build."""
    loads = load_log.filter("status = 'success'").select(
        F.col("source_system").alias("target"), F.col("completed_at").alias("refreshed_at"), F.lit(SOURCE_LIMIT).alias("limit_hours"))
    builds = run_steps.filter("step = 'dbt_build' and status = 'done'").select(
        F.lit("gold").alias("target"), F.col("updated_at").alias("refreshed_at"), F.lit(GOLD_LIMIT).alias("limit_hours"))
    return loads.unionByName(builds).filter("refreshed_at is not null").distinct()


def late_refreshes(refreshes: DataFrame, now: datetime) -> DataFrame:
    """Every gap between a target's refreshes that is longer than its limit; the last gap runs to ``now`` and stays open."""
    following = F.lead("refreshed_at").over(Window.partitionBy("target").orderBy("refreshed_at"))
    gaps = refreshes.withColumn("next_refresh", following)
    end = F.coalesce("next_refresh", F.lit(now).cast("timestamp_ntz"))
    hours = (epoch_micros(end) - epoch_micros(F.col("refreshed_at"))) / 3_600_000_000
    return gaps.select("target", F.col("refreshed_at").alias("last_refresh"), "next_refresh", hours.alias("gap_hours"), "limit_hours").filter(
        F.col("gap_hours") > F.col("limit_hours"))
