"""Data-quality checks. A check yields its failing rows (or a one-row verdict);
no failing row means the check passes.

Every check is one aggregate or one anti join over the checked table, so a suite
scans each table a bounded number of times and never collects rows to the driver.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is null."""
    return df.filter(F.col(col).isNull())


def check_unique(df: DataFrame, cols: str | Sequence[str]) -> DataFrame:
    """Non-null values (or value tuples) seen more than once, with their count."""
    cols = [cols] if isinstance(cols, str) else list(cols)
    nonnull = df
    for c in cols:
        nonnull = nonnull.filter(F.col(c).isNotNull())
    return nonnull.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences")).filter("occurrences > 1")


def check_accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Rows whose non-null value lies outside ``values``; null passes."""
    return df.filter(F.col(col).isNotNull() & ~F.col(col).isin(*values))


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows with a non-null key that has no parent row."""
    parents = parent.select(F.col(field).alias("__parent_key")).filter(F.col("__parent_key").isNotNull())
    keys = child.filter(F.col(col).isNotNull())
    return keys.join(parents, keys[col] == parents["__parent_key"], "left_anti")


def check_row_count(df: DataFrame, lo: int | None, hi: int | None) -> DataFrame:
    """One row: the count, the inclusive bounds (null = unbounded) and the verdict."""
    n = F.count(F.lit(1))
    ok = F.lit(True)
    if lo is not None:
        ok = ok & (n >= lo)
    if hi is not None:
        ok = ok & (n <= hi)
    return df.agg(n.alias("row_count"), F.lit(lo).cast("bigint").alias("lo"),
                  F.lit(hi).cast("bigint").alias("hi"), ok.alias("passed"))


def check_unique_proportion(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    """One row: non-null count, distinct count, their ratio and whether it lies in
    ``[lo, hi]``; an all-null column passes."""
    non_null = F.count(F.col(col))
    distinct = F.count_distinct(F.col(col))
    ratio = F.try_divide(distinct.cast("double"), non_null.cast("double"))
    return df.agg(non_null.alias("non_null"), distinct.alias("distinct_values"), ratio.alias("proportion"),
                  (ratio.isNull() | ratio.between(lo, hi)).alias("passed"))


def check_regex(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Rows whose non-null value does not match ``pattern``."""
    return df.filter(F.col(col).isNotNull() & ~F.col(col).rlike(pattern))


def check_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Rows whose non-null value does not start with ``prefix``."""
    return df.filter(F.col(col).isNotNull() & ~F.col(col).startswith(prefix))


def check_match_rate(df: DataFrame, col: str, min_rate: float = 0.75) -> DataFrame:
    """One row: total rows, rows with non-null ``col``, their ratio and the verdict;
    an empty input passes."""
    total = F.count(F.lit(1))
    matched = F.count(F.col(col))
    rate = F.try_divide(matched.cast("double"), total.cast("double"))
    return df.agg(total.alias("total"), matched.alias("matched"), rate.alias("match_rate"),
                  ((total == 0) | (rate >= min_rate)).alias("passed"))


def check_freshness(df: DataFrame, col: str, now: datetime, warn_after_days: int, label: str) -> DataFrame:
    """One row: newest value of ``col``, its age in hours at ``now`` and whether it is
    older than the limit; an empty table is stale."""
    newest = F.max(F.col(col))
    age_hours = (F.lit(now).cast("timestamp_ntz").cast("timestamp").cast("double")
                 - newest.cast("timestamp").cast("double")) / 3600.0
    return df.agg(
        F.lit(label).alias("table_name"), newest.alias("newest"), age_hours.alias("age_hours"),
        F.lit(warn_after_days).cast("int").alias("limit_days"),
        (newest.isNull() | (age_hours > warn_after_days * 24.0)).alias("stale"))


# Comparators a metric check can use, by name.
COMPARATORS = {
    "equal to": operator.eq, "not equal to": operator.ne,
    "greater than": operator.gt, "greater than or equal to": operator.ge,
    "less than": operator.lt, "less than or equal to": operator.le,
}


def check_metric(df: DataFrame, metric: Column, comparator: str, threshold: int) -> DataFrame:
    """One row: an aggregate metric, the threshold and whether the comparison holds."""
    compare = COMPARATORS[comparator]
    m = metric.cast("bigint")
    return df.agg(m.alias("metric"), F.lit(threshold).cast("bigint").alias("threshold"),
                  compare(m, F.lit(threshold)).alias("passed"))


def contract_violations(df: DataFrame, table: str, required: Sequence[str], unique: str) -> DataFrame:
    """Violation counts of a table's required columns and unique key, in one aggregate
    plus one grouped count. One row per (table, constraint) with violations > 0."""
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
    stack = ", ".join(f"'not_null:{c}', `{c}`" for c in required)
    null_rows = nulls.selectExpr(f"stack({len(required)}, {stack}) as (constraint, violations)")
    dup = check_unique(df, unique).agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(f"unique:{unique}").alias("constraint"), "violations")
    return (null_rows.unionByName(dup)
            .select(F.lit(table).alias("table_name"), "constraint", F.col("violations").cast("bigint"))
            .filter(F.col("violations") > 0))


def schema_mismatches(df: DataFrame, schema: StructType) -> list[str]:
    """Differences between a frame's column names and types and a declared schema."""
    want = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    if want == got:
        return []
    return [f"expected {want}", f"found {got}"]


class ContractError(RuntimeError):
    """A table broke its declared contract and was not published."""


@dataclass(frozen=True)
class Check:
    """One declared check: a name, a severity ('error' or 'warn') and a function of
    the named tables that returns failing rows, or a one-row verdict with a
    ``passed`` column (such checks count one failure when they do not pass). A check of
    single rows also names its ``table`` and the condition of ``failing`` rows, so that all
    such checks of a table are counted in one pass."""

    name: str
    severity: str
    run: object
    verdict: bool = False
    table: str | None = None
    failing: Column | None = None


def count_failures(tables: dict, suite: Sequence[Check]) -> dict[str, int]:
    """Failures by check name: one aggregate per table for checks of rows, one for each other check."""
    found, together = {}, {}
    for check in suite:
        if check.failing is not None and check.table in tables:
            together.setdefault(check.table, []).append(check)
            continue
        failed = F.count_if(~F.col("passed")) if check.verdict else F.count(F.lit(1))
        found[check.name] = check.run(tables).agg(failed).first()[0]
    for name, checks in together.items():
        counts = tables[name].agg(*[F.count_if(c.failing).alias(c.name) for c in checks]).first()
        found.update(counts.asDict())
    return found


def run_checks(tables: dict, suite: Sequence[Check], failures_path: str | None = None) -> DataFrame:
    """One report row per check: check_name, severity, failures, passed, blocking.

    When ``failures_path`` is given, the failing rows of each failed check are stored under
    it as Parquet, one folder per check.
    """
    spark = next(iter(tables.values())).sparkSession
    found = count_failures(tables, suite)
    for check in suite:
        if failures_path and found[check.name]:
            check.run(tables).write.mode("overwrite").parquet(f"{failures_path.rstrip('/')}/{check.name}")
    rows = [(c.name, c.severity, found[c.name], not found[c.name], c.severity == "error" and found[c.name] > 0) for c in suite]
    return spark.createDataFrame(rows, "check_name string, severity string, failures bigint, passed boolean, blocking boolean")


def contract_checks(table: str, required: Sequence[str], unique: str) -> list[Check]:
    """The required columns and the unique key of a table as checks, named ``<table>.<constraint>``."""
    nulls = [Check(f"{table}.not_null:{c}", "error", lambda t, c=c: check_not_null(t[table], c), table=table, failing=F.col(c).isNull())
             for c in required]
    return [*nulls, Check(f"{table}.unique:{unique}", "error", lambda t: check_unique(t[table], unique))]
