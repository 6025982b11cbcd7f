"""The CSV snapshot: normalizing export rows, loading files into the keyed Bronze
snapshot, and the per-file change counts of those loads.

Rows arrive as one text row per physical CSV data line with its ``source_file`` and
``line_no``. Files apply in name order; within a file the last duplicate of an id
wins; a later file replaces an id's row whole and never deletes ids.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, functions as F

from vitrine.functions import blank_to_null, lenient_flag, parse_truncated_int
from vitrine.museum.fields import CSV_FIELDS, MET
from vitrine.operators.dedup import dedup_by_key
from vitrine.operators.merge import merge_snapshot

SNAPSHOT_COLUMNS = ["object_id", *CSV_FIELDS, "_extracted_at", "_source_system", "_batch_id"]


def normalize_csv_rows(rows: DataFrame, fields: Sequence[str] = CSV_FIELDS) -> DataFrame:
    """Trimmed cells (Unicode white space), blank as null, and the id read as a finite
    decimal truncated toward zero; rows without a usable id are dropped. No dedup."""
    return rows.select(
        "source_file", "line_no",
        parse_truncated_int("object_id").alias("object_id"),
        *[blank_to_null(c).alias(c) for c in fields],
    ).filter(F.col("object_id").isNotNull())


def typed_csv_rows(normalized: DataFrame) -> DataFrame:
    """Lenient types: never-null flags ('1', 'true', 'yes') and truncated integer years."""
    return normalized.withColumns({
        "is_highlight": lenient_flag("is_highlight"),
        "is_public_domain": lenient_flag("is_public_domain"),
        "object_begin_date": parse_truncated_int("object_begin_date"),
        "object_end_date": parse_truncated_int("object_end_date"),
    })


def file_order(rows: DataFrame) -> list[str]:
    """The snapshot files in name order (a short list: one entry per export file)."""
    return sorted(r[0] for r in rows.select("source_file").distinct().collect())


def load_time_of(files: Sequence[str], load_times: Sequence[datetime]) -> Column:
    """Column giving each row's load time from its file's position in name order; null for other files."""
    known = [F.when(F.col("source_file") == name, F.lit(when).cast("timestamp_ntz")) for name, when in zip(files, load_times)]
    return F.coalesce(*known, F.lit(None).cast("timestamp_ntz"))


def pad_load_times(load_times: Sequence[datetime], n: int, now: datetime) -> list[datetime]:
    """A load time for each of ``n`` files; those without a given one are loaded ``now``."""
    return [*load_times, *[now] * (n - len(load_times))][:n]


def last_per_id(normalized: DataFrame) -> DataFrame:
    """Within each file, the row with the greatest line number per id."""
    return dedup_by_key(normalized, ["source_file", "object_id"], [F.col("line_no").desc()])


def latest_snapshot(normalized: DataFrame, files: Sequence[str], load_times: Sequence[datetime]) -> DataFrame:
    """The snapshot that loading every file in name order leaves, in one pass.

    Because each load replaces an id's row whole and never deletes, the result is,
    per id, the row of the latest file holding it (greatest line in that file),
    stamped with that file's batch id and load time. One top-1 per key replaces
    one merge per file.
    """
    latest = dedup_by_key(normalized, ["object_id"], [F.col("source_file").desc(), F.col("line_no").desc()])
    return latest.select(
        "object_id", *CSV_FIELDS,
        load_time_of(files, load_times).alias("_extracted_at"),
        F.lit(MET).alias("_source_system"),
        F.col("source_file").alias("_batch_id"))


def tombstoned_snapshot(normalized: DataFrame, files: Sequence[str], load_times: Sequence[datetime]) -> DataFrame:
    """The latest snapshot with the ids that the last file lacks marked as deleted.

    An id is deleted when the first file after the last one that holds it is loaded.
    Files without a valid row are ignored, so an empty delivery deletes nothing.
    """
    held = file_order(normalized)
    times = dict(zip(files, load_times))
    snapshot = latest_snapshot(normalized, files, load_times).withColumn("source_file", F.col("_batch_id"))
    deleted_at = load_time_of(held[:-1], [times[name] for name in held[1:]])
    return snapshot.withColumn("_deleted_at", deleted_at).select(
        *SNAPSHOT_COLUMNS, F.col("_deleted_at").isNotNull().alias("_is_deleted"), "_deleted_at",
        F.when(F.col("_deleted_at").isNotNull(), "snapshot_anti_join").alias("_deletion_reason"))


def empty_snapshot(spark) -> DataFrame:
    schema = ", ".join(["object_id bigint", *[f"{c} string" for c in CSV_FIELDS],
                        "_extracted_at timestamp_ntz", "_source_system string", "_batch_id string"])
    return spark.createDataFrame([], schema)


def merge_file(target: DataFrame, file_rows: DataFrame, batch_id: str, now: datetime) -> DataFrame:
    """Upserts one file's normalized rows (last duplicate wins) into the snapshot."""
    staged = dedup_by_key(file_rows, ["object_id"], [F.col("line_no").desc()])
    return merge_snapshot(target, staged, "object_id", CSV_FIELDS, batch_id, now, MET)


def load_counts(normalized: DataFrame) -> DataFrame:
    """Per file: staged ids, ids new to the snapshot, ids already present, and
    tombstoned ids (always 0: this source never deletes).

    An id is inserted by the first file (in name order) that holds it and updated by
    every later one, so the counts come from one grouped pass instead of replaying
    the loads.
    """
    pairs = normalized.select("source_file", "object_id").distinct()
    first = pairs.groupBy("object_id").agg(F.min("source_file").alias("__first_file"))
    marked = pairs.join(first, on="object_id", how="inner")
    inserted = F.col("source_file") == F.col("__first_file")
    return marked.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.count_if(inserted).alias("inserted_rows"),
        F.count_if(~inserted).alias("updated_rows"),
        F.lit(0).cast("bigint").alias("tombstoned_rows"))


def snapshot_deletions(normalized: DataFrame, files: Sequence[str]) -> DataFrame:
    """Ids present in the first file and absent from the last, with the last file
    holding each id and its title there (greatest line)."""
    first_file, last_file = files[0], files[-1]
    return (normalized.groupBy("object_id").agg(
        F.max_by(F.struct("source_file", "title"), F.struct("source_file", "line_no")).alias("__last"),
        F.count_if(F.col("source_file") == first_file).alias("__in_first"),
        F.count_if(F.col("source_file") == last_file).alias("__in_last"))
        .filter((F.col("__in_first") > 0) & (F.col("__in_last") == 0))
        .select("object_id", F.col("__last.source_file").alias("last_seen_file"),
                F.col("__last.title").alias("title")))
