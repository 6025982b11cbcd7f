"""Jobs over the CSV export rows: normalization, the snapshot load and its counts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from vitrine.museum import snapshot as snap
from vitrine.museum.fields import MET
from vitrine.museum.history import object_history
from vitrine.operators.merge import upsert
from vitrine.plans.params import AS_OF, CSV_LOAD_TIMES
from vitrine.session import materialize, scratch_path
from vitrine.sources.releases import Release, publish, published, read_published
from vitrine.sources.tables import read_table


def normalized_rows(spark: SparkSession, base: str) -> DataFrame:
    return snap.normalize_csv_rows(read_table(spark, base, "met_csv_rows"))


def met_csv_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Export rows trimmed, blanks as null, ids parsed; rows without an id dropped."""
    return normalized_rows(spark, base)


def met_csv_typed(spark: SparkSession, base: str) -> DataFrame:
    """Normalized export rows with lenient flags and integer years."""
    return snap.typed_csv_rows(normalized_rows(spark, base))


def current_snapshot(spark: SparkSession, base: str,
                     load_times: Sequence[datetime] = CSV_LOAD_TIMES) -> DataFrame:
    """The snapshot that loading every export file in name order leaves (one pass)."""
    rows = normalized_rows(spark, base)
    files = snap.file_order(rows)
    return snap.latest_snapshot(rows, files, snap.pad_load_times(load_times, len(files), AS_OF))


LOAD_LOG = ("log_id bigint, source_system string, batch_id string, records_loaded bigint, started_at timestamp_ntz,"
            " completed_at timestamp_ntz, status string, error_message string")


def load_snapshot_files(spark: SparkSession, rows: DataFrame, location: str, load_times: Sequence[datetime] = CSV_LOAD_TIMES,
                        files: Sequence[str] | None = None, limit: int | None = None) -> DataFrame:
    """Loads export files, in name order, into the snapshot published at ``location`` and returns it.

    ``rows`` are raw export lines. ``files`` names the deliveries expected, by default those that have
    lines; one without a single valid id is refused. Each file leaves a row in ``load_log``, which is
    published together with ``met_snapshot``: the number of its ids, or why it was refused. All files are merged
    in one pass, since a later file replaces an id whole. ``limit`` loads only so many lines of each
    file, the first ones, to try a load out.
    """
    files = sorted(files) if files else snap.file_order(rows)
    times = snap.pad_load_times(load_times, len(files), AS_OF)
    valid = snap.normalize_csv_rows(rows.filter(F.col("source_file").isin(files)))
    if limit is not None:
        first = [valid.filter(F.col("source_file") == name).orderBy("line_no").limit(limit) for name in files]
        valid = reduce(DataFrame.unionByName, first)
    ids = {r["source_file"]: r["n"] for r in valid.groupBy("source_file").agg(F.count_distinct("object_id").alias("n")).collect()}
    loaded = snap.latest_snapshot(valid, files, times)
    before = published(spark, location)
    log = read_published(spark, location, "load_log") if "load_log" in before else spark.createDataFrame([], LOAD_LOG)
    last = log.agg(F.coalesce(F.max("log_id"), F.lit(0))).first()[0]
    runs = [(last + i, MET, name, ids.get(name, 0), when, when, "success" if name in ids else "failed",
             None if name in ids else "no line with a valid object id") for i, (name, when) in enumerate(zip(files, times), 1)]
    release = Release(spark, location)
    target = read_published(spark, location, "met_snapshot") if "met_snapshot" in before else None
    written = release.write(loaded if target is None else upsert(target, loaded, "object_id"), "met_snapshot")
    release.write(log.unionByName(spark.createDataFrame(runs, LOAD_LOG)), "load_log")
    release.finish()
    return written


def met_snapshot_load(spark: SparkSession, base: str, load_times: Sequence[datetime] = CSV_LOAD_TIMES,
                      location: str | None = None, limit: int | None = None) -> DataFrame:
    """The keyed Bronze snapshot after loading every export file in name order."""
    location = location or scratch_path(spark, "met_snapshot")
    return load_snapshot_files(spark, read_table(spark, base, "met_csv_rows"), location, load_times, limit=limit)


def met_load_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per export file: staged, inserted, updated and tombstoned ids of its load."""
    return snap.load_counts(normalized_rows(spark, base))


def met_snapshot_deletions(spark: SparkSession, base: str) -> DataFrame:
    """Ids in the first export file but missing from the last one."""
    rows = normalized_rows(spark, base)
    return snap.snapshot_deletions(rows, snap.file_order(rows))


def met_snapshot_tombstones(spark: SparkSession, base: str,
                            load_times: Sequence[datetime] = CSV_LOAD_TIMES) -> DataFrame:
    """The snapshot, written with objects that left the collection marked as deleted."""
    files = snap.file_order(read_table(spark, base, "met_csv_rows"))
    times = snap.pad_load_times(load_times, len(files), AS_OF)
    return materialize(snap.tombstoned_snapshot(normalized_rows(spark, base), files, times), "met_snapshot_tombstones")


def met_object_history(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Every version of every object across the export files, published as ``met_object_history``."""
    rows = normalized_rows(spark, base)
    history = object_history(rows, snap.file_order(rows))
    return publish(history, "met_object_history", location or scratch_path(spark, "history"))
