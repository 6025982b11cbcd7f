"""Report jobs: snapshot profiles, Bronze audits, progress and run metadata."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from vitrine.museum import enrichment as en
from vitrine.museum import reports as rp
from vitrine.museum.refreshes import late_refreshes, refresh_times
from vitrine.museum.snapshot import SNAPSHOT_COLUMNS
from vitrine.museum.throttling import throttle_report
from vitrine.operators.profile import column_profile
from vitrine.plans.params import AS_OF
from vitrine.plans.snapshot import current_snapshot
from vitrine.sources.tables import read_table

RAW_TABLES = ["met_csv_rows", "met_control", "met_fetch_attempts", "met_objects_raw", "aic_artworks_raw",
              "aic_agents_raw", "aic_artwork_docs", "aic_agent_docs", "load_log", "run_steps", "query_history"]


def snapshot_totals(spark: SparkSession, base: str) -> DataFrame:
    """All, public-domain and highlighted objects of the snapshot."""
    return rp.snapshot_totals(current_snapshot(spark, base))


def department_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per department: objects, public-domain objects and highlights."""
    return rp.department_profile(current_snapshot(spark, base))


def top_classifications(spark: SparkSession, base: str, n: int = 50) -> DataFrame:
    """Classifications with the most public-domain objects."""
    return rp.top_classifications(current_snapshot(spark, base), n)


def culture_period_profile(spark: SparkSession, base: str, min_rows: int = 200, n: int = 50) -> DataFrame:
    """Large culture and period groups with the most public-domain objects."""
    return rp.culture_period_profile(current_snapshot(spark, base), min_rows, n)


def century_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Objects per century of their begin year."""
    return rp.century_histogram(current_snapshot(spark, base))


def candidate_slices(spark: SparkSession, base: str) -> DataFrame:
    """Departments with public-domain works ranked for enrichment."""
    return rp.candidate_slices(current_snapshot(spark, base))


def column_profile_approx(spark: SparkSession, base: str) -> DataFrame:
    """Exact null counts and approximate distinct counts of every snapshot column."""
    snapshot = current_snapshot(spark, base)
    return column_profile(snapshot, SNAPSHOT_COLUMNS[:-3])


def control_status_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Control rows per enrichment status."""
    return rp.status_breakdown(read_table(spark, base, "met_control"))


def department_progress(spark: SparkSession, base: str) -> DataFrame:
    """Per department: worklist rows remaining and done control rows."""
    control = read_table(spark, base, "met_control")
    snapshot = current_snapshot(spark, base)
    return rp.department_progress(control, snapshot, en.worklist_rows(control, snapshot))


def aic_bronze_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Total, deleted, active rows and last load of the JSON-source Bronze tables."""
    return rp.bronze_row_counts(read_table(spark, base, "aic_artworks_raw"), read_table(spark, base, "aic_agents_raw"))


def aic_image_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Share of live artworks with an image, overall and among public domain."""
    return rp.image_coverage(read_table(spark, base, "aic_artworks_raw"))


def aic_alt_image_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Live artworks bucketed by number of alternate images."""
    return rp.alt_image_histogram(read_table(spark, base, "aic_artworks_raw"))


def batch_provenance(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """Rows and time span of the newest artwork Bronze batches."""
    return rp.batch_provenance(read_table(spark, base, "aic_artworks_raw"), n)


def aic_null_rates(spark: SparkSession, base: str) -> DataFrame:
    """Percent missing or blank of key artwork and artist fields."""
    return rp.null_rates(read_table(spark, base, "aic_artworks_raw"), read_table(spark, base, "aic_agents_raw"))


def agent_overview(spark: SparkSession, base: str) -> DataFrame:
    """Artists, non-artists and ULAN coverage of the agents."""
    return rp.agent_overview(read_table(spark, base, "aic_agents_raw"))


def sort_title_formats(spark: SparkSession, base: str) -> DataFrame:
    """Share of artist sort titles written with a comma."""
    return rp.sort_title_formats(read_table(spark, base, "aic_agents_raw"))


def agents_without_comma(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Sample of artists whose sort title lacks a comma."""
    return rp.agents_without_comma(read_table(spark, base, "aic_agents_raw"), n)


def agents_with_ulan(spark: SparkSession, base: str) -> DataFrame:
    """Agents with a valid positive ULAN id."""
    return rp.agents_with_ulan(read_table(spark, base, "aic_agents_raw"))


def table_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """One labeled row count per raw table."""
    return rp.table_row_counts({name: read_table(spark, base, name) for name in RAW_TABLES})


def recent_runs(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The most recently started extraction runs."""
    return rp.recent_runs(read_table(spark, base, "load_log"), n)


def latest_checkpoints(spark: SparkSession, base: str) -> DataFrame:
    """Most recently updated step of each run."""
    return rp.latest_checkpoints(read_table(spark, base, "run_steps"))


def latest_run_trail(spark: SparkSession, base: str) -> DataFrame:
    """All checkpoint rows of the most recently touched run."""
    return rp.latest_run_trail(read_table(spark, base, "run_steps"))


def multi_writer_steps(spark: SparkSession, base: str) -> DataFrame:
    """Run steps written by more than one session."""
    return rp.multi_writer_steps(read_table(spark, base, "run_steps"))


def run_resume_points(spark: SparkSession, base: str) -> DataFrame:
    """Unfinished runs with the step to restart from."""
    return rp.run_resume_points(read_table(spark, base, "run_steps"))


def concurrent_sessions(spark: SparkSession, base: str, now: datetime = AS_OF,
                        lookback: timedelta = timedelta(days=30), tag: str = "collection_load") -> DataFrame:
    """Users with several tagged sessions within the lookback window."""
    return rp.concurrent_sessions(read_table(spark, base, "query_history"), now, lookback, tag)


def load_log_record_run(spark: SparkSession, base: str, now: datetime = AS_OF,
                        open_batch: str = "met-new-0001", open_source: str = "met_museum") -> DataFrame:
    """Next extraction log: the oldest running entry closed as failed (records 0,
    error capped at 1,000 characters) and a running entry opened for a new batch."""
    log = read_table(spark, base, "load_log")
    oldest = log.filter("status = 'running'").orderBy("log_id").limit(1).select("batch_id").scalar()
    closed = rp.record_run(log, now, close_batch=oldest, close_status="failed", records=0, error="x" * 1500)
    return rp.record_run(closed, now, open_batch=open_batch, open_source=open_source)


def enrichment_throttle_report(spark: SparkSession, base: str) -> DataFrame:
    """Per enrichment batch: throttled answers, the pauses they demanded, and requests sent too early."""
    return throttle_report(read_table(spark, base, "met_request_log"))


def refresh_sla_breaches(spark: SparkSession, base: str, now: datetime = datetime(2026, 7, 1)) -> DataFrame:
    """Every period in which a source or Gold went without a refresh for longer than its limit."""
    return late_refreshes(refresh_times(read_table(spark, base, "load_log"), read_table(spark, base, "run_steps")), now)
