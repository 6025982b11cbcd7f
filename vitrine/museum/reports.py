"""Profiles and audits of the snapshot, the JSON-source Bronze tables and run metadata."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, functions as F

from vitrine.functions.text import decimal_number
from vitrine.functions import reads_true
from vitrine.functions.payload import is_missing, json_field
from vitrine.museum.enrichment import department_priority
from vitrine.operators.dedup import dedup_by_key
from vitrine.operators.profile import percent
from vitrine.operators.rank import global_rank, top_k

_V = "__payload"


def _pd() -> F.Column:
    return reads_true("is_public_domain")


# ---- the CSV snapshot ---------------------------------------------------------------

def snapshot_totals(snapshot: DataFrame) -> DataFrame:
    """All objects, public-domain objects and highlights."""
    return snapshot.agg(F.count(F.lit(1)).alias("total_objects"), F.count_if(_pd()).alias("public_domain"),
                        F.count_if(reads_true("is_highlight")).alias("highlights"))


def department_profile(snapshot: DataFrame) -> DataFrame:
    """Objects, public-domain objects and highlights per department as stored."""
    return snapshot.groupBy("department").agg(
        F.count(F.lit(1)).alias("objects"), F.count_if(_pd()).alias("public_domain"),
        F.count_if(reads_true("is_highlight")).alias("highlights"))


def top_classifications(snapshot: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` classifications with the most public-domain objects."""
    counts = snapshot.filter(_pd()).groupBy("classification").agg(F.count(F.lit(1)).alias("objects"))
    ranked = top_k(counts, [F.col("objects").desc(), F.col("classification").asc_nulls_last()], n)
    return ranked.select("rank", "classification", "objects")


def culture_period_profile(snapshot: DataFrame, min_rows: int = 200, n: int = 50) -> DataFrame:
    """(culture, period) groups of at least ``min_rows`` objects, the ``n`` with the
    most public-domain objects."""
    groups = (snapshot.groupBy("culture", "period")
              .agg(F.count(F.lit(1)).alias("objects"), F.count_if(_pd()).alias("public_domain"))
              .filter(F.col("objects") >= min_rows))
    ranked = top_k(groups, [F.col("public_domain").desc(), F.col("objects").desc(),
                            F.col("culture").asc_nulls_first(), F.col("period").asc_nulls_first()], n)
    return ranked.select("rank", "culture", "period", "objects", "public_domain")


def century_histogram(snapshot: DataFrame) -> DataFrame:
    """Objects and public-domain objects per century of the begin year; years that
    are not numbers are dropped. -50 falls in -100."""
    year = decimal_number("object_begin_date").cast("double")
    return (snapshot.filter(year.isNotNull())
            .groupBy((F.floor(year / 100) * 100).cast("bigint").alias("century_start"))
            .agg(F.count(F.lit(1)).alias("objects"), F.count_if(_pd()).alias("public_domain")))


def candidate_slices(snapshot: DataFrame) -> DataFrame:
    """Departments holding public-domain works, by enrichment priority, then count."""
    per_dept = (snapshot.groupBy("department").agg(F.count_if(_pd()).alias("public_domain_objects"))
                .filter(F.col("public_domain_objects") > 0)
                .withColumn("department_priority", department_priority("department")))
    ranked = global_rank(per_dept, [F.col("department_priority").asc(), F.col("public_domain_objects").desc(),
                                    F.col("department").asc_nulls_last()], "rank")
    return ranked.select(F.col("rank").cast("int"), "department", "public_domain_objects", "department_priority")


# ---- JSON-source Bronze audits -----------------------------------------------------------

def _live(artworks_raw: DataFrame) -> DataFrame:
    return artworks_raw.filter(F.col("_is_deleted") == F.lit(False)).withColumn(
        _V, F.try_parse_json(F.col("raw_payload")))


def bronze_row_counts(artworks_raw: DataFrame, agents_raw: DataFrame) -> DataFrame:
    """Total, deleted, active rows and last load of the two Bronze tables."""
    art = artworks_raw.agg(
        F.lit("aic_artworks").alias("table_name"), F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("_is_deleted") == F.lit(True)).alias("deleted_rows"),
        F.count_if(F.col("_is_deleted") == F.lit(False)).alias("active_rows"),
        F.max("_extracted_at").alias("last_load"))
    agents = agents_raw.agg(
        F.lit("aic_agents").alias("table_name"), F.count(F.lit(1)).alias("total_rows"),
        F.lit(None).cast("bigint").alias("deleted_rows"), F.count(F.lit(1)).alias("active_rows"),
        F.max("_extracted_at").alias("last_load"))
    return art.unionByName(agents)


def image_coverage(artworks_raw: DataFrame) -> DataFrame:
    """Share of live artworks with an image id, overall and among public domain."""
    live = _live(artworks_raw)
    has_image = ~is_missing(_V, "image_id", blank_counts=True)
    public = F.coalesce(json_field(_V, "is_public_domain", "boolean"), F.lit(False))
    return live.agg(F.count(F.lit(1)).alias("total_artworks"), F.count_if(has_image).alias("has_image_id"),
                    F.count_if(public).alias("public_domain"),
                    F.count_if(public & has_image).alias("public_with_image")).select(
        "total_artworks", "has_image_id", percent(F.col("has_image_id"), F.col("total_artworks"), 1).alias("image_pct"),
        "public_domain", "public_with_image",
        percent(F.col("public_with_image"), F.col("public_domain"), 1).alias("public_image_pct"))


def alt_image_histogram(artworks_raw: DataFrame) -> DataFrame:
    """Live artworks by number of alternate images: 0_none, 1-3, 4-10, 11+.
    A missing or null list has no size and lands in 11+, as the audit counts it."""
    size = F.array_size(json_field(_V, "alt_image_ids", "array<string>"))
    bucket = (F.when(size == 0, "0_none").when(size.between(1, 3), "1-3")
              .when(size.between(4, 10), "4-10").otherwise("11+"))
    return _live(artworks_raw).groupBy(bucket.alias("alt_image_bucket")).agg(F.count(F.lit(1)).alias("artworks"))


def batch_provenance(raw: DataFrame, n: int = 5) -> DataFrame:
    """Rows and time span per load batch, the ``n`` batches that ended last."""
    batches = raw.groupBy("_batch_id", "_source_system").agg(
        F.count(F.lit(1)).alias("row_count"), F.min("_extracted_at").alias("batch_start"),
        F.max("_extracted_at").alias("batch_end"))
    ranked = top_k(batches, [F.col("batch_end").desc(), F.col("_batch_id").asc()], n)
    return ranked.select("rank", "_batch_id", "_source_system", "row_count", "batch_start", "batch_end")


# Fields audited for missing values: (table, field, counts '' as missing).
NULL_RATE_FIELDS = {
    "aic_artworks": [("title", True), ("artist_id", False), ("date_display", True), ("is_public_domain", False)],
    "aic_agents": [("title", True), ("sort_title", True), ("birth_date", False), ("death_date", False),
                   ("description", True)],
}


def null_rates(artworks_raw: DataFrame, agents_raw: DataFrame,
               fields: Mapping[str, list] = NULL_RATE_FIELDS, missing_only: bool = False) -> DataFrame:
    """Percent of rows whose field is absent or JSON null (or '' for text fields,
    unless ``missing_only``), for live artworks and artist agents."""
    inputs = {
        "aic_artworks": _live(artworks_raw),
        "aic_agents": agents_raw.withColumn(_V, F.try_parse_json("raw_payload")).filter(
            json_field(_V, "is_artist", "boolean") == F.lit(True)),
    }
    out = None
    for table, spec in fields.items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for i, (field, text) in enumerate(spec):
            aggs.append(F.count_if(is_missing(_V, field, blank_counts=text and not missing_only)).alias(f"__m{i}"))
        wide = inputs[table].agg(*aggs)
        stack = ", ".join(f"'{field}', `__m{i}`" for i, (field, _) in enumerate(spec))
        part = wide.selectExpr(f"stack({len(spec)}, {stack}) as (field, missing)", "__rows as rows").select(
            F.lit(table).alias("table_name"), "field", F.col("rows").cast("bigint"),
            F.col("missing").cast("bigint"), percent(F.col("missing"), F.col("rows"), 2).alias("null_pct"))
        out = part if out is None else out.unionByName(part)
    return out


def _agents(agents_raw: DataFrame) -> DataFrame:
    return agents_raw.withColumn(_V, F.try_parse_json("raw_payload"))


def _real_ulan() -> F.Column:
    return F.coalesce(json_field(_V, "ulan_id", "double") > 0, F.lit(False))


def agent_overview(agents_raw: DataFrame) -> DataFrame:
    """Artists, non-artists and coverage of positive ULAN ids among all agents."""
    artist = json_field(_V, "is_artist", "boolean")
    return _agents(agents_raw).agg(
        F.count(F.lit(1)).alias("total_agents"), F.count_if(artist == F.lit(True)).alias("artists"),
        F.count_if(artist == F.lit(False)).alias("non_artists"), F.count_if(_real_ulan()).alias("has_real_ulan"),
    ).withColumn("ulan_pct", percent(F.col("has_real_ulan"), F.col("total_agents"), 2))


def sort_title_formats(agents_raw: DataFrame) -> DataFrame:
    """Artist sort titles with and without a comma, and the comma share."""
    artists = _agents(agents_raw).filter(json_field(_V, "is_artist", "boolean") == F.lit(True))
    title = json_field(_V, "sort_title")
    return artists.agg(F.count_if(title.contains(",")).alias("has_comma"),
                       F.count_if(title.isNotNull() & ~title.contains(",")).alias("no_comma"),
                       F.count(F.lit(1)).alias("__rows")).select(
        "has_comma", "no_comma", percent(F.col("has_comma"), F.col("__rows"), 1).alias("comma_pct"))


def agents_without_comma(agents_raw: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` artists with the smallest id whose sort title lacks a comma."""
    title = json_field(_V, "sort_title")
    rows = _agents(agents_raw).filter((json_field(_V, "is_artist", "boolean") == F.lit(True))
                                      & title.isNotNull() & ~title.contains(",")).select(
        F.col("agent_id"), title.alias("sort_title"), json_field(_V, "title").alias("display_title"),
        json_field(_V, "birth_date", "bigint").alias("birth_year"),
        json_field(_V, "death_date", "bigint").alias("death_year"))
    return rows.orderBy("agent_id").limit(n)


def agents_with_ulan(agents_raw: DataFrame) -> DataFrame:
    """Every agent with a ULAN id above 0, with name and life years."""
    return _agents(agents_raw).filter(_real_ulan()).select(
        "agent_id", json_field(_V, "title").alias("agent_name"),
        json_field(_V, "ulan_id", "bigint").alias("ulan_id"),
        json_field(_V, "birth_date", "bigint").alias("birth_year"),
        json_field(_V, "death_date", "bigint").alias("death_year"))


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One labeled row count per table."""
    out = None
    for name, df in tables.items():
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def status_breakdown(control: DataFrame) -> DataFrame:
    """Control rows per enrichment status."""
    return control.groupBy("enrichment_status").agg(F.count(F.lit(1)).alias("rows"))


def department_progress(control: DataFrame, snapshot: DataFrame, worklist_rows: DataFrame) -> DataFrame:
    """Per department with tracked objects: worklist rows remaining and done rows."""
    joined = control.join(snapshot.select("object_id", "department"), on="object_id", how="inner")
    done = joined.groupBy("department").agg(F.count_if(F.col("enrichment_status") == "done").alias("done"))
    remaining = worklist_rows.groupBy("department").agg(F.count(F.lit(1)).alias("remaining"))
    return (done.join(remaining, done["department"].eqNullSafe(remaining["department"]), "left")
            .select(done["department"], F.coalesce(remaining["remaining"], F.lit(0)).alias("remaining"), "done"))


# ---- run metadata ------------------------------------------------------------------------

def recent_runs(log: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recently started runs, all log columns."""
    ranked = top_k(log, [F.col("started_at").desc(), F.col("log_id").desc()], n)
    return ranked.select("rank", *log.columns)


def latest_checkpoint_rows(run_steps: DataFrame) -> DataFrame:
    """Per run, its most recently updated step row."""
    return dedup_by_key(run_steps, ["run_id"], [
        F.col("updated_at").desc_nulls_last(), F.col("created_at").desc_nulls_last(),
        F.col("step").desc_nulls_last(), F.col("session_id").desc_nulls_last()])


def latest_checkpoints(run_steps: DataFrame) -> DataFrame:
    """Most recently updated step of each run with its writer session."""
    return latest_checkpoint_rows(run_steps).select(
        "run_id", F.col("step").alias("latest_step"), "status", "note",
        F.col("session_id").alias("last_writer_session"), "query_tag", "updated_at")


def run_resume_points(run_steps: DataFrame) -> DataFrame:
    """Runs whose latest step is not done: the step to restart from and its checkpoint."""
    return latest_checkpoint_rows(run_steps).filter(~F.coalesce(F.col("status") == "done", F.lit(False))).select(
        "run_id", F.col("step").alias("resume_step"), "status", "checkpoint", "session_id", "updated_at")


def latest_run_trail(run_steps: DataFrame) -> DataFrame:
    """Every row of the most recently touched run (checkpoint text left out)."""
    latest = run_steps.orderBy(F.col("updated_at").desc_nulls_last(), F.col("run_id").desc()).limit(1).select("run_id")
    return run_steps.join(F.broadcast(latest), on="run_id", how="left_semi").select(
        "run_id", "step", "status", "note", "session_id", "query_tag", "created_at", "updated_at")


def multi_writer_steps(run_steps: DataFrame) -> DataFrame:
    """(run, step) groups written by more than one session, with the sorted sessions."""
    return (run_steps.groupBy("run_id", "step").agg(
        F.count_distinct("session_id").alias("distinct_writer_sessions"),
        F.sort_array(F.collect_set("session_id")).alias("sessions"))
        .filter(F.col("distinct_writer_sessions") > 1))


def concurrent_sessions(history: DataFrame, now: datetime, lookback: timedelta = timedelta(days=30),
                        tag: str = "collection_load") -> DataFrame:
    """Users with several sessions tagged ``tag`` (any case) within the lookback,
    with each session's latest statement time, aligned with the sorted ids.

    The first aggregate reduces rows to one per (user, session), so the per-user
    list holds sessions, not statements.
    """
    start = F.lit(now - lookback).cast("timestamp_ntz")
    end = F.lit(now).cast("timestamp_ntz")
    tagged = history.filter((F.col("start_time") >= start) & (F.col("start_time") <= end)
                            & F.lower(F.col("query_tag")).contains(tag.lower()))
    sessions = tagged.groupBy("user_name", "session_id").agg(F.max("start_time").alias("last_time"))
    return (sessions.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("session_count"),
        F.sort_array(F.collect_list(F.struct("session_id", "last_time"))).alias("__s"))
        .filter(F.col("session_count") > 1)
        .select("user_name", "session_count", F.col("__s.session_id").alias("session_ids"),
                F.col("__s.last_time").alias("last_query_times")))


def record_run(log: DataFrame, now: datetime, close_batch: str | None = None, close_status: str = "success",
               records: int | None = None, error: str | None = None,
               open_batch: str | None = None, open_source: str | None = None, error_cap: int = 1000) -> DataFrame:
    """Next extraction log: optionally close the running rows of ``close_batch`` as
    success or failed (error capped, null on success) and optionally open a running
    row for ``open_batch`` with the next log id. Non-running rows never change."""
    out = log
    if close_batch is not None:
        if close_status not in ("success", "failed"):
            raise ValueError("a run closes as success or failed")
        hit = (F.col("batch_id") == close_batch) & (F.col("status") == "running")
        message = None if close_status == "success" or error is None else error[:error_cap]
        out = out.withColumns({
            "status": F.when(hit, F.lit(close_status)).otherwise(F.col("status")),
            "records_loaded": F.when(hit, F.lit(records).cast("bigint")).otherwise(F.col("records_loaded")),
            "completed_at": F.when(hit, F.lit(now).cast("timestamp_ntz")).otherwise(F.col("completed_at")),
            "error_message": F.when(hit, F.lit(message).cast("string")).otherwise(F.col("error_message")),
        })
    if open_batch is not None:
        new = log.agg((F.coalesce(F.max("log_id"), F.lit(0)) + 1).alias("log_id")).select(
            "log_id", F.lit(open_source).cast("string").alias("source_system"),
            F.lit(open_batch).alias("batch_id"), F.lit(None).cast("bigint").alias("records_loaded"),
            F.lit(now).cast("timestamp_ntz").alias("started_at"),
            F.lit(None).cast("timestamp_ntz").alias("completed_at"), F.lit("running").alias("status"),
            F.lit(None).cast("string").alias("error_message"))
        out = out.unionByName(new)
    return out.select(*log.columns)



# Reference SQL (DuckDB dialect) over the raw tables registered as views under their
# names; each states what the report of the same name returns.

STATUS_BREAKDOWN_SQL = """
SELECT enrichment_status, COUNT(*)::BIGINT AS rows FROM met_control GROUP BY enrichment_status
"""

BRONZE_ROW_COUNTS_SQL = """
SELECT 'aic_artworks' AS table_name, COUNT(*)::BIGINT AS total_rows,
       COUNT(*) FILTER (WHERE _is_deleted)::BIGINT AS deleted_rows,
       COUNT(*) FILTER (WHERE NOT _is_deleted)::BIGINT AS active_rows, MAX(_extracted_at) AS last_load
FROM aic_artworks_raw
UNION ALL
SELECT 'aic_agents', COUNT(*)::BIGINT, NULL::BIGINT, COUNT(*)::BIGINT, MAX(_extracted_at) FROM aic_agents_raw
"""

AGENT_OVERVIEW_SQL = """
WITH a AS (SELECT TRY_CAST(json_extract(raw_payload, '$.is_artist') AS BOOLEAN) AS is_artist,
                  TRY_CAST(json_extract(raw_payload, '$.ulan_id') AS DOUBLE) AS ulan FROM aic_agents_raw)
SELECT COUNT(*)::BIGINT AS total_agents, COUNT(*) FILTER (WHERE is_artist)::BIGINT AS artists,
       COUNT(*) FILTER (WHERE NOT is_artist)::BIGINT AS non_artists,
       COUNT(*) FILTER (WHERE ulan > 0)::BIGINT AS has_real_ulan,
       ROUND((COUNT(*) FILTER (WHERE ulan > 0))::DECIMAL(18, 6) * 100 / NULLIF(COUNT(*), 0), 2)::DOUBLE AS ulan_pct
FROM a
"""

SORT_TITLE_FORMATS_SQL = """
WITH a AS (SELECT json_extract_string(raw_payload, '$.sort_title') AS t FROM aic_agents_raw
           WHERE TRY_CAST(json_extract(raw_payload, '$.is_artist') AS BOOLEAN))
SELECT COUNT(*) FILTER (WHERE contains(t, ','))::BIGINT AS has_comma,
       COUNT(*) FILTER (WHERE t IS NOT NULL AND NOT contains(t, ','))::BIGINT AS no_comma,
       ROUND((COUNT(*) FILTER (WHERE contains(t, ',')))::DECIMAL(18, 6) * 100 / NULLIF(COUNT(*), 0), 1)::DOUBLE
         AS comma_pct
FROM a
"""

AGENTS_WITH_ULAN_SQL = """
SELECT agent_id, json_extract_string(raw_payload, '$.title') AS agent_name,
       TRY_CAST(json_extract(raw_payload, '$.ulan_id') AS BIGINT) AS ulan_id,
       TRY_CAST(json_extract(raw_payload, '$.birth_date') AS BIGINT) AS birth_year,
       TRY_CAST(json_extract(raw_payload, '$.death_date') AS BIGINT) AS death_year
FROM aic_agents_raw WHERE TRY_CAST(json_extract(raw_payload, '$.ulan_id') AS DOUBLE) > 0
"""

BATCH_PROVENANCE_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY batch_end DESC, _batch_id) AS INT) AS rank, *
FROM (SELECT _batch_id, _source_system, COUNT(*)::BIGINT AS row_count, MIN(_extracted_at) AS batch_start,
             MAX(_extracted_at) AS batch_end FROM aic_artworks_raw GROUP BY 1, 2)
QUALIFY rank <= 5
"""

ALT_IMAGE_HISTOGRAM_SQL = """
WITH live AS (SELECT CASE WHEN json_type(raw_payload, '$.alt_image_ids') = 'ARRAY'
                          THEN json_array_length(raw_payload, '$.alt_image_ids') END AS n
              FROM aic_artworks_raw WHERE _is_deleted = false)
SELECT CASE WHEN n = 0 THEN '0_none' WHEN n BETWEEN 1 AND 3 THEN '1-3' WHEN n BETWEEN 4 AND 10 THEN '4-10'
            ELSE '11+' END AS alt_image_bucket, COUNT(*)::BIGINT AS artworks
FROM live GROUP BY 1
"""

RECENT_RUNS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY started_at DESC, log_id DESC) AS INT) AS rank, *
FROM load_log QUALIFY rank <= 10
"""

LATEST_CHECKPOINTS_SQL = """
SELECT run_id, step AS latest_step, status, note, session_id AS last_writer_session, query_tag, updated_at
FROM run_steps
QUALIFY ROW_NUMBER() OVER (PARTITION BY run_id ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST,
                           step DESC NULLS LAST, session_id DESC NULLS LAST) = 1
"""

MULTI_WRITER_STEPS_SQL = """
SELECT run_id, step, COUNT(DISTINCT session_id)::BIGINT AS distinct_writer_sessions,
       list_sort(list_filter(array_agg(DISTINCT session_id), lambda x: x IS NOT NULL)) AS sessions
FROM run_steps GROUP BY run_id, step HAVING COUNT(DISTINCT session_id) > 1
"""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*)::BIGINT AS row_count FROM {t}" for t in (
        "met_csv_rows", "met_control", "met_fetch_attempts", "met_objects_raw", "aic_artworks_raw", "aic_agents_raw",
        "aic_artwork_docs", "aic_agent_docs", "load_log", "run_steps", "query_history"))
