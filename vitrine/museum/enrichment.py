"""Prioritized enrichment of the CSV source through the image service.

The control table holds one row per tracked object: an enrichment status
(pending, done, no_image, error), the image flag and a lease (batch and claim
time) that is independent of status. Every transition here returns the whole next
control table; ids never travel through the driver.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, functions as F

from vitrine.functions.payload import JSON_EXACT
from vitrine.functions import error_class, http_error_message, text_bool
from vitrine.museum.fields import CONTROL_COLUMNS, CSV_FIELDS, MET
from vitrine.operators.dedup import dedup_by_key
from vitrine.operators.merge import upsert
from vitrine.operators.rank import global_rank

# Message recorded when a successful response body is not valid JSON.
INVALID_JSON_MESSAGE = "JSONDecodeError: response body is not valid JSON"


def _ts(value: datetime) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def department_priority(department: Column | str) -> Column:
    """Enrichment priority of a department: the first case-insensitive substring
    match of painting 1, drawing or print 2, photograph 3, sculpture 4; else 9."""
    d = F.lower(F.col(department) if isinstance(department, str) else department)
    return (F.when(d.contains("painting"), 1)
            .when(d.contains("drawing") | d.contains("print"), 2)
            .when(d.contains("photograph"), 3)
            .when(d.contains("sculpture"), 4)
            .otherwise(9).cast("int"))


def worklist_order() -> list[Column]:
    """Public domain first, then highlights (true, false, null), priority, id."""
    return [F.col("is_public_domain").desc_nulls_last(), F.col("is_highlight").desc_nulls_last(),
            F.col("department_priority").asc(), F.col("object_id").asc()]


def worklist_rows(control: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Unleased control rows that need enrichment, joined to their snapshot row.

    A row needs work when its status is pending or error, its metadata date (as
    midnight) is later than its last enrichment, or its image flag is unknown.
    """
    snap = snapshot.select("object_id", "is_public_domain", "is_highlight", "department")
    needs = (F.col("enrichment_status").isin("pending", "error")
             | F.coalesce(F.col("metadata_date").cast("timestamp_ntz") > F.col("last_enriched_at"), F.lit(False))
             | F.col("has_primary_image").isNull())
    return (control.filter(F.col("claimed_at").isNull())
            .join(snap, on="object_id", how="inner")
            .filter(needs)
            .select("object_id", "enrichment_status", "metadata_date", "last_enriched_at", "has_primary_image",
                    text_bool("is_public_domain").alias("is_public_domain"),
                    text_bool("is_highlight").alias("is_highlight"), "department",
                    department_priority("department").alias("department_priority")))


def worklist(control: DataFrame, snapshot: DataFrame) -> DataFrame:
    """The ranked worklist: public domain first, then highlights, then department
    priority, then id. ``worklist_rank`` numbers the rows 1..n."""
    return global_rank(worklist_rows(control, snapshot), worklist_order(), "worklist_rank")


def claim_batch(control: DataFrame, snapshot: DataFrame, n: int, batch_id: str, now: datetime,
                department: str | None = None, exclude: DataFrame | None = None) -> DataFrame:
    """Stamps ``batch_id`` and ``now`` as the lease of the ``n`` best-ranked worklist
    rows (optionally of one department, and skipping ids in ``exclude``).

    Status is never changed by claiming.
    """
    rows = worklist_rows(control, snapshot)
    if department is not None:
        rows = rows.filter(F.col("department") == department)
    if exclude is not None:
        rows = rows.join(exclude.select("object_id"), on="object_id", how="left_anti")
    claimed = rows.orderBy(*worklist_order()).limit(n).select("object_id", F.lit(True).alias("__claimed"))
    out = control.join(claimed, on="object_id", how="left")
    hit = F.coalesce(F.col("__claimed"), F.lit(False))
    return out.withColumns({
        "claimed_by_batch": F.when(hit, F.lit(batch_id)).otherwise(F.col("claimed_by_batch")),
        "claimed_at": F.when(hit, _ts(now)).otherwise(F.col("claimed_at")),
    }).select(*CONTROL_COLUMNS)


def release_batch(control: DataFrame, batch: Column | str | None) -> DataFrame:
    """Frees every lease held by ``batch``; nothing else changes."""
    if batch is None:
        return control.select(*CONTROL_COLUMNS)
    b = F.lit(batch) if isinstance(batch, str) else batch
    hit = F.coalesce(F.col("claimed_by_batch") == b, F.lit(False))
    return control.withColumns({
        "claimed_by_batch": F.when(hit, F.lit(None).cast("string")).otherwise(F.col("claimed_by_batch")),
        "claimed_at": F.when(hit, F.lit(None).cast("timestamp_ntz")).otherwise(F.col("claimed_at")),
    }).select(*CONTROL_COLUMNS)


def reclaim_leases(control: DataFrame, now: datetime, ttl: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Frees leases claimed strictly before ``now - ttl``; status never changes."""
    stale = F.coalesce(F.col("claimed_at") < _ts(now - ttl), F.lit(False))
    return control.withColumns({
        "claimed_by_batch": F.when(stale, F.lit(None).cast("string")).otherwise(F.col("claimed_by_batch")),
        "claimed_at": F.when(stale, F.lit(None).cast("timestamp_ntz")).otherwise(F.col("claimed_at")),
    }).select(*CONTROL_COLUMNS)


def fetch_outcomes(attempts: DataFrame) -> DataFrame:
    """The final response per (object, batch): the greatest attempt number's status,
    Retry-After, body and exception, the number of distinct attempts and the last
    request time. Exact copies count once. One grouped aggregate."""
    final = F.max_by(F.struct("http_status", "retry_after", "body", "exception"), F.col("attempt"))
    return (attempts.groupBy("object_id", "batch_id").agg(
        F.count_distinct("attempt").cast("int").alias("attempts"),
        final.alias("__final"),
        F.max("requested_at").alias("last_requested_at"))
        .select("object_id", "batch_id", "attempts", "__final.http_status", "__final.retry_after",
                "__final.body", "__final.exception", "last_requested_at"))


def image_blocks(outcomes: DataFrame) -> DataFrame:
    """Enrichment block of each final response: done with image URLs, no_image, or
    error with a message capped at 500 characters and its error class."""
    status = F.col("http_status")
    parsed = F.try_parse_json(F.col("body"))
    primary = F.try_variant_get(parsed, "$.primaryImage", "string")
    ok_range = status.isNotNull() & (status < 400)
    failure = http_error_message("http_status", "body", "exception")
    state = (F.when(status == 404, F.lit("no_image"))
             .when(status.isNull() | (status >= 400), F.lit("error"))
             .when(parsed.isNull(), F.lit("error"))
             .when(primary.isNull() | (primary == ""), F.lit("no_image"))
             .otherwise(F.lit("done")))
    message = (F.when(status == 404, F.lit(None).cast("string"))
               .when(ok_range & parsed.isNull(), F.lit(INVALID_JSON_MESSAGE))
               .when(~ok_range, failure))
    done = state == "done"
    empty = F.array().cast("array<string>")
    error = F.substring(message, 1, 500)
    return outcomes.select(
        "object_id", "batch_id", state.alias("enrichment_status"), done.alias("has_primary_image"),
        F.when(done, primary).alias("primary_image"),
        F.when(done, F.try_variant_get(parsed, "$.primaryImageSmall", "string")).alias("primary_image_small"),
        F.when(done, F.coalesce(F.try_variant_get(parsed, "$.additionalImages", "array<string>"), empty))
        .otherwise(empty).alias("additional_images"),
        error.alias("enrichment_error"),
        error_class(error).alias("error_class"))


def latest_blocks(blocks: DataFrame) -> DataFrame:
    """Per object, the block of its greatest batch id."""
    return dedup_by_key(blocks, ["object_id"], [F.col("batch_id").desc()])


def apply_outcomes(control: DataFrame, blocks: DataFrame, now: datetime) -> DataFrame:
    """Update-only merge of blocks (one per object) into control: status, image flag,
    error and time are written and the lease is cleared; other rows are unchanged
    and blocks of unknown ids are ignored."""
    b = blocks.select("object_id", F.col("enrichment_status").alias("__status"),
                      F.col("has_primary_image").alias("__image"), F.col("enrichment_error").alias("__error"),
                      F.lit(True).alias("__hit"))
    hit = F.coalesce(F.col("__hit"), F.lit(False))
    out = control.join(b, on="object_id", how="left")
    return out.withColumns({
        "enrichment_status": F.when(hit, F.col("__status")).otherwise(F.col("enrichment_status")),
        "has_primary_image": F.when(hit, F.col("__image")).otherwise(F.col("has_primary_image")),
        "enrichment_error": F.when(hit, F.col("__error")).otherwise(F.col("enrichment_error")),
        "last_enriched_at": F.when(hit, _ts(now)).otherwise(F.col("last_enriched_at")),
        "claimed_by_batch": F.when(hit, F.lit(None).cast("string")).otherwise(F.col("claimed_by_batch")),
        "claimed_at": F.when(hit, F.lit(None).cast("timestamp_ntz")).otherwise(F.col("claimed_at")),
    }).select(*CONTROL_COLUMNS)


def assemble_objects(raw: DataFrame, snapshot: DataFrame, done_blocks: DataFrame, now: datetime) -> DataFrame:
    """Nests done blocks with their snapshot row into enriched-object payloads
    ``{object_id, csv, api_images, _meta}`` (nulls kept) and upserts them into the
    objects Bronze table by id: every existing row of a matched id is replaced."""
    joined = done_blocks.filter(F.col("enrichment_status") == "done").select(
        "object_id", "batch_id", "primary_image", "primary_image_small", "additional_images"
    ).join(snapshot, on="object_id", how="inner")
    payload = F.struct(
        F.col("object_id"),
        F.struct(F.col("object_id"), *[F.col(c) for c in CSV_FIELDS]).alias("csv"),
        F.struct(F.col("primary_image"), F.col("primary_image_small"), F.col("additional_images")).alias("api_images"),
        F.struct(F.lit(MET).alias("source_system"), F.col("_extracted_at").alias("csv_loaded_at"),
                 _ts(now).alias("enriched_at"), F.col("batch_id")).alias("_meta"))
    staged = joined.select(
        "object_id", F.to_json(payload, JSON_EXACT).alias("raw_payload"),
        _ts(now).alias("_extracted_at"), F.lit(MET).alias("_source_system"), F.col("batch_id").alias("_batch_id"))
    return upsert(raw, staged, "object_id")


def slice_predicate(department: str | None = None, public_domain_only: bool = False,
                    highlight_only: bool = False, where: str | None = None) -> Column:
    """ANDs the chosen slice predicates; refuses an empty set."""
    parts = []
    if department is not None:
        parts.append(F.col("department") == department)
    if public_domain_only:
        parts.append(F.coalesce(F.lower(F.col("is_public_domain")) == "true", F.lit(False)))
    if highlight_only:
        parts.append(F.coalesce(F.lower(F.col("is_highlight")) == "true", F.lit(False)))
    if where:
        parts.append(F.expr(where))
    if not parts:
        raise ValueError("a slice needs at least one predicate; refusing to select everything")
    cond = parts[0]
    for p in parts[1:]:
        cond = cond & p
    return cond


def lenient_date(text: Column | str) -> Column:
    """ISO or US-style date text (with or without a time) as a date; else null."""
    t = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.try_to_date(t, "yyyy-MM-dd"), F.try_to_date(t, "M/d/yyyy"),
                      F.to_date(F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss"))),
                      F.to_date(F.try_to_timestamp(t, F.lit("M/d/yyyy h:mm:ss a"))))


def seed_control(control: DataFrame, slice_rows: DataFrame, limit: int | None = None) -> DataFrame:
    """Adds a pending row for each slice object not yet tracked; existing rows stay.

    ``limit`` applies to the slice (by id) before known ids are dropped.
    """
    candidates = slice_rows.select("object_id", lenient_date("metadata_date").alias("metadata_date"))
    if limit is not None:
        candidates = candidates.orderBy("object_id").limit(limit)
    new = candidates.join(control.select("object_id"), on="object_id", how="left_anti").select(
        "object_id", F.lit("pending").alias("enrichment_status"),
        F.lit(None).cast("timestamp_ntz").alias("last_enriched_at"), "metadata_date",
        F.lit(None).cast("boolean").alias("has_primary_image"), F.lit("unknown").alias("image_status"),
        F.lit(None).cast("timestamp_ntz").alias("last_head_check_at"),
        F.lit(None).cast("string").alias("claimed_by_batch"),
        F.lit(None).cast("timestamp_ntz").alias("claimed_at"), F.lit(None).cast("string").alias("enrichment_error"))
    return control.select(*CONTROL_COLUMNS).unionByName(new)


def unseed_slice(control: DataFrame, slice_ids: DataFrame) -> DataFrame:
    """Drops the slice's pending, unleased rows; worked and leased rows stay."""
    ids = slice_ids.select("object_id").distinct().withColumn("__in_slice", F.lit(True))
    out = control.join(ids, on="object_id", how="left")
    drop = (F.coalesce(F.col("__in_slice"), F.lit(False)) & (F.col("enrichment_status") == "pending")
            & F.col("claimed_at").isNull())
    return out.filter(~drop).select(*CONTROL_COLUMNS)


def batch_totals(blocks: DataFrame) -> DataFrame:
    """Per batch: objects claimed and how many ended done, no_image or error."""
    s = F.col("enrichment_status")
    return blocks.groupBy("batch_id").agg(
        F.count_distinct("object_id").alias("claimed"), F.count_if(s == "done").alias("done"),
        F.count_if(s == "no_image").alias("no_image"), F.count_if(s == "error").alias("error"))


def error_histogram(control: DataFrame) -> DataFrame:
    """Error rows of the control table per error class."""
    return (control.filter(F.col("enrichment_status") == "error")
            .groupBy(error_class("enrichment_error").alias("error_class"))
            .agg(F.count(F.lit(1)).alias("error_rows")))



def enrich(control: DataFrame, snapshot: DataFrame, raw: DataFrame, fetcher, batch_ids: list[str],
           batch_size: int, now: datetime, store) -> tuple:
    """Drains the worklist in leased batches: claim, fetch, blocks, then control
    outcomes and assembled objects, until a claim is empty or ``batch_ids`` run out.

    ``fetcher(claimed_ids, batch_id)`` returns final responses (see
    ``fetch_outcomes``); ``store(df, name)`` publishes the next ``control``, ``objects``, ``claimed``
    or ``blocks`` table and reads it back, which cuts lineage and keeps a recomputed plan from
    fetching twice. Each object is tried at most once per call. A failing round publishes the
    control table with its leases freed and re-raises.
    Returns ``(control, raw, totals)``, totals one row per round.
    """
    spark = control.sparkSession
    tried = spark.createDataFrame([], "object_id bigint")
    totals = []
    for number, batch_id in enumerate(batch_ids, start=1):
        leased = store(claim_batch(control, snapshot, batch_size, batch_id, now, exclude=tried), "control")
        claimed = store(leased.filter(F.col("claimed_by_batch") == batch_id).select("object_id"), "claimed")
        if claimed.limit(1).count() == 0:
            control = leased
            break
        try:
            blocks = store(image_blocks(fetcher(claimed, batch_id)), "blocks")
            control = store(apply_outcomes(leased, blocks, now), "control")
            raw = store(assemble_objects(raw, snapshot, blocks, now), "objects")
        except Exception:
            store(release_batch(leased, batch_id), "control")
            raise
        s = F.col("enrichment_status")
        totals.append(blocks.agg(F.lit(number).cast("int").alias("batch_no"),
                                 F.count_distinct("object_id").alias("claimed"),
                                 F.count_if(s == "done").alias("done"), F.count_if(s == "no_image").alias("no_image"),
                                 F.count_if(s == "error").alias("error")))
        tried = tried.unionByName(claimed)
    out = totals[0] if totals else spark.createDataFrame(
        [], "batch_no int, claimed bigint, done bigint, no_image bigint, error bigint")
    for t in totals[1:]:
        out = out.unionByName(t)
    return control, raw, out


# Reference SQL (DuckDB dialect) over the raw tables registered as views.

FETCH_OUTCOMES_SQL = """
SELECT object_id, batch_id, attempts, f.http_status, f.retry_after, f.body, f.exception, last_requested_at
FROM (SELECT object_id, batch_id, COUNT(DISTINCT attempt)::INT AS attempts,
             arg_max({'http_status': http_status, 'retry_after': retry_after, 'body': body,
                      'exception': exception}, attempt) AS f,
             MAX(requested_at) AS last_requested_at
      FROM (SELECT DISTINCT * FROM met_fetch_attempts) GROUP BY object_id, batch_id)
"""

ERROR_HISTOGRAM_SQL = """
WITH e AS (SELECT enrichment_error AS m, regexp_extract(enrichment_error, '^HTTP ([0-9]+)', 1) AS code,
                  split_part(enrichment_error, ':', 1) AS head
           FROM met_control WHERE enrichment_status = 'error')
SELECT CASE
    WHEN m IS NULL OR m = '' THEN 'none'
    WHEN starts_with(m, 'HTTP ') AND code <> '' AND starts_with(code, '4') THEN 'http_4xx_' || code
    WHEN starts_with(m, 'HTTP ') AND code <> '' AND starts_with(code, '5') THEN 'http_5xx_' || code
    WHEN starts_with(m, 'HTTP ') AND code <> '' THEN 'http_xxx_' || code
    WHEN starts_with(m, 'HTTP ') THEN 'http_unknown'
    WHEN starts_with(m, 'ConnectionError') OR starts_with(m, 'ConnectTimeout') THEN 'connect'
    WHEN contains(head, 'Timeout') THEN 'timeout'
    WHEN starts_with(m, 'ChunkedEncodingError') THEN 'payload'
    WHEN starts_with(m, 'ContentDecodingError') OR starts_with(m, 'JSONDecodeError') THEN 'parse'
    WHEN m = 'max retries exceeded' THEN 'retries_exhausted'
    ELSE 'other:' || substr(head, 1, 32) END AS error_class,
  COUNT(*)::BIGINT AS error_rows
FROM e GROUP BY 1
"""

RECLAIM_LEASES_SQL = """
SELECT object_id, enrichment_status, last_enriched_at, metadata_date, has_primary_image, image_status,
       last_head_check_at,
       CASE WHEN claimed_at < TIMESTAMP '2026-06-20 11:30:00' THEN NULL ELSE claimed_by_batch END AS claimed_by_batch,
       CASE WHEN claimed_at < TIMESTAMP '2026-06-20 11:30:00' THEN NULL ELSE claimed_at END AS claimed_at,
       enrichment_error
FROM met_control
"""


def record_head_checks(control: DataFrame, checks: DataFrame, now: datetime) -> DataFrame:
    """Writes head-check results into control: image_status 'ok' when every checked
    URL of the object is alive, 'dead' when any is not (a dead primary image also
    clears ``has_primary_image``), and the check time. Unchecked rows are unchanged."""
    per_object = checks.groupBy("object_id").agg(
        F.count_if(~F.col("alive")).alias("__dead"),
        F.count_if(~F.col("alive") & (F.col("image_type") == "primary")).alias("__dead_primary"), F.lit(True).alias("__checked"))
    j = control.join(per_object, on="object_id", how="left")
    hit = F.coalesce(F.col("__checked"), F.lit(False))
    dead = F.col("__dead") > 0
    return j.withColumns({
        "image_status": F.when(hit & dead, F.lit("dead")).when(hit, F.lit("ok")).otherwise(F.col("image_status")),
        "has_primary_image": F.when(hit & (F.col("__dead_primary") > 0), F.lit(False)).otherwise(F.col("has_primary_image")),
        "last_head_check_at": F.when(hit, _ts(now)).otherwise(F.col("last_head_check_at")),
    }).select(*CONTROL_COLUMNS)
