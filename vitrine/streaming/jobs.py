"""Streaming jobs. Each takes a landing folder of input files, a state folder (for
progress and per-epoch outputs) and the base table, and returns the final table
once the stream is exhausted. Running again with the same folders resumes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from vitrine.functions import error_class, http_error_message
from vitrine.museum import enrichment as en
from vitrine.museum.fields import AIC, CONTROL_COLUMNS
from vitrine.operators.dedup import dedup_by_key
from vitrine.operators.merge import stamp_revived
from vitrine.session import materialize
from vitrine.sources.json_docs import parse_json_documents
from vitrine.streaming.runner import read_epochs, read_landing, run_available, write_epoch

_DOC_SCHEMA = "artwork_id bigint, member_path string, raw_payload string"


def aic_delta_load(spark: SparkSession, landing: str, state: str, bronze: DataFrame, batch_id: str,
                   now: datetime, files_per_batch: int = 1) -> DataFrame:
    """Dump members arrive as a stream; each micro-batch's valid documents are kept
    as an epoch of staged upserts. The table is Bronze with, per id, the staged
    document of the greatest member path upserted and revived; nothing is
    tombstoned, since a stream never shows a whole dump."""
    schema = "member_path string, body string"
    stream = read_landing(spark, landing, schema, files_per_batch)

    def handle(batch: DataFrame, epoch: int) -> None:
        docs = parse_json_documents(batch).select(F.col("id").alias("artwork_id"), "member_path",
                                                  F.col("doc").alias("raw_payload"))
        write_epoch(docs, f"{state}/staged", epoch)

    run_available(stream, handle, f"{state}/progress")
    staged = read_epochs(spark, f"{state}/staged", _DOC_SCHEMA)
    winners = dedup_by_key(staged, ["artwork_id"], [F.col("member_path").desc(), F.col("epoch").desc()])
    kept = bronze.join(winners.select("artwork_id"), on="artwork_id", how="left_anti")
    stamped = stamp_revived(winners, "artwork_id", ["raw_payload"], batch_id, now, AIC)
    return materialize(kept.unionByName(stamped.select(*bronze.columns)), "aic_artworks_raw")


_ATTEMPT_SCHEMA = ("object_id bigint, batch_id string, attempt int, requested_at timestamp_ntz, http_status int,"
                   " retry_after string, body string, exception string")


def control_outcomes(spark: SparkSession, landing: str, state: str, control: DataFrame, now: datetime,
                     files_per_batch: int = 1) -> DataFrame:
    """Image-service attempts arrive as a stream. Each micro-batch keeps its
    attempts as an epoch and writes the control rows of the objects it touched,
    recomputed from every attempt stored so far for them, so the greatest batch id
    wins whatever arrived last. The final control table is the base table updated
    with the last-written row of each touched object."""
    stream = read_landing(spark, landing, _ATTEMPT_SCHEMA, files_per_batch)

    def handle(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch, f"{state}/attempts", epoch)
        seen = read_epochs(spark, f"{state}/attempts", _ATTEMPT_SCHEMA).filter(F.col("epoch") <= epoch).drop("epoch")
        touched = batch.select("object_id").distinct()
        mine = seen.join(touched, on="object_id", how="left_semi")
        blocks = en.latest_blocks(en.image_blocks(en.fetch_outcomes(mine)))
        rows = en.apply_outcomes(control.join(touched, on="object_id", how="left_semi"), blocks, now)
        write_epoch(rows, f"{state}/control", epoch)

    run_available(stream, handle, f"{state}/progress")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in control.select(*CONTROL_COLUMNS).schema.fields)
    updates = read_epochs(spark, f"{state}/control", schema)
    latest = dedup_by_key(updates, ["object_id"], [F.col("epoch").desc()]).drop("epoch")
    kept = control.select(*CONTROL_COLUMNS).join(latest.select("object_id"), on="object_id", how="left_anti")
    return kept.unionByName(latest.select(*CONTROL_COLUMNS))


_WINDOW_SCHEMA = "window_start timestamp_ntz, user_name string, session_count bigint, session_ids array<bigint>"


def session_alerts(spark: SparkSession, landing: str, state: str, tag: str = "collection_load",
                   length_minutes: int = 10, slide_minutes: int = 5, files_per_batch: int = 1) -> DataFrame:
    """Per sliding window on start time, users with more than one session tagged
    ``tag`` (any case). Every row counts however late it arrives, so no watermark
    drops state; windows are updated as rows arrive (update mode) and each epoch
    keeps its updated windows."""
    schema = ("query_id bigint, user_name string, session_id bigint, query_tag string, start_time timestamp_ntz,"
              " end_time timestamp_ntz, execution_status string, query_text string")
    stream = read_landing(spark, landing, schema, files_per_batch)
    slide = slide_minutes * 60
    secs = F.unix_seconds(F.col("start_time").cast("timestamp"))
    last_start = secs - F.pmod(secs, F.lit(slide))
    starts = F.sequence(last_start - (length_minutes * 60 - slide), last_start, F.lit(slide))
    tagged = (stream.filter(F.lower(F.col("query_tag")).contains(tag.lower()))
              .select("user_name", "session_id", F.explode(starts).alias("__start"))
              .select(F.timestamp_seconds("__start").cast("timestamp_ntz").alias("window_start"),
                      "user_name", "session_id")
              .dropDuplicates(["window_start", "user_name", "session_id"]))
    counts = tagged.groupBy("window_start", "user_name").agg(
        F.count(F.lit(1)).alias("session_count"), F.sort_array(F.collect_list("session_id")).alias("session_ids"))

    def handle(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch, f"{state}/windows", epoch)

    run_available(counts, handle, f"{state}/progress", output_mode="update")
    windows = read_epochs(spark, f"{state}/windows", _WINDOW_SCHEMA)
    latest = dedup_by_key(windows, ["window_start", "user_name"], [F.col("epoch").desc()])
    return latest.filter(F.col("session_count") > 1).select(
        "window_start", (F.col("window_start") + F.expr(f"INTERVAL {length_minutes} MINUTES")).alias("window_end"),
        "user_name", "session_count", "session_ids")


def fetch_error_counts(spark: SparkSession, landing: str, state: str, files_per_batch: int = 1) -> DataFrame:
    """Failed image-service attempts per hour (aligned) and error class. Exact copies
    count once; every row counts however late it arrives."""
    stream = read_landing(spark, landing, _ATTEMPT_SCHEMA, files_per_batch)
    message = http_error_message("http_status", "body", "exception")
    failed = (stream.dropDuplicates()
              .filter(F.col("http_status").isNull() | ((F.col("http_status") >= 400) & (F.col("http_status") != 404)))
              .select(F.date_trunc("hour", F.col("requested_at")).cast("timestamp_ntz").alias("window_start"),
                      error_class(message).alias("error_class")))
    counts = failed.groupBy("window_start", "error_class").agg(F.count(F.lit(1)).alias("failed_attempts"))

    def handle(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch, f"{state}/hours", epoch)

    run_available(counts, handle, f"{state}/progress", output_mode="update")
    hours = read_epochs(spark, f"{state}/hours", "window_start timestamp_ntz, error_class string, failed_attempts bigint")
    return dedup_by_key(hours, ["window_start", "error_class"], [F.col("epoch").desc()]).drop("epoch").filter(
        F.col("failed_attempts") > 0)
