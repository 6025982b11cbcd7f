"""The Bronze envelope: key, JSON payload and audit columns; append-only writes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, functions as F

from vitrine.functions.payload import JSON_EXACT


def to_envelope(df: DataFrame, key: str, source: str, batch_id: str, now: datetime,
                key_name: str = "key") -> DataFrame:
    """Wraps each row as ``(key, raw_payload, _extracted_at, _source_system, _batch_id)``;
    the payload is the whole row as a JSON object with nulls kept, dates as
    YYYY-MM-DD and timestamps as ISO-8601 text."""
    return df.select(
        F.col(key).alias(key_name),
        F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_EXACT).alias("raw_payload"),
        F.lit(now).cast("timestamp_ntz").alias("_extracted_at"),
        F.lit(source).alias("_source_system"), F.lit(batch_id).alias("_batch_id"))


def stamp_envelope(records: DataFrame, key: str, payload: str, source: str, batch_id: str,
                   now: datetime) -> DataFrame:
    """Envelope rows from ``(key, payload)`` pairs with the audit columns added."""
    return records.select(
        F.col(key), F.col(payload).alias("raw_payload"), F.lit(now).cast("timestamp_ntz").alias("_extracted_at"),
        F.lit(source).alias("_source_system"), F.lit(batch_id).alias("_batch_id"))


def write_append(records: DataFrame, path: str) -> None:
    """Appends envelope rows to the Bronze table at ``path`` without rewriting old files."""
    records.write.mode("append").parquet(path)
