"""Jobs that load the JSON dump into Bronze, append and wrap raw records, and
export Bronze as NDJSON."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from vitrine.museum import aic
from vitrine.museum.fields import AIC, MET
from vitrine.museum.reports import record_run
from vitrine.plans.params import AS_OF
from vitrine.session import materialize, scratch_path
from vitrine.sources import envelope
from vitrine.sources.json_docs import parse_json_documents
from vitrine.sources.ndjson import read_deliveries, write_ndjson
from vitrine.sources.releases import publish, published, read_published
from vitrine.sources.tables import read_table

DUMP_BATCH = "aic-full-2026-06"


def aic_json_documents(spark: SparkSession, base: str, limit: int | None = None) -> DataFrame:
    """Parsed artwork documents of the newest dump, malformed ones skipped."""
    return parse_json_documents(read_table(spark, base, "aic_artwork_docs"), limit=limit)


def _artworks_load(spark, base, batch_id, now, limit):
    bronze = read_table(spark, base, "aic_artworks_raw")
    staged = aic.staged_documents(read_table(spark, base, "aic_artwork_docs"), "artwork_id", limit)
    return bronze, staged


def aic_artworks_load(spark: SparkSession, base: str, batch_id: str = DUMP_BATCH, now: datetime = AS_OF,
                      limit: int | None = None, location: str | None = None) -> DataFrame:
    """Artwork Bronze after merging the newest dump: upserts, revivals and, for a
    whole dump, tombstones. The next table and a load-log row are written to new
    folders; the written table is returned."""
    bronze, staged = _artworks_load(spark, base, batch_id, now, limit)
    staged = staged.cache()
    nxt = aic.load_artworks(bronze, staged, batch_id, now, tombstone=limit is None)
    location = location or scratch_path(spark, "aic_artworks_raw")
    nxt.write.parquet(location)
    log = read_table(spark, base, "load_log")
    records = staged.count()
    opened = record_run(log, now, open_batch=batch_id, open_source=AIC)
    record_run(opened, now, close_batch=batch_id, close_status="success", records=records).write.parquet(
        location + "_load_log")
    staged.unpersist()
    return spark.read.parquet(location)


def aic_agents_load(spark: SparkSession, base: str, batch_id: str = DUMP_BATCH, now: datetime = AS_OF) -> DataFrame:
    """Agent Bronze after upserting the newest agent dump; agents are never deleted."""
    bronze = read_table(spark, base, "aic_agents_raw")
    staged = aic.staged_documents(read_table(spark, base, "aic_agent_docs"), "agent_id")
    return materialize(aic.load_agents(bronze, staged, batch_id, now), "aic_agents_raw")


def aic_load_counts(spark: SparkSession, base: str, limit: int | None = None) -> DataFrame:
    """Inserted, updated, revived and tombstoned counts of loading the newest dump."""
    art = aic.load_counts(read_table(spark, base, "aic_artworks_raw"),
                          aic.staged_documents(read_table(spark, base, "aic_artwork_docs"), "artwork_id", limit),
                          "artwork_id", tombstone=limit is None)
    agents = aic.load_counts(read_table(spark, base, "aic_agents_raw"),
                             aic.staged_documents(read_table(spark, base, "aic_agent_docs"), "agent_id", limit),
                             "agent_id", tombstone=False)
    return (art.select(F.lit("artworks").alias("entity"), "*")
            .unionByName(agents.select(F.lit("agents").alias("entity"), "*")))


def bronze_append(spark: SparkSession, base: str, batch_id: str = "aic-append-01", now: datetime = AS_OF,
                  source: str = AIC, location: str | None = None) -> DataFrame:
    """Agent Bronze with every valid document of the newest agent dump appended.

    ``location`` is the Bronze table to append to; its old files stay as they are, and the table is read
    after the append. Without one the new rows go to a new folder and are returned below those of ``base``.
    """
    bronze = spark.read.parquet(location) if location else read_table(spark, base, "aic_agents_raw")
    docs = parse_json_documents(read_table(spark, base, "aic_agent_docs")).select(
        F.col("id").alias("agent_id"), F.col("doc"))
    new = envelope.stamp_envelope(docs, "agent_id", "doc", source, batch_id, now).select(*bronze.columns)
    target = location or scratch_path(spark, "aic_agents_appended")
    envelope.write_append(new, target)
    written = spark.read.parquet(target)
    return written if location else bronze.unionByName(written)


def parquet_to_envelope(spark: SparkSession, base: str, key: str = "object_id", source: str = MET,
                        batch_id: str = "parquet-01", now: datetime = AS_OF) -> DataFrame:
    """Rows of a columnar landing table wrapped in the Bronze envelope."""
    return envelope.to_envelope(read_table(spark, base, "met_control"), key, source, batch_id, now)


def bronze_ndjson_export(spark: SparkSession, base: str, rows_per_file: int = 5000,
                         location: str | None = None) -> DataFrame:
    """Objects Bronze written as gzip NDJSON files; one row per file with its lines."""
    raw = read_table(spark, base, "met_objects_raw")
    return write_ndjson(raw, location or scratch_path(spark, "met_objects_ndjson"), rows_per_file,
                        json_cols=["raw_payload"])


ENVELOPE = "object_id bigint, raw_payload string, _extracted_at timestamp_ntz, _source_system string, _batch_id string"


def load_ndjson_batches(spark: SparkSession, deliveries: str, location: str, schema: str = ENVELOPE) -> DataFrame:
    """Loads NDJSON deliveries into the Bronze table ``<location>/bronze``, each as a whole or not at all.

    ``deliveries`` holds a folder ``delivery=<batch id>`` for every batch. One broken line keeps its whole
    batch out; the others are appended in a single job, which Spark commits as a whole. The log, published as
    ``batch_log``, first shows the batches as running and then how they ended; it is returned for these batches.
    A batch that it lists as a success, or that Bronze holds already, is not loaded again.
    """
    lines = read_deliveries(spark, deliveries, schema)
    before = read_published(spark, location, "batch_log") if published(spark, location) else None
    if before is not None:
        lines = lines.join(before.filter("status = 'success'").select(F.col("batch_id").alias("delivery")), "delivery", "left_anti")
    verdicts = materialize(lines.groupBy("delivery").agg(
        F.count("broken").alias("broken"), F.count("*").alias("n"), F.min("_extracted_at").alias("first"),
        F.max("_extracted_at").alias("last")), "verdicts")
    sound = F.col("broken") == 0

    def log(status: Column, closed: Column) -> DataFrame:
        message = F.concat(F.col("broken").cast("string"), F.lit(" of "), F.col("n").cast("string"), F.lit(" lines are no valid records"))
        return verdicts.select(
            F.col("delivery").alias("batch_id"), status.alias("status"), F.when(closed, F.when(sound, F.col("n")).otherwise(0)).alias("records_loaded"),
            F.when(closed & sound, F.col("first")).alias("first_extracted_at"), F.when(closed & sound, F.col("last")).alias("last_extracted_at"),
            F.when(closed & ~sound, message).alias("error_message"))

    def keep(rows: DataFrame) -> None:
        others = None if before is None else before.join(rows.select("batch_id"), "batch_id", "left_anti")
        publish(rows if others is None else others.unionByName(rows), "batch_log", location)

    keep(log(F.lit("running"), F.lit(False)))
    bronze = f"{location.rstrip('/')}/bronze"
    good = verdicts.filter(sound).select("delivery")
    if before is not None:  # a load that broke off before it closed its log may have appended them
        good = good.join(spark.read.schema(schema).parquet(bronze).select(F.col("_batch_id").alias("delivery")), "delivery", "left_anti")
    envelope.write_append(lines.join(materialize(good, "sound"), "delivery", "left_semi").drop("delivery", "broken"), bronze)
    ended = log(F.when(sound, "success").otherwise("failed"), F.lit(True))
    keep(ended)
    return ended
