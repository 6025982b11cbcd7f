"""Data-quality jobs: the declared suite, Gold contracts and individual checks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from vitrine.museum import checks as ck
from vitrine.museum import gold, silver
from vitrine.operators import quality as q
from vitrine.plans.models import gold_frames
from vitrine.plans.params import AS_OF
from vitrine.plans.snapshot import current_snapshot
from vitrine.session import scratch_path
from vitrine.sources.tables import read_table


def _tables(spark, base, now):
    tables = {name: read_table(spark, base, name)
              for name in ("met_objects_raw", "aic_artworks_raw", "aic_agents_raw", "met_control")}
    tables.update(gold_frames(spark, base, now))
    return tables


def check_suite(spark: SparkSession, base: str, now: datetime = AS_OF, failures_path: str | None = None) -> DataFrame:
    """One report row per declared check; failing rows are stored per check."""
    path = failures_path or scratch_path(spark, "check_failures")
    tables = _tables(spark, base, now)
    gold_persisted = [tables[name].persist() for name in ("dim_artists", "dim_artworks")]
    tables, persisted = ck.with_silver_models(tables)
    persisted += gold_persisted
    report = q.run_checks(tables, ck.declared_suite(), failures_path=path)
    report.write.parquet(f"{path}/_report")
    for df in persisted:
        df.unpersist()
    return spark.read.parquet(f"{path}/_report")


def gold_contract_check(spark: SparkSession, base: str, now: datetime = AS_OF) -> DataFrame:
    """Constraint violations of the Gold tables: required columns and unique keys."""
    frames = gold_frames(spark, base, now)
    out = None
    for name, (schema, required, unique) in gold.GOLD_CONTRACTS.items():
        part = q.contract_violations(frames[name].select(*schema.names), name, required, unique)
        out = part if out is None else out.unionByName(part)
    return out


def check_aic_artist_match_rate(spark: SparkSession, base: str, now: datetime = AS_OF) -> DataFrame:
    """Share of live JSON-source artworks with an artist id that resolve an artist."""
    frames = gold_frames(spark, base, now)
    return ck.aic_artist_match_rate(frames["dim_artworks"], silver.aic_artworks(read_table(spark, base, "aic_artworks_raw")))


def check_source_freshness(spark: SparkSession, base: str, now: datetime = AS_OF) -> DataFrame:
    """Age of the newest row of each Bronze table against its limit."""
    out = None
    for name, days in ck.FRESHNESS_DAYS.items():
        part = q.check_freshness(read_table(spark, base, name), "_extracted_at", now, days, name)
        out = part if out is None else out.unionByName(part)
    return out


def check_image_url_patterns(spark: SparkSession, base: str) -> DataFrame:
    """Image URLs and ids breaking the declared patterns."""
    return ck.image_url_violations(silver.met_images(read_table(spark, base, "met_objects_raw")),
                                   silver.aic_images(read_table(spark, base, "aic_artworks_raw")))


def check_fact_relationships(spark: SparkSession, base: str, now: datetime = AS_OF) -> DataFrame:
    """Child keys with no parent: artwork artists, image facts, artwork artists in Gold."""
    frames = gold_frames(spark, base, now)
    art = silver.aic_artworks(read_table(spark, base, "aic_artworks_raw"))
    agents = silver.aic_artists(read_table(spark, base, "aic_agents_raw"))
    return (ck.orphan_key_rows(art, "artist_id", agents, "agent_id", "aic_artist")
            .unionByName(ck.orphan_key_rows(frames["fct_artwork_images"], "artwork_id", frames["dim_artworks"],
                                            "artwork_id", "fact_artwork"))
            .unionByName(ck.orphan_key_rows(frames["dim_artworks"], "artist_id", frames["dim_artists"],
                                            "artist_id", "dim_artist")))


def check_row_count_bounds(spark: SparkSession, base: str) -> DataFrame:
    """Row count of each Silver model against its inclusive bounds."""
    models = ck.silver_models({name: read_table(spark, base, name) for name in
                               ("met_objects_raw", "aic_artworks_raw", "aic_agents_raw", "met_control")})
    out = None
    for name, (lo, hi) in ck.ROW_COUNT_BOUNDS.items():
        part = q.check_row_count(models[name], lo, hi).select(F.lit(name).alias("model"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def check_unique_proportion(spark: SparkSession, base: str, lo: float = 0.99, hi: float = 1.0) -> DataFrame:
    """Distinct share of Silver artist sort names."""
    return q.check_unique_proportion(silver.met_artists(read_table(spark, base, "met_objects_raw")),
                                     "artist_alpha_sort", lo, hi)


def layer_reconciliation(spark: SparkSession, base: str, now: datetime = AS_OF) -> DataFrame:
    """Row counts of each layer, per source, from snapshot to catalog."""
    met_raw = read_table(spark, base, "met_objects_raw")
    aic_raw = read_table(spark, base, "aic_artworks_raw")
    control = read_table(spark, base, "met_control")
    frames = gold_frames(spark, base, now)
    dims = frames["dim_artworks"]
    layers = {
        "met_snapshot": current_snapshot(spark, base),
        "met_control": control,
        "met_control_done": control.filter(F.col("enrichment_status") == "done"),
        "met_objects_raw": met_raw,
        "met_artworks": silver.met_artworks(met_raw),
        "met_images": silver.met_images(met_raw),
        "aic_artworks_raw_live": aic_raw.filter(F.col("_is_deleted") == F.lit(False)),
        "aic_artworks": silver.aic_artworks(aic_raw),
        "aic_images": silver.aic_images(aic_raw),
        "dim_artworks_met": dims.filter(F.col("source_system") == "met_museum"),
        "dim_artworks_aic": dims.filter(F.col("source_system") == "art_institute_chicago"),
        "fct_artwork_images": frames["fct_artwork_images"],
        "openaccess_catalog": frames["openaccess_catalog"],
    }
    out = None
    for name, df in layers.items():
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("layer"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out
