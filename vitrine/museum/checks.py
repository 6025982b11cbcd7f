"""The declared data checks of the museum model and the check reports built on them."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, functions as F

from vitrine.museum import silver
from vitrine.museum.fields import AIC
from vitrine.operators import quality as q

# Accepted enrichment statuses of the control table.
CONTROL_STATUSES = ("pending", "done", "no_image", "error")

# Prefix every CSV-source image URL must start with.
MET_IMAGE_PREFIX = "https://images.example.org/"

# Prefix every JSON-source image-service URL must start with.
AIC_IMAGE_PREFIX = "https://www.artic.edu/iiif/2/"

# Lower-case 8-4-4-4-12 hex UUID of JSON-source image ids.
UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"

# Inclusive row-count bounds of the Silver models (None = unbounded).
ROW_COUNT_BOUNDS = {
    "met_artworks": (1, None), "met_artists": (50, 500), "met_images": (1, None),
    "met_enrichment_status": (1, None), "aic_artworks": (1, None), "aic_artists": (1, None),
    "aic_images": (1, None),
}

# Freshness limits in days of each Bronze table.
FRESHNESS_DAYS = {"met_objects_raw": 7, "aic_artworks_raw": 30, "aic_agents_raw": 30}


def silver_models(tables: dict) -> dict:
    """Silver views of the raw tables in ``tables``."""
    return {
        "met_artworks": silver.met_artworks(tables["met_objects_raw"]),
        "met_artists": silver.met_artists(tables["met_objects_raw"]),
        "met_images": silver.met_images(tables["met_objects_raw"]),
        "met_enrichment_status": silver.met_enrichment_status(tables["met_control"]),
        "aic_artworks": silver.aic_artworks(tables["aic_artworks_raw"]),
        "aic_artists": silver.aic_artists(tables["aic_agents_raw"]),
        "aic_images": silver.aic_images(tables["aic_artworks_raw"]),
    }


def aic_artist_match_rate(dim_artworks: DataFrame, aic_artworks: DataFrame, min_rate: float = 0.75) -> DataFrame:
    """Share of live JSON-source artworks with an artist id whose dimension row
    resolved an artist; passes at ``min_rate`` or with no such artworks."""
    with_artist = aic_artworks.filter(F.col("artist_id").isNotNull()).select(
        F.col("artwork_id").alias("source_object_id"))
    dims = dim_artworks.filter(F.col("source_system") == AIC).select("source_object_id", "artist_id")
    return q.check_match_rate(dims.join(with_artist, on="source_object_id", how="inner"), "artist_id", min_rate)


def with_silver_models(tables: dict) -> tuple[dict, list]:
    """``tables`` plus the Silver models, each persisted once for the checks that
    read it; returns the tables and the frames to unpersist afterwards."""
    models = {name: df.persist() for name, df in silver_models(tables).items() if name not in tables}
    return {**tables, **models}, list(models.values())


def declared_suite() -> list:
    """The declared checks over Silver and Gold, with their severities. Checks read
    Silver models from the tables when present (see ``with_silver_models``)."""
    def s(tables, name):
        return tables[name] if name in tables else silver_models(tables)[name]

    return [
        q.Check("met_artists_rows", "error",
                lambda t: q.check_row_count(s(t, "met_artists"), *ROW_COUNT_BOUNDS["met_artists"]), verdict=True),
        q.Check("met_artists_id_unique", "error", lambda t: q.check_unique(s(t, "met_artists"), "artist_id")),
        q.Check("dim_artworks_id_unique", "error", lambda t: q.check_unique(t["dim_artworks"], "artwork_id")),
        q.Check("met_artworks_id_not_null", "error", lambda t: q.check_not_null(s(t, "met_artworks"), "object_id"),
                table="met_artworks", failing=F.col("object_id").isNull()),
        q.Check("control_status_values", "error",
                lambda t: q.check_accepted_values(t["met_control"], "enrichment_status", CONTROL_STATUSES),
                table="met_control", failing=~F.col("enrichment_status").isin(*CONTROL_STATUSES)),
        q.Check("aic_artist_relationship", "warn",
                lambda t: q.check_relationship(s(t, "aic_artworks"), "artist_id", s(t, "aic_artists"), "agent_id")),
        q.Check("met_image_url_pattern", "warn",
                lambda t: q.check_prefix(s(t, "met_images"), "image_url", MET_IMAGE_PREFIX),
                table="met_images", failing=~F.col("image_url").startswith(MET_IMAGE_PREFIX)),
        q.Check("aic_image_id_uuid", "warn",
                lambda t: q.check_regex(s(t, "aic_images").filter(F.col("image_type") == "primary"),
                                        "source_image_id", UUID_PATTERN),
                table="aic_images", failing=(F.col("image_type") == "primary") & ~F.col("source_image_id").rlike(UUID_PATTERN)),
        q.Check("aic_artist_match_rate", "error",
                lambda t: aic_artist_match_rate(t["dim_artworks"], s(t, "aic_artworks")), verdict=True),
    ]


#: The table that each declared check is about.
CHECKED_TABLES = {
    "met_artists_rows": "met_artists", "met_artists_id_unique": "met_artists", "dim_artworks_id_unique": "dim_artworks",
    "aic_artist_match_rate": "dim_artworks", "met_artworks_id_not_null": "met_artworks", "control_status_values": "met_control",
    "aic_artist_relationship": "aic_artworks", "met_image_url_pattern": "met_images", "aic_image_id_uuid": "aic_images",
}


def image_url_violations(met_images: DataFrame, aic_images: DataFrame) -> DataFrame:
    """Image URLs and ids that break the declared patterns, one row per (rule, value)."""
    met = q.check_prefix(met_images, "image_url", MET_IMAGE_PREFIX).select(
        F.lit("met_url_prefix").alias("rule"), F.col("image_url").alias("value"))
    uuid = q.check_regex(aic_images.filter(F.col("image_type") == "primary"), "source_image_id",
                         UUID_PATTERN).select(F.lit("aic_uuid").alias("rule"), F.col("source_image_id").alias("value"))
    aic = q.check_prefix(aic_images, "image_url", AIC_IMAGE_PREFIX).select(
        F.lit("aic_url_prefix").alias("rule"), F.col("image_url").alias("value"))
    return (met.unionByName(uuid).unionByName(aic)
            .groupBy("rule", "value").agg(F.count(F.lit(1)).alias("occurrences")))


def orphan_key_rows(child: DataFrame, col: str, parent: DataFrame, field: str, relationship: str) -> DataFrame:
    """Child keys without a parent, with the number of child rows carrying each."""
    return (q.check_relationship(child, col, parent, field)
            .groupBy(F.col(col).cast("string").alias("child_key"))
            .agg(F.count(F.lit(1)).alias("child_rows"))
            .select(F.lit(relationship).alias("relationship"), "child_key", "child_rows"))


def orphaned_leases(control: DataFrame, now: datetime, ttl: timedelta = timedelta(minutes=30),
                    comparator: str = "equal to", threshold: int = 0) -> DataFrame:
    """Metric check: leases older than the time-to-live; passes when the metric
    compares true against ``threshold``."""
    cutoff = F.lit(now - ttl).cast("timestamp_ntz")
    return q.check_metric(control, F.count_if(F.col("claimed_at") < cutoff), comparator, threshold)
