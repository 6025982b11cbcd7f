"""Gold: the conformed artist and artwork dimensions, the image fact and the
public-domain catalog, each with its declared contract.

Joins here are equi-joins on keys that are unique on the dimension side, so they
never fan out. Their sizes grow with the collection, so none is broadcast by hint;
adaptive execution turns a join into a broadcast at run time when the measured
side is small, and splits skewed partitions (an anonymous maker can credit a large
share of works).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import (
    BooleanType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

from vitrine.functions import surrogate_key
from vitrine.museum.fields import AIC, MET
from vitrine.museum import silver
from vitrine.operators.dedup import dedup_by_key
from vitrine.operators.merge import incremental_merge
from vitrine.operators.union import conform_union


def _schema(spec: str) -> StructType:
    types = {"string": StringType(), "bigint": LongType(), "boolean": BooleanType(),
             "timestamp_ntz": TimestampNTZType()}
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, types[type_name], True))
    return StructType(fields)


DIM_ARTISTS_SCHEMA = _schema(
    "artist_id string, artist_display_name string, artist_alpha_sort string, artist_display_bio string,"
    "artist_nationality string, artist_begin_date string, artist_end_date string, artist_gender string,"
    "artist_ulan_url string, artist_wikidata_url string, source_system string, _loaded_at timestamp_ntz")

DIM_ARTWORKS_SCHEMA = _schema(
    "artwork_id string, source_object_id bigint, artist_id string, title string, object_date string,"
    "object_begin_date bigint, object_end_date bigint, medium string, dimensions string,"
    "classification string, department string, culture string, period string, dynasty string,"
    "country string, credit_line string, accession_number string, accession_year string,"
    "is_public_domain boolean, is_highlight boolean, link_resource string, object_wikidata_url string,"
    "source_system string, _loaded_at timestamp_ntz")

FCT_IMAGES_SCHEMA = _schema(
    "image_id string, artwork_id string, source_image_id string, image_url string, image_url_small string,"
    "image_type string, ordinal_position bigint, source_system string, _extracted_at timestamp_ntz,"
    "_loaded_at timestamp_ntz")

CATALOG_SCHEMA = _schema(
    "artwork_id string, source_object_id bigint, title string, artist_display_name string,"
    "artist_nationality string, object_date string, object_begin_date bigint, object_end_date bigint,"
    "medium string, classification string, department string, culture string, country string,"
    "primary_image_url string, primary_image_small_url string, additional_image_count bigint,"
    "link_resource string, source_system string, _loaded_at timestamp_ntz")

# Declared constraints of each Gold table: required columns and the unique key.
GOLD_CONTRACTS = {
    "dim_artists": (DIM_ARTISTS_SCHEMA,
                    ["artist_id", "artist_display_name", "artist_alpha_sort", "source_system", "_loaded_at"],
                    "artist_id"),
    "dim_artworks": (DIM_ARTWORKS_SCHEMA,
                     ["artwork_id", "source_object_id", "title", "source_system", "_loaded_at"],
                     "artwork_id"),
    "fct_artwork_images": (FCT_IMAGES_SCHEMA,
                           ["image_id", "artwork_id", "image_url", "image_type", "ordinal_position",
                            "source_system", "_extracted_at", "_loaded_at"],
                           "image_id"),
    "openaccess_catalog": (CATALOG_SCHEMA,
                           ["artwork_id", "source_object_id", "title", "primary_image_url",
                            "additional_image_count", "source_system", "_loaded_at"],
                           "artwork_id"),
}


def _now(now: datetime):
    return F.lit(now).cast("timestamp_ntz")


def dim_artists(met_artists: DataFrame, aic_artists: DataFrame, now: datetime) -> DataFrame:
    """Artists of both sources side by side, never merged across sources.

    One row per (alpha sort, ULAN URL with null and '' equal, source): the smallest
    begin date in text order with nulls last, then the smallest ULAN URL, name,
    bio and end date with nulls first.
    """
    aic = aic_artists.filter(F.col("is_artist") == F.lit(True)).select(
        F.col("title").alias("artist_display_name"),
        F.col("sort_title").alias("artist_alpha_sort"),
        F.col("description").alias("artist_display_bio"),
        F.col("birth_date").cast("string").alias("artist_begin_date"),
        F.col("death_date").cast("string").alias("artist_end_date"),
        F.col("_ulan_url").alias("artist_ulan_url"))
    unioned = conform_union({MET: met_artists, AIC: aic}, DIM_ARTISTS_SCHEMA)
    chosen = dedup_by_key(
        unioned,
        [F.col("artist_alpha_sort"), F.coalesce(F.col("artist_ulan_url"), F.lit("")), F.col("source_system")],
        [F.col("artist_begin_date").asc_nulls_last(), F.col("artist_ulan_url").asc_nulls_first(),
         F.col("artist_display_name").asc_nulls_first(), F.col("artist_display_bio").asc_nulls_first(),
         F.col("artist_end_date").asc_nulls_first(), F.col("artist_nationality").asc_nulls_first(),
         F.col("artist_gender").asc_nulls_first(), F.col("artist_wikidata_url").asc_nulls_first()])
    return chosen.withColumns({
        "artist_id": surrogate_key("artist_alpha_sort", "artist_ulan_url", "source_system"),
        "_loaded_at": _now(now),
    }).select(*DIM_ARTISTS_SCHEMA.names)


def _met_artwork_rows(latest_raw: DataFrame) -> DataFrame:
    art = silver.met_artworks(latest_raw)
    return art.select(
        F.col("object_id").alias("source_object_id"), "title", "object_date", "object_begin_date",
        "object_end_date", "medium", "dimensions", "classification", "department", "culture", "period",
        "dynasty", "country", "credit_line", "accession_number", "accession_year", "is_public_domain",
        "is_highlight", "link_resource", "object_wikidata_url",
        F.trim(F.split_part(F.col("artist_alpha_sort"), F.lit("|"), F.lit(1))).alias("_artist_alpha_sort"),
        F.trim(F.split_part(F.col("artist_ulan_url"), F.lit("|"), F.lit(1))).alias("_artist_ulan_url"),
        F.lit(MET).alias("source_system"))


def _aic_artwork_rows(aic_artworks: DataFrame, aic_artists: DataFrame) -> DataFrame:
    agents = aic_artists.select(F.col("agent_id"), F.col("sort_title").alias("_artist_alpha_sort"),
                                F.col("_ulan_url").alias("_artist_ulan_url"))
    works = aic_artworks.select(
        F.col("artwork_id").alias("source_object_id"), "title",
        F.col("date_display").alias("object_date"), F.col("date_start").alias("object_begin_date"),
        F.col("date_end").alias("object_end_date"), F.col("medium_display").alias("medium"),
        "dimensions", F.col("artwork_type_title").alias("classification"),
        F.col("department_title").alias("department"), F.col("place_of_origin").alias("culture"),
        "credit_line", F.col("main_reference_number").alias("accession_number"),
        F.col("fiscal_year").cast("string").alias("accession_year"), "is_public_domain",
        F.col("is_boosted").alias("is_highlight"), F.col("api_link").alias("link_resource"),
        "artist_id", F.lit(AIC).alias("source_system"))
    return works.join(agents, works["artist_id"] == agents["agent_id"], "left").drop("agent_id", "artist_id")


def dim_artworks(met_raw: DataFrame, aic_artworks: DataFrame, aic_artists: DataFrame,
                 dim_artists_df: DataFrame, now: datetime) -> DataFrame:
    """Artworks of both sources, each linked to its primary artist.

    The Met side uses the latest Bronze row per object and its first '|' artist
    token. The artist join matches alpha sort (a null name never matches), ULAN URL
    with null equal to '', and source.
    """
    met = _met_artwork_rows(silver.latest_met_objects(met_raw))
    aic = _aic_artwork_rows(aic_artworks, aic_artists)
    works = met.unionByName(aic, allowMissingColumns=True)
    artists = dim_artists_df.select(
        F.col("artist_id"), F.col("artist_alpha_sort").alias("_d_alpha"),
        F.coalesce(F.col("artist_ulan_url"), F.lit("")).alias("_d_ulan"),
        F.col("source_system").alias("_d_source"))
    cond = ((works["_artist_alpha_sort"] == artists["_d_alpha"])
            & (F.coalesce(works["_artist_ulan_url"], F.lit("")) == artists["_d_ulan"])
            & (works["source_system"] == artists["_d_source"]))
    linked = works.join(artists, cond, "left")
    return linked.withColumns({
        "artwork_id": surrogate_key("source_system", "source_object_id"),
        "_loaded_at": _now(now),
    }).select(*DIM_ARTWORKS_SCHEMA.names)


def image_rows(met_raw: DataFrame, aic_raw: DataFrame) -> DataFrame:
    """Images of both sources in one shape: Met images of the latest row per object
    (no source image id) and the JSON source's image-service images."""
    met = silver.met_images(silver.latest_met_objects(met_raw)).select(
        F.col("object_id").alias("source_object_id"), F.lit(None).cast("string").alias("source_image_id"),
        "image_url", "image_url_small", "image_type", "ordinal_position", "_extracted_at",
        F.lit(MET).alias("source_system"))
    aic = silver.aic_images(aic_raw).select(
        F.col("artwork_id").alias("source_object_id"), "source_image_id", "image_url", "image_url_small",
        "image_type", "ordinal_position", "_extracted_at", F.lit(AIC).alias("source_system"))
    return met.unionByName(aic)


def fct_artwork_images(images: DataFrame, dim_artworks_df: DataFrame, now: datetime) -> DataFrame:
    """Images tied to their artwork; images without a dimension row drop."""
    dims = dim_artworks_df.select("artwork_id", "source_object_id", "source_system")
    joined = images.join(dims, on=["source_object_id", "source_system"], how="inner")
    return joined.withColumns({
        "image_id": surrogate_key("artwork_id", "image_type", "ordinal_position"),
        "_loaded_at": _now(now),
    }).select(*FCT_IMAGES_SCHEMA.names)


def openaccess_catalog(dim_artworks_df: DataFrame, dim_artists_df: DataFrame, fct: DataFrame,
                       now: datetime) -> DataFrame:
    """Public-domain works with a primary image at ordinal 1, their artist, and the
    number of further images. One aggregate over the fact gives both the primary
    image and the count, before any join."""
    is_primary = (F.col("image_type") == "primary") & (F.col("ordinal_position") == 1)
    per_work = fct.groupBy("artwork_id").agg(
        F.count_if(is_primary).alias("_primaries"),
        F.max(F.when(is_primary, F.col("image_url"))).alias("primary_image_url"),
        F.max(F.when(is_primary, F.col("image_url_small"))).alias("primary_image_small_url"),
        (F.count(F.lit(1)) - 1).alias("additional_image_count"),
    ).filter(F.col("_primaries") > 0)
    works = dim_artworks_df.filter(F.col("is_public_domain") == F.lit(True))
    artists = dim_artists_df.select("artist_id", "artist_display_name", "artist_nationality")
    out = (works.join(per_work, on="artwork_id", how="inner")
           .join(artists, on="artist_id", how="left"))
    return out.withColumn("_loaded_at", _now(now)).select(*CATALOG_SCHEMA.names)


def fct_artwork_images_incremental(prior: DataFrame, images: DataFrame, dim_artworks_df: DataFrame,
                                   now: datetime) -> DataFrame:
    """Incremental refresh of the image fact: rebuilt image rows strictly newer than
    the prior fact's high-water mark (one mark for both sources) replace prior rows
    with the same ``image_id`` or are inserted; nothing is deleted. A schema change
    fails the run."""
    candidates = fct_artwork_images(images, dim_artworks_df, now)
    return incremental_merge(prior.select(*FCT_IMAGES_SCHEMA.names), candidates, "image_id", "_extracted_at")
