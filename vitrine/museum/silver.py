"""Silver: typed views over the Bronze tables of both sources.

Payloads are JSON text; each view parses it once into a Variant and reads typed
paths from it. A missing key and a JSON null both read as SQL null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from vitrine.functions import json_field, surrogate_key, text_bool, whole_number
from vitrine.museum.fields import (
    ARTIST_LISTS, CONTROL_COLUMNS, CSV_FIELDS, IIIF_BASE, IIIF_LARGE, IIIF_SMALL, ULAN_URL_BASE,
)
from vitrine.operators.dedup import dedup_by_key
from vitrine.operators.explode import explode_aligned

_V = "__payload"

# Silver names of CSV fields whose Bronze names differ.
_MET_RENAMES = {"object_number": "accession_number", "state": "geo_state"}


def with_payload(raw: DataFrame, col: str = "raw_payload") -> DataFrame:
    """Adds the parsed payload as a Variant column; unparseable text gives null."""
    return raw.withColumn(_V, F.try_parse_json(F.col(col)))


def latest_met_objects(raw: DataFrame) -> DataFrame:
    """One Bronze row per object id: the greatest load time, then batch, then payload."""
    return dedup_by_key(raw, ["object_id"], [
        F.col("_extracted_at").desc_nulls_last(), F.col("_batch_id").desc_nulls_last(),
        F.col("raw_payload").desc_nulls_last()])


def met_artworks(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Flattened CSV fields and image URLs of enriched objects, one row per Bronze row.

    Flags read 'true'/'false' in any case. Begin and end years are whole-number text
    as bigint; other text is null, or fails the job when ``strict``.
    """
    p = with_payload(raw)
    cols = [json_field(_V, "object_id", "bigint").alias("object_id")]
    for name in CSV_FIELDS:
        text = json_field(_V, f"csv.{name}")
        if name in ("is_public_domain", "is_highlight"):
            value = text_bool(text)
        elif name in ("object_begin_date", "object_end_date"):
            value = F.variant_get(F.col(_V), f"$.csv.{name}", "bigint") if strict else whole_number(text)
        else:
            value = text
        cols.append(value.alias(_MET_RENAMES.get(name, name)))
    cols += [
        json_field(_V, "api_images.primary_image").alias("primary_image_url"),
        json_field(_V, "api_images.primary_image_small").alias("primary_image_small_url"),
        F.col("_extracted_at"), F.col("_source_system"),
    ]
    return p.select(*cols)


def met_images(raw: DataFrame) -> DataFrame:
    """Image rows of enriched objects: a non-blank primary at ordinal 1 and each
    non-blank additional image at its list index + 2 (blanks leave gaps).
    Additional images stay when there is no primary."""
    p = with_payload(raw).select(
        "object_id", "_extracted_at", "_source_system",
        json_field(_V, "api_images.primary_image").alias("primary"),
        json_field(_V, "api_images.primary_image_small").alias("small"),
        json_field(_V, "api_images.additional_images", "array<string>").alias("extra"),
    )
    primary = p.filter(F.col("primary").isNotNull() & (F.col("primary") != "")).select(
        "object_id", F.col("primary").alias("image_url"),
        F.nullif(F.col("small"), F.lit("")).alias("image_url_small"),
        F.lit("primary").alias("image_type"), F.lit(1).cast("bigint").alias("ordinal_position"),
        "_extracted_at", "_source_system")
    extra = (p.select("object_id", "_extracted_at", "_source_system",
                      F.posexplode("extra").alias("idx", "url"))
             .filter(F.col("url").isNotNull() & (F.col("url") != ""))
             .select("object_id", F.col("url").alias("image_url"),
                     F.lit(None).cast("string").alias("image_url_small"),
                     F.lit("additional").alias("image_type"),
                     (F.col("idx") + 2).cast("bigint").alias("ordinal_position"),
                     "_extracted_at", "_source_system"))
    return primary.unionByName(extra)


def _met_artist_lists(rows: DataFrame, keep: list[str]) -> DataFrame:
    p = with_payload(rows).select(
        *keep, *[json_field(_V, f"csv.{name}").alias(name) for name in ARTIST_LISTS])
    return explode_aligned(p, "artist_display_name", [c for c in ARTIST_LISTS if c != "artist_display_name"],
                           sep="|", keep=keep, position_col="artist_position")


def met_artist_credits(raw: DataFrame) -> DataFrame:
    """Artwork-to-artist bridge over the latest Bronze row of each object."""
    latest = dedup_by_key(raw, ["object_id"], [F.col("_extracted_at").desc_nulls_last(),
                                               F.col("_batch_id").desc_nulls_last(),
                                               F.col("raw_payload").desc_nulls_last()])
    credits = _met_artist_lists(latest, ["object_id"])
    return credits.select("object_id", "artist_position", *ARTIST_LISTS)


def met_artists(raw: DataFrame) -> DataFrame:
    """One row per (alpha sort, ULAN URL with null and '' equal): the latest credit.

    The winner has the greatest load time, then object id, then smallest position.
    ``artist_id`` hashes the kept alpha sort and ULAN URL.
    """
    credits = _met_artist_lists(raw, ["object_id", "_extracted_at"])
    latest = dedup_by_key(
        credits,
        [F.col("artist_alpha_sort"), F.coalesce(F.col("artist_ulan_url"), F.lit(""))],
        [F.col("_extracted_at").desc_nulls_last(), F.col("object_id").desc_nulls_last(),
         F.col("artist_position").asc()])
    return latest.select(
        surrogate_key("artist_alpha_sort", "artist_ulan_url").alias("artist_id"),
        "artist_display_name", "artist_alpha_sort", "artist_display_bio", "artist_nationality",
        "artist_begin_date", "artist_end_date", "artist_gender", "artist_role",
        "artist_ulan_url", "artist_wikidata_url", "_extracted_at")


def met_enrichment_status(control: DataFrame) -> DataFrame:
    """The ten control columns passed through."""
    return control.select(*CONTROL_COLUMNS)


def aic_artworks(raw: DataFrame) -> DataFrame:
    """Live artworks (``_is_deleted`` false) with typed payload fields.

    A missing or null title reads 'Untitled'; '' stays ''.
    """
    p = with_payload(raw.filter(F.col("_is_deleted") == F.lit(False)))
    return p.select(
        "artwork_id",
        F.coalesce(json_field(_V, "title"), F.lit("Untitled")).alias("title"),
        json_field(_V, "date_display").alias("date_display"),
        json_field(_V, "date_start", "bigint").alias("date_start"),
        json_field(_V, "date_end", "bigint").alias("date_end"),
        *[json_field(_V, f).alias(f) for f in (
            "medium_display", "dimensions", "artwork_type_title", "department_title",
            "place_of_origin", "credit_line", "main_reference_number")],
        json_field(_V, "fiscal_year", "bigint").alias("fiscal_year"),
        json_field(_V, "is_public_domain", "boolean").alias("is_public_domain"),
        json_field(_V, "is_boosted", "boolean").alias("is_boosted"),
        json_field(_V, "api_link").alias("api_link"),
        json_field(_V, "artist_id", "bigint").alias("artist_id"),
        json_field(_V, "artist_title").alias("artist_title"),
        json_field(_V, "thumbnail.width", "bigint").alias("thumbnail_width"),
        json_field(_V, "thumbnail.height", "bigint").alias("thumbnail_height"),
        json_field(_V, "thumbnail.alt_text").alias("thumbnail_alt_text"),
        "_extracted_at", "_source_system",
    )


def aic_artists(raw: DataFrame) -> DataFrame:
    """Every agent, typed, with a ULAN URL when ``ulan_id`` is a number above 0."""
    p = with_payload(raw)
    ulan = json_field(_V, "ulan_id", "bigint")
    return p.select(
        json_field(_V, "id", "bigint").alias("agent_id"),
        json_field(_V, "title").alias("title"),
        json_field(_V, "sort_title").alias("sort_title"),
        json_field(_V, "alt_titles", "array<string>").alias("alt_titles"),
        json_field(_V, "is_artist", "boolean").alias("is_artist"),
        json_field(_V, "birth_date", "bigint").alias("birth_date"),
        json_field(_V, "death_date", "bigint").alias("death_date"),
        json_field(_V, "description").alias("description"),
        ulan.alias("ulan_id"),
        F.when(ulan > 0, F.concat(F.lit(ULAN_URL_BASE), ulan.cast("string"))).alias("_ulan_url"),
        "_extracted_at",
    )


def aic_images(raw: DataFrame) -> DataFrame:
    """Image-service URLs of live artworks that have an ``image_id``: the primary at
    ordinal 1 and each non-blank alternate at its index + 2."""
    p = (with_payload(raw.filter(F.col("_is_deleted") == F.lit(False)))
         .select("artwork_id", "_extracted_at", "_source_system",
                 json_field(_V, "image_id").alias("image_id"),
                 json_field(_V, "alt_image_ids", "array<string>").alias("alt_ids"))
         .filter(F.col("image_id").isNotNull() & (F.col("image_id") != "")))

    def urls(idc):
        return [F.concat(F.lit(IIIF_BASE), idc, F.lit(IIIF_LARGE)).alias("image_url"),
                F.concat(F.lit(IIIF_BASE), idc, F.lit(IIIF_SMALL)).alias("image_url_small")]

    primary = p.select("artwork_id", F.col("image_id").alias("source_image_id"), *urls(F.col("image_id")),
                       F.lit("primary").alias("image_type"), F.lit(1).cast("bigint").alias("ordinal_position"),
                       "_extracted_at", "_source_system")
    alt = (p.select("artwork_id", "_extracted_at", "_source_system", F.posexplode("alt_ids").alias("idx", "alt"))
           .filter(F.col("alt").isNotNull() & (F.col("alt") != ""))
           .select("artwork_id", F.col("alt").alias("source_image_id"), *urls(F.col("alt")),
                   F.lit("additional").alias("image_type"), (F.col("idx") + 2).cast("bigint").alias("ordinal_position"),
                   "_extracted_at", "_source_system"))
    return primary.unionByName(alt)
