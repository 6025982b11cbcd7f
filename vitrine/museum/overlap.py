"""How far the artist pools of the two sources overlap, by authority id and by name.

The CSV side reads the CSV fields of every enriched-object payload; the JSON side
reads agent payloads. Each side is reduced to a distinct set before the join, so
repeated names (an anonymous maker credited on many works) never fan out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from vitrine.functions.payload import json_field
from vitrine.functions.text import upper_simple
from vitrine.operators.profile import percent
from vitrine.operators.rank import top_k

_V = "__payload"


def _met(met_raw: DataFrame) -> DataFrame:
    p = met_raw.withColumn(_V, F.try_parse_json("raw_payload"))
    return p.select(*[json_field(_V, f"csv.{c}").alias(c) for c in (
        "artist_alpha_sort", "artist_ulan_url", "artist_begin_date")])


def _aic(agents_raw: DataFrame) -> DataFrame:
    p = agents_raw.withColumn(_V, F.try_parse_json("raw_payload"))
    return p.select(json_field(_V, "is_artist", "boolean").alias("is_artist"),
                    json_field(_V, "sort_title").alias("sort_title"),
                    json_field(_V, "ulan_id", "bigint").alias("ulan_id"),
                    json_field(_V, "birth_date", "bigint").alias("birth_date"),
                    json_field(_V, "death_date", "bigint").alias("death_date"))


def norm_name(c) -> F.Column:
    """Upper-cased, space-trimmed name for exact cross-source comparison."""
    return upper_simple(F.trim(c))


def first_token(c) -> F.Column:
    return F.trim(F.split_part(c, F.lit("|"), F.lit(1)))


def met_names(met_raw: DataFrame) -> DataFrame:
    return (_met(met_raw).filter(F.col("artist_alpha_sort").isNotNull())
            .select(upper_simple(first_token(F.col("artist_alpha_sort"))).alias("name")).distinct())


def aic_names(agents_raw: DataFrame) -> DataFrame:
    return (_aic(agents_raw).filter((F.col("is_artist") == F.lit(True)) & F.col("sort_title").isNotNull())
            .select(norm_name(F.col("sort_title")).alias("name")).distinct())


def overlap_by_authority(met_raw: DataFrame, agents_raw: DataFrame) -> DataFrame:
    """Distinct ULAN ids present in both sources. The CSV side takes the text after
    the last '/' of the whole field, so the last listed artist's id."""
    url = F.col("artist_ulan_url")
    met = (_met(met_raw).filter(url.isNotNull() & (url != ""))
           .select(F.nullif(F.substring_index(url, "/", -1), F.lit("")).alias("ulan"))
           .filter(F.col("ulan").isNotNull()).distinct())
    aic = (_aic(agents_raw).filter(F.col("ulan_id") > 0)
           .select(F.col("ulan_id").cast("string").alias("ulan")).distinct())
    return met.join(aic, on="ulan", how="inner").agg(F.count(F.lit(1)).alias("shared_ulan_count"))


def overlap_by_name(met_raw: DataFrame, agents_raw: DataFrame) -> DataFrame:
    """Distinct names shared: first credited CSV artist against JSON artists."""
    return (met_names(met_raw).join(aic_names(agents_raw), on="name", how="inner")
            .agg(F.count(F.lit(1)).alias("exact_name_matches")))


def overlap_by_name_birth(met_raw: DataFrame, agents_raw: DataFrame) -> DataFrame:
    """Matching (name, birth year text) pairs across the two sources."""
    met = (_met(met_raw).filter(F.col("artist_alpha_sort").isNotNull() & F.col("artist_begin_date").isNotNull())
           .select(upper_simple(first_token(F.col("artist_alpha_sort"))).alias("name"),
                   first_token(F.col("artist_begin_date")).alias("birth")).distinct())
    aic = (_aic(agents_raw).filter((F.col("is_artist") == F.lit(True)) & F.col("sort_title").isNotNull()
                                   & F.col("birth_date").isNotNull())
           .select(norm_name(F.col("sort_title")).alias("name"), F.col("birth_date").cast("string").alias("birth"))
           .distinct())
    return met.join(aic, on=["name", "birth"], how="inner").agg(F.count(F.lit(1)).alias("name_plus_birth_matches"))


def overlap_candidates(met_raw: DataFrame, agents_raw: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` name matches with both sides' life years, for manual review."""
    aic = (_aic(agents_raw).filter((F.col("is_artist") == F.lit(True)) & F.col("sort_title").isNotNull())
           .select(norm_name(F.col("sort_title")).alias("name"), F.col("birth_date").cast("string").alias("aic_birth"),
                   F.col("death_date").cast("string").alias("aic_death")).distinct())
    met = (_met(met_raw).filter(F.col("artist_alpha_sort").isNotNull())
           .select(upper_simple(first_token(F.col("artist_alpha_sort"))).alias("name"),
                   first_token(F.col("artist_begin_date")).alias("met_birth")).distinct())
    pairs = aic.join(met, on="name", how="inner").select(
        F.col("name").alias("aic_sort_title"), F.col("name").alias("met_alpha_sort"), "aic_birth", "met_birth",
        "aic_death")
    ranked = top_k(pairs, [F.col(c).asc_nulls_first() for c in ("aic_sort_title", "aic_birth", "aic_death",
                                                                  "met_birth")], n)
    return ranked.select("rank", "aic_sort_title", "met_alpha_sort", "aic_birth", "met_birth", "aic_death")


def overlap_summary(met_raw: DataFrame, agents_raw: DataFrame) -> DataFrame:
    """Pool sizes, shared names and the shared share of each pool (1 decimal)."""
    met = met_names(met_raw).withColumn("__met", F.lit(True))
    aic = aic_names(agents_raw).withColumn("__aic", F.lit(True))
    j = met.join(aic, on="name", how="full")
    return j.agg(F.count_if(F.col("__met").isNotNull()).alias("met_distinct_artists"),
                 F.count_if(F.col("__aic").isNotNull()).alias("aic_distinct_artists"),
                 F.count_if(F.col("__met").isNotNull() & F.col("__aic").isNotNull()).alias("name_overlap")).select(
        "met_distinct_artists", "aic_distinct_artists", "name_overlap",
        percent(F.col("name_overlap"), F.col("met_distinct_artists"), 1).alias("overlap_pct_of_met"),
        percent(F.col("name_overlap"), F.col("aic_distinct_artists"), 1).alias("overlap_pct_of_aic"))


# Reference SQL (DuckDB dialect) over the raw tables registered as views.

OVERLAP_BY_NAME_SQL = """
WITH met AS (SELECT DISTINCT upper(trim(split_part(json_extract_string(raw_payload, '$.csv.artist_alpha_sort'), '|', 1)))
               AS name FROM met_objects_raw
             WHERE json_extract_string(raw_payload, '$.csv.artist_alpha_sort') IS NOT NULL),
     aic AS (SELECT DISTINCT upper(trim(json_extract_string(raw_payload, '$.sort_title'))) AS name FROM aic_agents_raw
             WHERE TRY_CAST(json_extract(raw_payload, '$.is_artist') AS BOOLEAN)
               AND json_extract_string(raw_payload, '$.sort_title') IS NOT NULL)
SELECT COUNT(*)::BIGINT AS exact_name_matches FROM met JOIN aic USING (name)
"""
