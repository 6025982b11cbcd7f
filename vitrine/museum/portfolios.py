"""What each artist has in both museums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from vitrine.museum.fields import AIC, MET


def agent_label(agent_id: Column) -> Column:
    return F.concat(F.lit("aic:"), agent_id.cast("string"))


def artist_portfolios(dim_artists: DataFrame, aic_artists: DataFrame, clusters: DataFrame, dim_artworks: DataFrame,
                      aic_artworks: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per artist with works: names, works per museum, open-access works and active years.

    Artist records that ``clusters`` links are one artist. A work has one artist record and a record one
    artist, so no work counts twice. Works are counted per artist in every task before they are
    shuffled, which keeps an anonymous maker of many works cheap.
    """
    records = dim_artists.filter(F.col("source_system") == MET).select(
        F.col("artist_id").alias("label"), F.col("artist_display_name").alias("name")).unionByName(
        aic_artists.filter("is_artist").select(agent_label(F.col("agent_id")).alias("label"), F.col("title").alias("name")))
    is_agent = F.col("source_system") == AIC
    linked = clusters.select(F.when(is_agent, agent_label(F.col("source_artist_id"))).otherwise(F.col("source_artist_id")).alias("label"),
                             F.col("canonical_artist_id").alias("cluster"))
    records = records.join(linked, "label", "left").withColumn("cluster", F.coalesce("cluster", "label"))
    artists = records.groupBy("cluster").agg(F.min("label").alias("artist_key"), F.array_sort(F.collect_set("name")).alias("names"))
    agents = aic_artworks.select(F.col("artwork_id").alias("source_object_id"), F.lit(AIC).alias("source_system"),
                                 agent_label(F.col("artist_id")).alias("agent"))
    works = (dim_artworks.select("artwork_id", "source_object_id", "source_system", "artist_id", "object_begin_date", "object_end_date")
             .join(agents, ["source_object_id", "source_system"], "left")
             .join(catalog.select("artwork_id", F.lit(1).alias("open")), "artwork_id", "left")
             .withColumn("label", F.when(is_agent, F.col("agent")).otherwise(F.col("artist_id"))))
    held = works.join(records.select("label", "cluster"), "label").groupBy("cluster").agg(
        F.count_if(~is_agent).alias("met_works"), F.count_if(is_agent).alias("aic_works"), F.count("open").alias("open_works"),
        F.min("object_begin_date").alias("first_year"), F.max("object_end_date").alias("last_year"))
    return held.join(artists, "cluster").select("artist_key", "names", "met_works", "aic_works", "open_works", "first_year", "last_year")
