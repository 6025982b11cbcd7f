from datetime import datetime

import pytest
from pyspark.sql import functions as F
from vitrine.museum.fields import CSV_FIELDS
from vitrine.museum.gold import GOLD_CONTRACTS
from vitrine.plans import loads

NOW = datetime(2026, 6, 20)


def _artists(spark, names):
    schema = GOLD_CONTRACTS["dim_artists"][0]
    given = {"artist_id": "id", "artist_display_name": "name", "artist_alpha_sort": "name"}
    rows = spark.createDataFrame([(str(i), n) for i, n in enumerate(names)], "id string, name string")
    other = {"source_system": F.lit("a"), "_loaded_at": F.lit("2026-01-01 00:00:00")}
    return rows.select(*[(F.col(given[f.name]) if f.name in given else other.get(f.name, F.lit(None)))
                         .cast(f.dataType).alias(f.name) for f in schema.fields])


def _lines(spark, rows):
    given = spark.createDataFrame(rows, "source_file string, line_no long, object_id string, title string")
    return given.select("source_file", "line_no", "object_id",
                        *[F.col("title") if c == "title" else F.lit(None).cast("string").alias(c) for c in CSV_FIELDS])


def test_append_to_the_bronze_table_returns_the_table(spark, small, tmp_path):
    location = str(tmp_path / "agents")
    spark.read.parquet(f"{small}/aic_agents_raw.parquet").write.parquet(location)
    old = spark.read.parquet(location).count()
    apart = loads.bronze_append(spark, small).count()
    got = loads.bronze_append(spark, small, location=location)
    assert got.count() == spark.read.parquet(location).count() == apart > old
