"""Numbering and components on inputs of many partitions and long chains."""

from pyspark.sql import functions as F

from vitrine.operators.graph import connected_components
from vitrine.operators.rank import global_rank


def test_rank_of_wide_rows_is_complete_when_partitions_coalesce(spark):
    n = 400_000
    df = spark.range(0, n, 1, 40).select(
        F.xxhash64("id").alias("key"), "id", F.sha2(F.col("id").cast("string"), 512).alias("filler"))
    ranked = global_rank(df, [F.col("key"), F.col("id")])
    got = ranked.agg(F.count("*"), F.countDistinct("rank"), F.min("rank"), F.max("rank"), F.countDistinct("id")).first()
    assert tuple(got) == (n, n, 1, n, n)
    sample = {r["id"]: r["rank"] for r in ranked.filter("id % 100000 = 7").collect()}
    for i, rank in sample.items():
        below = df.join(df.filter(F.col("id") == i).select(F.col("key").alias("k")), F.col("key") <= F.col("k")).count()
        assert below == rank


def test_long_chain_is_one_component(spark):
    chain = spark.range(1, 700).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    extra = spark.createDataFrame([(2000, 2001), (2001, 2002), (2002, 2000), (3000, 3000), (None, 5)], "src long, dst long")
    got = {r["node"]: r["component"] for r in connected_components(chain.unionByName(extra)).collect()}
    assert got == {**{i: 1 for i in range(1, 701)}, 2000: 2000, 2001: 2000, 2002: 2000}
