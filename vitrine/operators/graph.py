"""Connected components of an edge list in a logarithmic number of rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from vitrine.session import materialize


def _flipped(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("b").alias("a"), F.col("a").alias("b"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Every node hangs its larger neighbours on the smallest node it knows."""
    both = edges.unionByName(_flipped(edges))
    low = both.groupBy("a").agg(F.min("b").alias("low"))
    return (both.join(low, on="a").filter(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node hangs itself and its smaller neighbours on the smallest of them."""
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = (edges.join(low, on="a").filter(F.col("b") != F.col("low"))
             .select(F.col("b").alias("a"), F.col("low").alias("b")))
    return moved.unionByName(low.withColumnRenamed("low", "b")).distinct()


def _is_stars(edges: DataFrame) -> bool:
    """True when each node hangs on one centre and no centre hangs on another node."""
    roles = edges.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("leaf")),
        F.struct(F.col("b").alias("node"), F.lit(0).alias("leaf")))).alias("r")).select("r.*")
    unsettled = (roles.groupBy("node").agg(F.sum("leaf").alias("parents"), F.min("leaf").alias("kind"))
                 .filter((F.col("parents") > 1) | ((F.col("parents") == 1) & (F.col("kind") == 0))))
    return unsettled.isEmpty()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node on an edge; ``component`` is the smallest
    node label in its component.

    Alternates large-star and small-star steps, which halve the depth of every
    component, so a chain of n nodes needs about log n rounds rather than n. Each
    step is a grouped ``min``, which pre-aggregates per task, and a join that
    adaptive execution can split at a node with many edges. The edges are written
    after every round to cut the lineage. Self-loops and null ends form no link.
    """
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).dropna()
    stars = materialize(pairs.filter(F.col("a") != F.col("b"))
                        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "cc_edges")
    while not _is_stars(stars):
        stars = materialize(_small_star(_large_star(stars)), "cc_edges")
    centres = stars.select(F.col("b").alias("node")).distinct()
    return (stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(centres.withColumn("component", F.col("node"))))
