"""Links between rows that share a bucket key, without emitting every pair.

Near-duplicate searches give each item several keys so that similar items share at
least one.  A bucket of two items is one candidate pair, which Spark checks itself.
A larger bucket is searched inside a task: starting from one item, the items near
it are taken out of the bucket and searched from in turn.  Each item is compared
with everything not yet reached, so no connection is missed, yet a bucket of near
copies costs little more than one comparison per item and gives at most one link
per item.  Buckets beyond ``BLOCK`` items are dealt out as pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from vitrine.session import materialize

BLOCK = 2000
Near = Callable[[object, np.ndarray], np.ndarray]


def spanning_links(ids: np.ndarray, items: np.ndarray, near: Near) -> list[tuple[int, int]]:
    """Links that connect the items exactly as all near pairs would."""
    left, links, queue = np.arange(len(ids)), [], []
    while len(left):
        if not queue:
            queue, left = [left[0]], left[1:]
            continue
        at = queue.pop()
        hit = near(items[at], items[left])
        links += [(ids[at], ids[i]) for i in left[hit]]
        queue += list(left[hit])
        left = left[~hit]
    return links


def near_groups(ids: np.ndarray, items: np.ndarray, near: Near) -> list[list[int]]:
    """The sorted ids of each group that near pairs connect; an item without a near one is in none."""
    groups, group_of = {}, {}
    for src, dst in spanning_links(ids, items, near):  # each source is the first of its group or was reached before
        group_of[dst] = group_of.setdefault(src, src)
        groups.setdefault(group_of[src], [src]).append(dst)
    return [sorted(g) for g in groups.values()]


def bucket_links(keyed: DataFrame, near: Near, near_pair: Callable[[F.Column, F.Column], F.Column] | None = None) -> DataFrame:
    """``(src, dst)`` links from rows ``(key, id, item)`` with distinct (key, id).

    ``near`` tests one item against an array of items. ``near_pair`` may state the same test
    as a column expression, the same for either order, which then decides buckets of two.
    """
    # in a bucket of two, the least and greatest values are those of both rows
    ends = [F.min("id").alias("low_id"), F.max("id").alias("high_id"),
            F.min("item").alias("low_item"), F.max("item").alias("high_item")] if near_pair else []
    shared = keyed.groupBy("key").agg(F.count("*").alias("n"), *ends).filter("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    # Spark takes the keyed rows for as small as the table they are made from and would send all of them to the driver
    large = (keyed.hint("merge").join(shared.filter("n > 2" if near_pair else "n > 1").select("key", blocks.alias("blocks")), "key")
             .withColumn("own", own).withColumn("other", other)
             # one block is searched alone; of several, each is searched together with each other one
             .filter("blocks = 1 or own != other")
             .select("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "id", "item"))
    found = _search(large, ["key", "low", "high"], near)
    if near_pair:
        pairs = shared.filter("n = 2").filter(near_pair(F.col("low_item"), F.col("high_item")))
        found = found.unionByName(pairs.select(F.col("low_id").alias("src"), F.col("high_id").alias("dst")))
    return found.distinct()


def group_links(grouped: DataFrame, near: Near, prepare: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``(src, dst)`` links within groups that one task can hold, from rows ``(key, id, item)``, which are
    shuffled once. ``prepare`` turns the items of a group into what ``near`` compares."""
    return _search(grouped.select("key", "id", "item"), ["key"], near, prepare).distinct()


def _search(rows: DataFrame, keys: list[str], near: Near, prepare: Callable[[np.ndarray], np.ndarray] = lambda items: items) -> DataFrame:
    kind = rows.schema["id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, items in _groups(batches, len(keys)):
            found = spanning_links(ids, prepare(items), near)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["src", "dst"])

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(search, f"src {kind}, dst {kind}")


def bucket_groups(keyed: DataFrame, near: Near) -> DataFrame:
    """``ids``, sorted, of every group that near pairs connect within one bucket (or two blocks of a
    large one), from rows ``(key int, id long, item long)`` with distinct (key, id). For tests that also
    let unlike items pass: these groups stay as small as their buckets, while links of all buckets would
    join into ever larger ones. ``near`` must also compare two arrays item by item.

    The rows are shuffled once. A bucket beyond ``BLOCK`` items leaves its task in blocks, whose pairs
    are dealt out to all tasks.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, dealt, block = [np.zeros(0, t) for t in (np.int32, np.int64, np.int64)], None, 0
        for batch in chain(batches, [None]):
            if batch is not None:
                held = [np.concatenate([h, batch.column(c).to_numpy()]) for h, c in zip(held, ("key", "id", "item"))]
            key, ids, items = held
            start = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
            end = np.append(start[1:], len(key))[:len(start)]
            rows = []
            for lo, hi in zip(*(x[(end - start > BLOCK) | (key[start] == dealt)].tolist() for x in (start, end))):
                dealt = int(key[lo])
                for at in range(lo, hi, BLOCK):
                    rows.append((ids[at:min(at + BLOCK, hi)], dealt, block, items[at:min(at + BLOCK, hi)]))
                    block += 1
            # the last bucket may go on in the next batch
            rest = len(key) if batch is None or not len(key) or key[-1] == dealt else start[-1]
            size = np.where((end <= rest) & (end - start <= BLOCK) & (key[start] != dealt), end - start, 0)
            two = start[size == 2]
            two = two[near(items[two], items[two + 1])]
            groups = np.sort(np.stack([ids[two], ids[two + 1]], 1), axis=1).tolist()
            for lo, hi in zip(start[size > 2].tolist(), end[size > 2].tolist()):
                groups += near_groups(ids[lo:hi], items[lo:hi], near)
            rows += [(g, None, None, None) for g in groups]
            held = [h[rest:] for h in held]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (longs, pa.int32(), pa.int32(), longs))],
                                                 ["ids", "key", "block", "items"])

    def search_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, items = (batch.column(c)[row].values.to_numpy() for c in ("ids", "items"))
                yield pa.RecordBatch.from_arrays([pa.array(near_groups(ids, items, near), longs)], ["ids"])

    longs = pa.list_(pa.int64())
    found = materialize(keyed.select("key", "id", "item").repartition("key").sortWithinPartitions("key").mapInArrow(
        search, "ids array<long>, key int, block int, items array<long>"), "bucket_groups")
    low, high = (found.filter("key is not null").alias(side) for side in ("low", "high"))
    pairs = low.join(high, F.expr("low.key = high.key and low.block < high.block")).select(
        "low.key", F.col("low.block").alias("a"), F.col("high.block").alias("b"),
        F.concat("low.ids", "high.ids").alias("ids"), F.concat("low.items", "high.items").alias("items"))
    return found.filter("key is null").select("ids").unionByName(
        pairs.repartition("key", "a", "b").select("ids", "items").mapInArrow(search_pairs, "ids array<long>")).distinct()


def broadcast_if_small(df: DataFrame, rows: int = 500_000) -> DataFrame:
    """``df`` marked for broadcasting if it has at most ``rows`` rows; meant for written, narrow tables."""
    return F.broadcast(df) if df.count() <= rows else df


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids, items) of each run of rows with equal values in the first ``keys`` columns, across batch borders."""
    kept, key = [], None
    for batch in batches:
        marks = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in range(keys)], 1)
        ids, items = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "item"))
        cuts = np.flatnonzero((marks[1:] != marks[:-1]).any(1)) + 1
        for lo, hi in zip([0, *cuts], [*cuts, len(ids)]):
            if hi > lo:
                if kept and tuple(marks[lo]) != key:
                    yield np.concatenate([k[0] for k in kept]), np.concatenate([k[1] for k in kept])
                    kept = []
                key = tuple(marks[lo])
                kept.append((ids[lo:hi], items[lo:hi]))
    if kept:
        yield np.concatenate([k[0] for k in kept]), np.concatenate([k[1] for k in kept])
