"""Mix sources to target weights, exactly and without a global shuffle of the texts.

Each source gets a target number of words.  Its documents are cut into blocks of
``BLOCK_WORDS`` words, the blocks are put in a permuted order, and the mix takes the
first blocks of that order until the target is reached, starting over when a source
is repeated; the last block is cut at the exact word.  How many of a source's blocks go
to each output shard follows from a splitting tree: a node's block counts per source
are divided between its two halves by a multivariate hypergeometric draw, which gives
the same distribution as shuffling all blocks together and cutting the result into
equal shards.  Only column expressions are used, and only counts travel until the
texts are cut.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

from vitrine.llm.words import WORD
from vitrine.session import materialize

BLOCK_WORDS = 1000
SHARD_LEVELS = 4
BUCKET_BLOCKS = 5000


def document_sizes(docs: DataFrame) -> DataFrame:
    """``(doc_id, source, size)``: the number of words of every text, 0 for null."""
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                   max_repeats: int = 2) -> DataFrame:
    """``(source_no, source, source_size, target)`` in code-point order, null last.

    The sources take ``weights`` in turn and share ``share`` times all words by weight.
    None gets more than ``max_repeats`` times its own words; what is over goes to the
    others by weight. The table has one row per source.
    """
    every = Window.partitionBy(F.lit(0))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    rows = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).select(
        "source", "source_size",
        (F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1).alias("source_no"),
        (F.sum("source_size").over(every) * share).alias("total"))
    rows = rows.withColumn("weight", F.get(cycle, F.col("source_no") % len(weights))).withColumn(
        "most", F.col("source_size") * float(max_repeats))
    # words per unit of weight if all sources that fill up earlier get their most; it peaks where filling up ends
    before = every.orderBy(F.col("most") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    rate = (F.col("total") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    return rows.withColumn("rate", rate).select(
        "source_no", "source", "source_size",
        F.least("most", F.col("weight") * F.max("rate").over(every)).alias("target"))


def with_targets(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``sizes`` with the number, size and target of each document's source; null is a source."""
    return sizes.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")


def _uniform(*parts: Column) -> Column:
    return F.xxhash64(*parts).bitwiseAND((1 << 53) - 1) / F.lit(float(1 << 53))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def _hypergeometric(total: Column, marked: Column, drawn: Column, u: Column) -> Column:
    """How many of ``drawn`` items out of ``total`` are among the ``marked`` ones, by inversion.

    Only counts within ten standard deviations are visited; the rest weighs less than
    a double can tell.
    """
    share = marked / F.greatest(total, F.lit(1))
    reach = 10 * F.sqrt(drawn * share * (1 - share)) + 2
    case = F.struct(
        F.greatest(F.lit(0), drawn - (total - marked), F.floor(drawn * share - reach)).cast("long").alias("low"),
        F.least(drawn, marked, F.ceil(drawn * share + reach)).cast("long").alias("high"),
        marked.alias("marked"), drawn.alias("drawn"), (total - marked - drawn).alias("other"), u.alias("u"))

    def search(c: Column) -> Column:
        def following(k: Column, weight: Column) -> Column:
            return weight * (c["marked"] - k) * (c["drawn"] - k) / ((k + 1) * (c["other"] + k + 1))

        counts = F.sequence(c["low"], c["high"])
        start = F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("sum"))
        mass = F.aggregate(counts, start, lambda s, k: F.struct(
            following(k, s["weight"]).alias("weight"), (s["sum"] + s["weight"]).alias("sum")))["sum"]
        # the first count whose cumulative weight exceeds the given share of all weight
        return _let(c["u"] * mass, lambda at: F.aggregate(
            counts, F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("sum"), c["low"].alias("k")),
            lambda s, k: F.struct(
                following(k, s["weight"]).alias("weight"), (s["sum"] + s["weight"]).alias("sum"),
                F.when(s["sum"] + s["weight"] <= at, F.least(k + 1, c["high"])).otherwise(s["k"]).alias("k")))["k"])

    return _let(case, search)


def shard_quotas(blocks: DataFrame, levels: int = SHARD_LEVELS, seed: int = 0) -> DataFrame:
    """``(source_no, ends)`` from ``(source_no, blocks)``: where in a source's block order each
    of the 2**levels shards ends."""
    nodes = blocks.groupBy().agg(F.array_sort(F.collect_list(F.struct("source_no", "blocks"))).alias("s")).select(
        F.lit(0).alias("shard"), F.col("s.source_no").alias("source_no"), F.col("s.blocks").alias("quota"))
    for level in range(levels):
        total = F.aggregate("quota", F.lit(0).cast("long"), lambda a, x: a + x)
        start = F.struct(F.array().cast("array<bigint>").alias("left"), total.alias("rest"),
                         F.floor((total + F.col("shard") % 2) / 2).cast("long").alias("need"))

        def draw(s: Column, marked: Column) -> Column:
            u = _uniform(F.lit(seed), F.lit(level), F.col("shard"), F.size(s["left"]))
            return _let(_hypergeometric(s["rest"], marked, s["need"], u), lambda k: F.struct(
                F.array_append(s["left"], k).alias("left"), (s["rest"] - marked).alias("rest"),
                (s["need"] - k).alias("need")))

        halves = nodes.withColumn("left", F.aggregate("quota", start, draw)["left"])
        nodes = halves.select("source_no", F.posexplode(F.array(
            "left", F.zip_with("quota", "left", lambda q, x: q - x))).alias("side", "quota"), "shard").select(
            (F.col("shard") * 2 + F.col("side")).alias("shard"), "source_no", "quota")
    each = nodes.select("shard", F.explode(F.arrays_zip("source_no", "quota")).alias("x")).select("shard", "x.*")
    ends = F.sum("quota").over(Window.partitionBy("source_no").orderBy("shard"))
    return (each.withColumn("end", ends).groupBy("source_no")
            .agg(F.array_sort(F.collect_list(F.struct("shard", "end"))).alias("e"))
            .select("source_no", F.col("e.end").alias("ends")))


def draw_blocks(sizes: DataFrame, targets: DataFrame, max_repeats: int = 2, levels: int = SHARD_LEVELS,
                seed: int = 0) -> DataFrame:
    """The blocks that the mix takes: ``(doc_id, block, repeat, words, shard)``.

    A source's running word count comes from totals of hashed buckets of about
    ``BUCKET_BLOCKS`` blocks, so no task holds a whole source.
    """
    numbered = with_targets(sizes.filter("size > 0"), targets)
    blocks = numbered.select("doc_id", "source_no", "source_size", "target", "size", F.explode(F.sequence(
        F.lit(0), F.floor((F.col("size") - 1) / BLOCK_WORDS).cast("int"))).alias("block")).withColumn(
        "words", F.least(F.lit(BLOCK_WORDS), F.col("size") - F.col("block") * BLOCK_WORDS)).withColumn(
        "place", F.xxhash64(F.lit(seed), "doc_id", "block")).drop("size")
    buckets = 1 + (blocks.count() // BUCKET_BLOCKS)
    blocks = blocks.withColumn("bucket", F.pmod("place", F.lit(buckets)))
    totals = blocks.groupBy("source_no", "bucket").agg(F.sum("words").alias("w"), F.count("*").alias("n"))
    run = Window.partitionBy("source_no").orderBy("bucket")
    totals = totals.select("source_no", "bucket", (F.sum("w").over(run) - F.col("w")).alias("words_before"),
                           (F.sum("n").over(run) - F.col("n")).alias("blocks_before"),
                           F.sum("n").over(Window.partitionBy("source_no")).alias("source_blocks"))
    inside = Window.partitionBy("source_no", "bucket").orderBy("place", "doc_id", "block")
    placed = blocks.join(totals, ["source_no", "bucket"]).withColumns({
        "start": F.col("words_before") + F.sum("words").over(inside) - F.col("words"),
        "rank": F.col("blocks_before") + F.row_number().over(inside) - 1})
    wanted = F.round("target") - F.col("repeat") * F.col("source_size") - F.col("start")
    taken = placed.withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1)))).select(
        "doc_id", "block", "repeat", "source_no", F.least("words", wanted).cast("long").alias("words"),
        (F.col("rank") + F.col("repeat") * F.col("source_blocks")).alias("rank")).filter("words > 0")
    taken = materialize(taken, "mix_blocks")
    ends = shard_quotas(taken.groupBy("source_no").agg(F.count("*").alias("blocks")), levels, seed)
    shard = F.aggregate("ends", F.lit(0), lambda n, end: n + (end <= F.col("rank")).cast("int"))
    return taken.join(ends, "source_no").select("doc_id", "block", "repeat", "words", shard.alias("shard"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, max_repeats: int = 2,
                levels: int = SHARD_LEVELS, seed: int = 0) -> DataFrame:
    """The mixed corpus: one row per block with ``shard``, ``position``, ``doc_id``, ``source``,
    ``block``, ``repeat``, ``words`` and ``text``, shuffled within each shard.

    Joining a document's blocks in order gives its text back, but for white space at its
    end. Texts that are null or hold no word are never drawn; an empty table gives an
    empty mix; null is a source like any other; further columns of ``docs`` are ignored.
    The same input and seed always give the same mix.
    """
    sizes = materialize(document_sizes(docs), "mix_sizes")
    drawn = draw_blocks(sizes, source_targets(sizes, weights, share, max_repeats), max_repeats, levels, seed)
    # white space before the first word belongs to it, any other to the word before
    tokens = F.regexp_extract_all("text", F.lit(rf"(?:^[\x20\x09-\x0D]+)?{WORD}[\x20\x09-\x0D]*"), F.lit(0))
    text = F.array_join(F.slice("tokens", F.col("block") * BLOCK_WORDS + 1, F.col("words").cast("int")), "")
    per_document = drawn.groupBy("doc_id").agg(F.collect_list(F.struct("shard", "block", "repeat", "words")).alias("taken"))
    cut = (docs.select("doc_id", "source", "text").join(per_document, "doc_id")
           .select("doc_id", "source", tokens.alias("tokens"), F.explode("taken").alias("b"))
           .select("b.shard", F.xxhash64(F.lit(seed), "doc_id", "b.block", "b.repeat").alias("position"),
                   "doc_id", "source", "b.block", "b.repeat", "b.words", "tokens")
           .withColumn("text", text).drop("tokens"))
    return cut.repartition(1 << levels, "shard").sortWithinPartitions("shard", "position", "doc_id", "block", "repeat")
