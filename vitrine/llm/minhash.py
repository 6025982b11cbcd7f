"""MinHash fingerprints of documents, how they change with an edit, and near copies by bands."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from vitrine.llm.buckets import bucket_links
from vitrine.llm.words import BLOCK_BYTES, mix, shingle_hashes, split_words, text_blocks
from vitrine.operators.graph import connected_components
from vitrine.session import materialize

SHINGLE_WORDS = 5
PERMUTATIONS = 128
BAND_ROWS = 4
_rng = np.random.default_rng(7)
MULTIPLIERS = _rng.integers(0, 1 << 31, PERMUTATIONS).astype(np.uint32) * np.uint32(2) + np.uint32(1)
SUMMANDS = _rng.integers(0, 1 << 32, PERMUTATIONS).astype(np.uint32)


def signatures(texts: list[bytes], size: int = SHINGLE_WORDS) -> np.ndarray:
    """One row per text: the least value of each universal hash ``a * x + b`` over its word shingles.

    A text without words has the greatest value everywhere."""
    words = split_words(texts)
    shingles = [shingle_hashes(words.hashes[lo:hi], size) for lo, hi in zip(words.offsets[:-1], words.offsets[1:])]
    out = np.full((len(texts), PERMUTATIONS), 0xFFFFFFFF, np.uint32)
    full = [i for i, s in enumerate(shingles) if len(s)]
    if full:
        values = (np.concatenate([shingles[i] for i in full]) >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum([0] + [len(shingles[i]) for i in full[:-1]])
        for k in range(PERMUTATIONS):
            out[full, k] = np.minimum.reduceat(values * MULTIPLIERS[k] + SUMMANDS[k], starts)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal hash minima, an estimate of the Jaccard similarity of the shingle sets."""
    return (a == b).mean(-1)


def _text(signature: np.ndarray) -> str:
    return (signature & 0xFFFF).astype(">u2").tobytes().hex()


def edited_fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """Fingerprints of every whole text and of the text whose second half is replaced.

    The last half of a text's characters gives way to the beginning of the document with
    the next higher doc_id, or of the first one after the last. Texts travel once, into
    doc_id ranges; the first document of each range also goes to the range before it.
    Null counts as empty; ``doc_id`` is unique; other columns are ignored. One document
    alone is its own neighbour; an empty table gives no rows.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select("doc_id")
    found = ids.agg(F.percentile_approx("doc_id", F.lit([i / ranges for i in range(1, ranges)] or [0.5]), 10000)).first()[0]
    cuts = np.unique(np.array(found or [0], np.int64))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = np.searchsorted(cuts, batch.column("doc_id").to_numpy(), "right").astype(np.int32)
            yield batch.append_column("part", pa.array(part))

    # the smallest doc_id of each range, one row per range, belongs behind the range before it as well
    firsts = [tuple(r) for r in ids.mapInArrow(place, "doc_id long, part int").groupBy("part").agg(
        F.min("doc_id").alias("doc_id")).orderBy("part").collect()]
    heads = np.array([doc_id for _, doc_id in firsts], np.int64)
    before = [part for part, _ in firsts[-1:] + firsts[:-1]]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in place(batches):
            rows = np.arange(batch.num_rows)
            ids = batch.column("doc_id").to_numpy()
            again = rows[np.isin(ids, heads)]
            part = np.concatenate([batch.column("part").to_numpy(),
                                   np.array([before[i] for i in np.searchsorted(heads, ids[again])], np.int32)])
            copy = np.concatenate([np.zeros(len(rows), np.int32), np.ones(len(again), np.int32)])
            taken = pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text")], ["doc_id", "text"]).take(
                pa.array(np.concatenate([rows, again])))
            yield taken.append_column("part", pa.array(part)).append_column("copy", pa.array(copy))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for first, texts in text_blocks(batch, limit=BLOCK_BYTES // 2):
                marks = signatures(texts, size)
                rows = zip(*(batch.column(c).slice(first, len(texts)).to_pylist() for c in ("doc_id", "part", "copy")), texts, marks)
                pairs = []
                for row in rows:
                    if last is not None and last[1] == row[1] and not last[2]:
                        pairs.append((last, row))
                    last = row
                if pairs:
                    yield _compared(pairs, size)

    dealt = docs.select("doc_id", "text").mapInArrow(deal, "doc_id long, text string, part int, copy int")
    return dealt.repartition(ranges, "part").sortWithinPartitions("part", "copy", "doc_id").mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")


def _compared(pairs: list[tuple], size: int) -> pa.RecordBatch:
    lengths, edited = [], []
    for (*_, text, _), (*_, following, _) in pairs:
        whole = text.decode()
        half = len(whole) // 2
        # a character has at most four bytes
        edited.append((whole[:len(whole) - half] + following[:4 * half].decode(errors="ignore")[:half]).encode())
        lengths.append(len(whole))
    own, other = np.stack([p[0][4] for p in pairs]), np.stack([p[1][4] for p in pairs])
    changed = signatures(edited, size)
    return pa.RecordBatch.from_pydict({
        "doc_id": [p[0][0] for p in pairs], "n_chars": lengths, "edited_sha256": [hashlib.sha256(t).hexdigest() for t in edited],
        "fingerprint": [_text(s) for s in own], "edited_fingerprint": [_text(s) for s in changed],
        "near_edited": likeness(own, changed), "near_next": likeness(own, other)})


def _shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    words = split_words(texts)
    return [np.unique(shingle_hashes(words.hashes[lo:hi], size)) for lo, hi in zip(words.offsets[:-1], words.offsets[1:])]


def near_copies(docs: DataFrame, threshold: float = 0.8, size: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, component_id)``: documents connected by shingle sets with a Jaccard similarity
    of ``threshold`` or more share the smallest doc_id among them.

    Texts with the same set count as one. Others are candidates when four minima in a row agree
    somewhere, which at 0.8 fails for one pair in twenty million, and their signatures are alike;
    the whole sets then decide. Null counts as empty; texts without words are copies of each
    other; an empty table gives no rows; other columns are ignored.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_blocks(batch):
                sets = [int(mix(s).sum(dtype=np.uint64)) for s in _shingle_sets(texts, size)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), pa.array(np.array(sets, np.uint64).view(np.int64)),
                     pa.array([(s & 0xFFFF).astype("<u2").tobytes() for s in signatures(texts, size)], pa.binary())],
                    ["doc_id", "shingles", "signature"])

    def alike(one: bytes, many: np.ndarray) -> np.ndarray:
        rows = np.frombuffer(b"".join(many), "<u2").reshape(len(many), PERMUTATIONS)
        # the estimate is off by 0.15 for one pair in 40,000
        return likeness(rows, np.frombuffer(one, "<u2")) >= threshold - 0.15

    def same(one: np.ndarray, many: np.ndarray) -> np.ndarray:
        common = np.array([len(np.intersect1d(one, x, assume_unique=True)) for x in many])
        return common >= threshold * (len(one) + np.array([len(x) for x in many]) - common)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_blocks(batch):
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(first, len(texts)) for c in ("key", "id")),
                     pa.array([s.view(np.int64) for s in _shingle_sets(texts, size)], pa.list_(pa.int64()))], ["key", "id", "item"])

    marks = materialize(docs.select("doc_id", "text").mapInArrow(mark, "doc_id long, shingles long, signature binary"), "signatures")
    distinct = materialize(marks.groupBy("shingles").agg(
        F.min("doc_id").alias("id"), F.min("signature").alias("item")), "distinct_signatures")
    width = 2 * BAND_ROWS
    bands = F.transform(F.sequence(F.lit(0), F.lit(PERMUTATIONS // BAND_ROWS - 1)),
                        lambda band: F.xxhash64(band, F.col("item").substr(band * width + 1, F.lit(width))))
    likely = connected_components(bucket_links(distinct.select(F.explode(bands).alias("key"), "id", "item").distinct(), alike))
    texts = docs.select("doc_id", "text").join(likely.withColumnRenamed("node", "doc_id"), "doc_id").select(
        F.col("component").alias("key"), F.col("doc_id").alias("id"), "text")
    found = bucket_links(materialize(texts.mapInArrow(sets, "key long, id long, item array<long>"), "shingle_sets"), same)
    named = distinct.join(connected_components(found).withColumnRenamed("node", "id"), "id", "left").select(
        "shingles", F.coalesce("component", "id").alias("component_id"))
    return marks.join(named, "shingles").select("doc_id", "component_id")
