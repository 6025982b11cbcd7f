"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A document's 64-bit fingerprint holds, per bit, the majority over the XXH64 hashes of
its word shingles.  Two documents are linked when at most three bits differ.  To find
such pairs without comparing all, a fingerprint is cut into three segments of 22, 21
and 21 bits, each padded to a 24-bit word of the extended Golay code.  Every 24-bit
word lies within distance 4 of one codeword or of six; two words that differ in one
bit always have one of those codewords in common.  Up to three errors over three
segments leave two cases: no segment has more than one error, so all three share a
codeword; or one segment has two or more, so of the others one is untouched and one
has at most one error.  Both cases give keys of 33 and 36 bits that the pair shares.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from vitrine.llm.buckets import bucket_links
from vitrine.llm.words import split_words, text_blocks
from vitrine.operators.graph import connected_components
from vitrine.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Generator polynomial of the binary Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _remainder(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - 11)
    return word


def _syndrome_rows() -> np.ndarray:
    """Syndrome of each single bit of a 24-bit word; bit 23 is the overall parity."""
    return np.array([_remainder(1 << b) << 1 | 1 for b in range(23)] + [1], np.int64)


def _covers() -> tuple[np.ndarray, np.ndarray]:
    """Per syndrome: the error patterns of weight up to 4 that lead to a codeword, and how many."""
    rows = _syndrome_rows()
    patterns = [[] for _ in range(4096)]
    for weight in range(5):
        for bits in combinations(range(24), weight):
            s = int(np.bitwise_xor.reduce(rows[list(bits)])) if bits else 0
            if weight < 4 or not patterns[s] or patterns[s][0].bit_count() == 4:
                patterns[s].append(sum(1 << b for b in bits))
    table = np.zeros((4096, 6), np.int64)
    for s, found in enumerate(patterns):
        table[s, :len(found)] = found
    return table, np.array([len(p) for p in patterns])


ROWS, (COVERS, COVER_SIZES) = _syndrome_rows(), _covers()


def codewords(segment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 12 message bits of each codeword within distance 4 (n x 6, unused columns -1), and their number."""
    syndrome = np.zeros(len(segment), np.int64)
    for b in range(24):
        syndrome ^= np.where(segment >> b & 1, ROWS[b], 0)
    n = COVER_SIZES[syndrome]
    near = (segment[:, None] ^ COVERS[syndrome]) >> 11 & 0xFFF
    return np.where(np.arange(6) < n[:, None], near, -1), n


def golay_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) for every key of every 64-bit fingerprint; no row repeats a key."""
    bits = fingerprints.view(np.uint64)
    parts = [(bits >> np.uint64(at) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in SEGMENTS]
    near = [codewords(p)[0] for p in parts]
    rows, keys = [], []
    for i, j in permutations(range(3), 2):
        row, col = np.nonzero(near[j] >= 0)
        rows.append(row)
        keys.append((1 + i * 3 + j) << 48 | parts[i][row] << 12 | near[j][row, col])
    some = [x[:, :, None, None] for x in near[:1]] + [near[1][:, None, :, None], near[2][:, None, None, :]]
    row, a, b, c = np.nonzero((some[0] >= 0) & (some[1] >= 0) & (some[2] >= 0))
    rows.append(row)
    keys.append(near[0][row, a] << 24 | near[1][row, b] << 12 | near[2][row, c])
    return np.concatenate(rows), np.concatenate(keys)


def fingerprint(words: list[bytes], size: int = SHINGLE_WORDS) -> int:
    """SimHash of one text's words: a bit is set when over half the shingle hashes set it."""
    n = max(1, len(words) - size + 1)
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        hashes = np.fromiter((digest(b" ".join(words[i:i + size]), SEED) for i in range(at, min(n, at + (1 << 16)))),
                             "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` of every whole text; a text without words has fingerprint 0."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for _, texts in text_blocks(batch):
                block = split_words(texts)
                for lo, hi in zip(block.offsets[:-1], block.offsets[1:]):
                    words = [block.data[s:e] for s, e in zip(block.start[lo:hi].tolist(), block.end[lo:hi].tolist())]
                    out.append(fingerprint(words, size))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(out, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(compute, "doc_id long, fingerprint long")


def _near(one: int, many: np.ndarray) -> np.ndarray:
    return np.bitwise_count(many ^ one) <= MAX_BITS


def near_duplicate_groups(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: documents connected by links of at most
    three differing bits share the smallest doc_id among them.

    Equal fingerprints are merged before the search, so a text copied a million times
    costs one row there. Null and empty texts have fingerprint 0 and are linked like any
    other; an empty table gives an empty result; only ``doc_id`` and ``text`` are read.
    """
    marks = materialize(fingerprints(docs, size), "fingerprints")
    distinct = materialize(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct_fingerprints")

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 4096) for at in range(0, batch.num_rows, 4096)):
                ids, items = part.column("id").to_numpy(), part.column("fingerprint").to_numpy()
                row, key = golay_keys(items)
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(ids[row]), pa.array(items[row])],
                                                 ["key", "id", "item"])

    keyed = distinct.mapInArrow(keys, "key long, id long, item long")
    links = bucket_links(keyed, _near, lambda a, b: F.bit_count(a.bitwiseXOR(b)) <= MAX_BITS)
    groups = connected_components(links).withColumnRenamed("node", "id")
    named = distinct.join(groups, "id", "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return marks.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest doc_id."""
    kept = near_duplicate_groups(docs).filter(F.col("doc_id") == F.col("component_id")).select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")
