"""Find documents that contain benchmark items, word for word or paraphrased.

Documents and items are cut into passages of ``PASSAGE_WORDS`` words.  A randomised
singular value decomposition of the TF-IDF matrix of all passages gives a latent space in
which every passage is compared with every item passage by cosine.  Candidates are then
read in full: most of the item's words must appear in the same order, and most of its
rarest words, which carry what it asks and answers, must be there unless nearly all words are.

The terms are the words of the benchmark; all other words only count towards the length of
a passage.  So the latent space grows with the benchmark, not with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from vitrine.llm.sequences import common_length
from vitrine.llm.words import Words, split_words, text_blocks

PASSAGE_WORDS = 24
STEP = PASSAGE_WORDS // 2
RANK = 192
MIN_COSINE = 0.4
#: A passage whose benchmark words make up less of its TF-IDF length cannot hold much of an item.
MIN_SHARE = 0.4
MIN_COMMON = 0.7
MIN_RARE = 0.7
#: With this share of its words in order an item is there even if its rarest words were replaced.
NEARLY_ALL = 0.85
#: Any word outside the benchmark weighs as much as the benchmark's word at this quantile. A weight of its own would
#: grow with the number of documents, and passages that hold more than an item would be set aside in a large corpus.
OTHER_QUANTILE = 0.9


@dataclass
class Benchmark:
    """``terms`` are the sorted word hashes of all items; the last weight is that of any other word."""

    ids: list[int]
    words: list[np.ndarray]
    terms: np.ndarray
    weights: np.ndarray

    def term_at(self, hashes: np.ndarray) -> np.ndarray:
        """Index of each word among the terms, or their number for any other word."""
        at = np.searchsorted(self.terms, hashes)
        return np.where(self.terms[np.minimum(at, len(self.terms) - 1)] == hashes, at, len(self.terms))


def _passages(words: Words, benchmark: Benchmark) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(begin, end, terms, text) of the passages with enough benchmark words, as word positions."""
    term = benchmark.term_at(words.hashes)
    weight = benchmark.weights[term] ** 2
    known = np.concatenate([[0], np.cumsum(np.where(term < len(benchmark.terms), weight, 0))])
    whole = np.concatenate([[0], np.cumsum(weight)])
    sizes = np.diff(words.offsets)
    # the last passage of a text ends with it and may be longer by less than one step
    count = np.where(sizes > 0, np.maximum(1, (sizes - PASSAGE_WORDS) // STEP + 1), 0)
    text = np.repeat(np.arange(len(sizes)), count)
    number = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    begin = words.offsets[text] + number * STEP
    end = np.where(number == count[text] - 1, words.offsets[text + 1], begin + PASSAGE_WORDS)
    enough = known[end] - known[begin] >= MIN_SHARE ** 2 * (whole[end] - whole[begin])
    return begin[enough], end[enough], term, text[enough]


def _entries(begin: np.ndarray, end: np.ndarray, term: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(passage, term, weight) of the TF-IDF matrix, without the words that are no term."""
    size = end - begin
    passage = np.repeat(np.arange(len(begin)), size)
    at = term[np.arange(len(passage)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(begin, size)]
    known = at < len(weights) - 1
    return passage[known], at[known], weights[at[known]].astype(np.float32)


def _grouped(values: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    """Sums of the rows of ``values`` by ascending ``group``."""
    out = np.zeros((groups, values.shape[1]), np.float32)
    if len(group):
        first = np.flatnonzero(np.diff(group, prepend=-1))
        out[group[first]] = np.add.reduceat(values, first, axis=0)
    return out


def _project(entries: tuple, basis: np.ndarray, rows: int) -> np.ndarray:
    passage, term, weight = entries
    return _grouped(basis[term] * weight[:, None], passage, rows)


def read_benchmark(docs: DataFrame, items: DataFrame) -> Benchmark:
    """The items' words, weighted by how few of all documents hold them. Items without words are left out."""
    rows = sorted((r["item_id"], (r["text"] or "").encode()) for r in items.select("item_id", "text").collect())
    words = [split_words([text]).hashes for _, text in rows]
    ids = [i for (i, _), w in zip(rows, words) if len(w)]
    words = [w for w in words if len(w)]
    benchmark = Benchmark(ids, words, np.unique(np.concatenate(words)) if words else np.zeros(0, np.uint64), np.zeros(1))
    if not words:
        return benchmark

    def holding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(len(benchmark.terms) + 1, np.int64), 0
        for batch in batches:
            for _, texts in text_blocks(batch):
                found = split_words(texts)
                term = benchmark.term_at(found.hashes)
                text = np.repeat(np.arange(len(texts)), np.diff(found.offsets))
                total += np.bincount(np.unique(text * len(total) + term) % len(total), minlength=len(total))
                n += len(texts)
        total[-1] = n
        yield pa.RecordBatch.from_pydict({"term": np.arange(len(total)), "n": total})

    n = np.zeros(len(benchmark.terms) + 1)
    for r in docs.select("text").mapInArrow(holding, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        n[r["term"]] = r["n"]
    weights = np.log((n[-1] + 1) / np.minimum(n[:-1] + 0.5, n[-1] + 0.5)) + 0.01
    benchmark.weights = np.append(weights, np.quantile(weights[benchmark.term_at(np.concatenate(words))], OTHER_QUANTILE))
    return benchmark


def latent_space(docs: DataFrame, benchmark: Benchmark, rank: int = RANK, rounds: int = 1) -> np.ndarray:
    """Orthonormal basis (terms x rank) of the strongest directions of all passages' TF-IDF rows.

    Each round multiplies a random basis by the transposed matrix times the matrix, summed
    over the tasks, and makes it orthonormal again.
    """
    rank = min(rank, len(benchmark.terms))
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((len(benchmark.terms), rank)))[0].astype(np.float32)
    own = Words(b"", np.concatenate(benchmark.words), *(np.zeros(0, int),) * 2, np.cumsum([0] + [len(w) for w in benchmark.words]))

    def product(words: Words, basis: np.ndarray) -> np.ndarray:
        begin, end, term, _ = _passages(words, benchmark)
        entries = _entries(begin, end, term, benchmark.weights)
        projected = _project(entries, basis, len(begin))
        order = np.argsort(entries[1], kind="stable")
        return _grouped(projected[entries[0][order]] * entries[2][order, None], entries[1][order], len(basis))

    for _ in range(rounds):
        def multiply(batches: Iterator[pa.RecordBatch], basis: np.ndarray = basis) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(basis)
            for batch in batches:
                for _, texts in text_blocks(batch):
                    total += product(split_words(texts), basis)
            yield pa.RecordBatch.from_pydict({"part": [int(np.abs(total).sum()) % 8], "sums": [total.tobytes()]})

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                for sums in batch.column("sums"):
                    own = np.frombuffer(sums.as_py(), np.float32)
                    total = own if total is None else total + own
            if total is not None:  # at most eight tasks have rows
                yield pa.RecordBatch.from_pydict({"part": [0], "sums": [total.tobytes()]})

        kind = "part long, sums binary"
        sums = docs.select("text").mapInArrow(multiply, kind).repartition(8, "part").mapInArrow(add, kind).collect()
        # the items themselves take part, so that each has a place in the space
        total = product(own, basis) + sum(np.frombuffer(r["sums"], np.float32).reshape(basis.shape) for r in sums)
        basis = np.linalg.qr(total.astype(float))[0].astype(np.float32)
    return basis


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(doc_id, item_id, common)``: documents that hold a benchmark item, and the share of the
    item's words found in order.

    The benchmark is a reference set that fits in memory; every whole document is compared with
    all of it. Null and empty texts hold nothing; an empty benchmark finds nothing; equal items
    are reported one by one; other columns are ignored.
    """
    benchmark = read_benchmark(docs, items)
    schema = "doc_id long, item_id long, common double"
    if not benchmark.ids:
        return docs.sparkSession.createDataFrame([], schema)
    basis = latent_space(docs, benchmark)
    item_words = [w.tolist() for w in benchmark.words]
    distinct, rare = [set(words) for words in item_words], []
    for words in benchmark.words:
        weight = benchmark.weights[benchmark.term_at(words)]
        rare.append(set(words[weight >= np.quantile(weight, 0.67)].tolist()))
    # an item's passages begin at every third word, so one of them lies close to any passage of a document
    cuts = [(i, b, min(len(w), b + PASSAGE_WORDS)) for i, w in enumerate(benchmark.words)
            for b in range(0, max(1, len(w) - PASSAGE_WORDS + 3), 3)]
    item_of = np.array([i for i, _, _ in cuts])
    shift = np.cumsum([0] + [len(w) for w in benchmark.words])
    term = benchmark.term_at(np.concatenate(benchmark.words))
    begin, end = (np.array([shift[c[0]] + c[k] for c in cuts]) for k in (1, 2))
    queries = _unit(_project(_entries(begin, end, term, benchmark.weights), basis, len(cuts))).T.copy()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for first, texts in text_blocks(batch):
                words = split_words(texts)
                begin, end, term, text = _passages(words, benchmark)
                found: dict[tuple[int, int], float] = {}
                for at in range(0, len(begin), 4096):
                    b, e = begin[at:at + 4096], end[at:at + 4096]
                    near = _unit(_project(_entries(b, e, term, benchmark.weights), basis, len(b))) @ queries >= MIN_COSINE
                    hits = np.argwhere(near)
                    for p, i in sorted({(int(p), int(item_of[q])) for p, q in hits}):
                        owner = int(text[at + p])
                        size = len(item_words[i])
                        lo, hi = max(words.offsets[owner], b[p] - size), min(words.offsets[owner + 1], e[p] + size)
                        if found.get((owner, i), 0) < 1:
                            part = words.hashes[lo:hi].tolist()
                            there = distinct[i] & set(part)
                            answered = len(rare[i] & there) >= MIN_RARE * len(rare[i])
                            # each word that is missing is missing from the common subsequence too
                            if answered or size - len(distinct[i]) + len(there) >= NEARLY_ALL * size:
                                common = common_length(item_words[i], part) / size
                                if common >= (MIN_COMMON if answered else NEARLY_ALL):
                                    found[owner, i] = max(common, found.get((owner, i), 0))
                ids = batch.column("doc_id")
                rows += [(ids[first + o].as_py(), benchmark.ids[i], c) for (o, i), c in found.items()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["doc_id", "item_id", "common"])

    return docs.select("doc_id", "text").mapInArrow(search, schema)


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    return docs.join(find_leaks(docs, items).select("doc_id").distinct(), "doc_id", "left_anti")
