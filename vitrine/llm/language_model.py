"""An interpolated modified Kneser-Ney model of word pairs, counted by Spark.

The counts are stored as sorted hash arrays in the session's shared folder, dealt into
parts by the leading bits of the hash.  Workers memory-map the parts they need, so the
model may be larger than the memory of a task.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from vitrine.llm.storage import map_array, read_stream, write_array, write_file
from vitrine.llm.words import mix, split_words, text_blocks
from vitrine.session import scratch_path

START, END = np.uint64(1), np.uint64(2)
#: Tokens counted before a task passes the counts on, and word pairs in one sorted array.
TASK_TOKENS = 2_000_000
RUN_PAIRS = 4_000_000


def tokens_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with an end token after every text, the token before each, and where texts begin."""
    words = split_words(texts)
    tokens = np.insert(words.hashes, words.offsets[1:], END)
    starts = words.offsets[:-1] + np.arange(len(texts))
    before = np.concatenate([[START], tokens[:-1]])
    before[starts] = START
    return tokens, before, starts


def pair_keys(before: np.ndarray, tokens: np.ndarray, bits: int) -> np.ndarray:
    """Hashes of word pairs that begin with the leading ``bits`` of the first word's hash."""
    top = np.uint64(64 - bits)
    return (before >> top << top) | (mix(before * np.uint64(0x9FB21C651E98DF25) + tokens) >> np.uint64(bits))


def _summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, each with the sums of its values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    return keys[first], *(np.add.reduceat(v[order], first) if len(first) else v for v in values)


def discounts(counts: np.ndarray) -> np.ndarray:
    """What is taken off counts of 1, 2 and 3 or more, from how many entries have count 1 to 4."""
    n = np.maximum(np.asarray(counts, float), 1)
    y = n[0] / (n[0] + 2 * n[1])
    d = np.array([i + 1 - (i + 2) * y * n[i + 1] / n[i] for i in range(3)])
    return np.clip(d, 0.05, [0.95, 1.9, 2.85])


def _how_many(values: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(values, 5).astype(int), minlength=6)[1:5]


def _batch(names: list[str], *arrays: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(a.view(np.int64) if a.dtype == np.uint64 else a) for a in arrays], names)


def _by_part(batches: Iterator[pa.RecordBatch], columns: list[str], limit: int | None = None) -> Iterator[tuple]:
    """(part, columns, last) from rows sorted by ``part``, in pieces of about ``limit`` rows."""
    held, part, rows = [], None, 0
    for batch in batches:
        marks = batch.column("part").to_numpy()
        for at in np.split(np.arange(len(marks)), np.flatnonzero(np.diff(marks)) + 1):
            if not len(at):
                continue
            if held and (marks[at[0]] != part or (limit and rows >= limit)):
                yield part, [np.concatenate(c) for c in zip(*held)], marks[at[0]] != part
                held, rows = [], 0
            part = int(marks[at[0]])
            held.append([batch.column(c).to_numpy()[at] for c in columns])
            rows += len(at)
    if held:
        yield part, [np.concatenate(c) for c in zip(*held)], True


def _store(folder: str, name: str, *arrays: np.ndarray) -> str:
    name = f"{name}-{uuid.uuid4().hex}"
    for i, values in enumerate(arrays):
        write_array(f"{folder}/{name}.{i}", values)
    return name


@dataclass
class Model:
    """``tokens`` and ``types`` of the training texts; discounts of pairs and of words."""

    folder: str
    bits: int
    tokens: int
    types: int
    pairs: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    word_mass: float

    def _find(self, table: str, keys: np.ndarray, kinds: list[str]) -> list[np.ndarray]:
        """The stored values of sorted ``keys``, 0 where a key is absent."""
        out = [np.zeros(len(keys), np.int64) for _ in kinds]
        bounds = np.searchsorted(keys >> np.uint64(64 - self.bits), np.arange((1 << self.bits) + 1))
        for part in np.flatnonzero(np.diff(bounds)):
            lo, hi = bounds[part], bounds[part + 1]
            for name in _listing(self.folder, table, int(part)):
                stored = _open(f"{self.folder}/{name}.0", "<u8")
                if not len(stored):
                    continue
                at = np.minimum(np.searchsorted(stored, keys[lo:hi]), len(stored) - 1)
                hit = np.flatnonzero(stored[at] == keys[lo:hi])
                for i, kind in enumerate(kinds):
                    out[i][lo + hit] = _open(f"{self.folder}/{name}.{i + 1}", kind)[at[hit]]
        return out

    def score(self, texts: list[bytes]) -> dict[str, np.ndarray]:
        """Per text: tokens, known tokens, and log10 probability by word counts alone and by the model."""
        tokens, before, starts = tokens_of(texts)
        words, word_at = np.unique(tokens, return_inverse=True)
        count, followed = self._find("words", words, ["<i8", "<i8"])
        lower = (followed - self.word_discounts[np.minimum(followed, 3)]) / max(1, self.pairs)
        lower = (lower + self.word_mass / (self.types + 1))[word_at]
        contexts, context_at = np.unique(before, return_inverse=True)
        total, *kinds = self._find("contexts", contexts, ["<i8"] * 4)
        mass = (np.stack(kinds, 1) @ self.pair_discounts[1:]) / np.maximum(total, 1)
        mass[total == 0] = 1
        keys, key_at = np.unique(pair_keys(before, tokens, self.bits), return_inverse=True)
        pair = self._find("pairs", keys, ["<u4"])[0][key_at]
        higher = (pair - self.pair_discounts[np.minimum(pair, 3)]) / np.maximum(total, 1)[context_at]
        base = np.log10((count + 0.5) / (self.tokens + 0.5 * (self.types + 1)))[word_at]
        return {"n_tokens": np.diff(np.append(starts, len(tokens))),
                "n_known": np.add.reduceat((count > 0)[word_at].astype(np.int64), starts),
                "base_score": np.add.reduceat(base, starts),
                "score": np.add.reduceat(np.log10(higher + mass[context_at] * lower), starts)}


@lru_cache(maxsize=4096)
def _open(uri: str, kind: str) -> np.ndarray:
    return map_array(uri, kind)


@lru_cache(maxsize=4096)
def _about(folder: str, table: str, part: int) -> dict:
    try:
        with read_stream(f"{folder}/{table}-{part}.json") as data:
            return json.loads(data.read())
    except FileNotFoundError:  # no training text has such a hash
        return {}


def _listing(folder: str, table: str, part: int) -> list[str]:
    about = _about(folder, "words" if table == "words" else "pairs", part)
    return about.get(table, [])


def train(docs: DataFrame) -> Model:
    """Count all word pairs of all texts and store the model.

    Counts are summed per task before they travel, so a frequent word costs one row per
    task and follower. Null and empty texts count as one end token. An empty table gives
    a model that knows no word.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "language_model")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bits = max(1, (parts - 1).bit_length())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def summed() -> pa.RecordBatch:
            before, tokens = (np.concatenate(c) for c in zip(*held))
            _, first, n = np.unique(pair_keys(before, tokens, bits), return_index=True, return_counts=True)
            order = np.argsort(before[first])  # runs of equal words compress well
            first = first[order]
            return _batch(["part", "before", "token", "n"], (before[first] >> np.uint64(64 - bits)).astype(np.int32),
                          before[first], tokens[first], n[order].astype(np.int64))

        for batch in batches:
            for _, texts in text_blocks(batch):
                tokens, before, _ = tokens_of(texts)
                held.append((before, tokens))
                size += len(tokens)
                if size >= TASK_TOKENS:
                    yield summed()
                    held, size = [], 0
        if held:
            yield summed()

    def store_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        about, contexts = {"pairs": [], "counts": np.zeros(4, np.int64)}, []
        for part, (before, token, n), last in _by_part(batches, ["before", "token", "n"], RUN_PAIRS):
            before, token = before.view(np.uint64), token.view(np.uint64)
            keys = pair_keys(before, token, bits)
            order = np.argsort(keys)
            about["pairs"].append(_store(folder, "pairs", keys[order], n[order].astype("<u4")))
            about["counts"] += _how_many(n)
            contexts.append(_summed(before, n, *((n == k if k < 3 else n >= 3).astype(np.int64) for k in (1, 2, 3))))
            word, followed, total = _summed(token, np.ones(len(n), np.int64), n)
            yield _batch(["part", "token", "followed", "n"], (word >> np.uint64(64 - bits)).astype(np.int32), word, followed, total)
            if last:
                about["contexts"] = [_store(folder, "contexts", *_summed(*(np.concatenate(c) for c in zip(*contexts))))]
                about["counts"] = about["counts"].tolist()
                text = json.dumps(about).encode()
                write_file(f"{folder}/pairs-{part}.json", lambda out: out.write(text))
                about, contexts = {"pairs": [], "counts": np.zeros(4, np.int64)}, []

    def store_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, (token, followed, n), _ in _by_part(batches, ["token", "followed", "n"]):
            order = np.argsort(token.view(np.uint64))
            name = _store(folder, "words", token.view(np.uint64)[order], n[order], followed[order])
            write_file(f"{folder}/words-{part}.json", lambda out: out.write(json.dumps({"words": [name]}).encode()))
            yield _batch(["tokens", "types", "pairs", "n1", "n2", "n3", "n4"],
                         *(np.array([x], np.int64) for x in (n.sum(), len(n), followed.sum(), *_how_many(followed))))

    pairs = docs.select("text").mapInArrow(count, "part int, before long, token long, n long")
    summed = pairs.repartition(parts, "part").groupBy("part", "before", "token").agg(F.sum("n").alias("n"))
    words = summed.sortWithinPartitions("part").mapInArrow(store_pairs, "part int, token long, followed long, n long")
    words = words.repartition(parts, "part").groupBy("part", "token").agg(F.sum("followed").alias("followed"), F.sum("n").alias("n"))
    stored = words.sortWithinPartitions("part").mapInArrow(
        store_words, "tokens long, types long, pairs long, n1 long, n2 long, n3 long, n4 long")
    tokens, types, n_pairs, *kinds = (x or 0 for x in stored.agg(*[F.sum(c) for c in stored.columns]).first())
    pair_kinds = np.sum([_about(folder, "pairs", p).get("counts", [0] * 4) for p in range(1 << bits)], 0)
    word_discounts = np.concatenate([[0], discounts(kinds)])
    several = types - kinds[0] - kinds[1]
    word_mass = float(word_discounts[1:] @ [kinds[0], kinds[1], several]) / n_pairs if n_pairs else 1.0
    return Model(folder, bits, tokens, types, n_pairs, np.concatenate([[0], discounts(pair_kinds)]), word_discounts, word_mass)


def score_documents(model: Model, docs: DataFrame) -> DataFrame:
    """``(doc_id, n_tokens, n_known, base_score, score)`` of every whole text; null counts as empty."""
    names = ["n_tokens", "n_known", "base_score", "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_blocks(batch, limit=4 << 20):
                found = model.score(texts)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(texts)),
                                                  *(pa.array(found[n]) for n in names)], ["doc_id", *names])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, n_tokens long, n_known long, base_score double, score double")
