"""Align the tokens of two tokenizers that cut the same text differently.

Both tokenizations end tokens at byte offsets of the text.  Where both end one, the text
falls into groups: the smallest stretches that hold whole tokens of either.  Finding the
common ends means merging two sorted lists.  Following the merge along its path, binary
searches on every n-th diagonal find where each n steps begin in either list, so the pieces
can be merged independently at equal cost; a pair of equal ends that a diagonal separates
is put together afterwards.

Every token of a group is linked with every token of the other side there.  How many
documents of the corpus link two ids tells which id of one vocabulary answers to an id of
the other.  There are as many counts as id pairs, so they are stored as sorted arrays that
the tasks map into memory instead of joining them to every link.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F

from vitrine.llm.storage import map_array, write_array
from vitrine.llm.tokens import Encode, WordTable, load_tokenizer, sections
from vitrine.session import materialize, scratch_path

#: Ends merged in one piece.
PIECE_STEPS = 1 << 14
#: Groups with more links than this count equal ids first instead of listing every link.
LARGE_GROUP = 1 << 12
#: A single space between other characters: both tokenizers start afresh there.
BREAK = re.compile(r"(?<=\S) (?=\S)")
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def merge_path(a: np.ndarray, b: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """How much of either sorted list the merge has used after each ``steps`` steps and at its end;
    of equal values that of ``a`` goes first."""
    diagonal = np.append(np.arange(0, len(a) + len(b), steps), len(a) + len(b))
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        # the merge takes a[middle] within the diagonal if it isn't greater than its counterpart
        more = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonal - middle - 1, 0, len(b) - 1)])
        low, high = np.where(more, middle + 1, low), np.where(open_ & ~more, middle, high)
    return low, diagonal - low


def common_ends(a: np.ndarray, b: np.ndarray, steps: int = PIECE_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """The positions in ``a`` and in ``b``, both strictly ascending, of the values that both hold."""
    if not len(a) or not len(b):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at_a, at_b = merge_path(a, b, steps)
    found = []
    for a0, a1, b0, b1 in zip(at_a[:-1], at_a[1:], at_b[:-1], at_b[1:]):
        if a0 and b0 < len(b) and a[a0 - 1] == b[b0]:  # the diagonal went between two equal ends
            found.append((np.array([a0 - 1]), np.array([b0])))
        if a0 < a1 and b0 < b1:
            place = np.minimum(np.searchsorted(a[a0:a1], b[b0:b1]), a1 - a0 - 1)
            hit = np.flatnonzero(a[a0:a1][place] == b[b0:b1])
            found.append((a0 + place[hit], b0 + hit))
    return tuple(np.concatenate(c) if found else np.zeros(0, np.int64) for c in (zip(*found) if found else ((), ())))


def linked_pairs(a: np.ndarray, b: np.ndarray, end_a: np.ndarray, end_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct id pairs, as ``a << 32 | b``, that share a group, and how often they do."""
    size_a, size_b = np.diff(end_a, prepend=0), np.diff(end_b, prepend=0)
    large = size_a * size_b > LARGE_GROUP
    width = np.repeat(np.where(large, 0, size_b), size_a)
    ends = np.cumsum(width)
    other = np.arange(ends[-1] if len(ends) else 0) + np.repeat(np.repeat(end_b - size_b, size_a) - ends + width, width)
    pairs, times = np.unique(np.repeat(a, width) << 32 | b[other], return_counts=True)
    if large.any():
        parts = [(pairs, times)]
        for g in np.flatnonzero(large):
            ids_a, n_a = np.unique(a[end_a[g] - size_a[g]:end_a[g]], return_counts=True)
            ids_b, n_b = np.unique(b[end_b[g] - size_b[g]:end_b[g]], return_counts=True)
            parts.append(((ids_a[:, None] << 32 | ids_b).ravel(), (n_a[:, None] * n_b).ravel()))
        pairs, times = add_up(parts)
    return pairs, times


def add_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One sorted list of keys with the sums of their values."""
    if len(parts) == 1:
        return parts[0]
    keys, values = (np.concatenate(c) for c in zip(*parts))
    keys, at = np.unique(keys, return_inverse=True)
    sums = np.zeros(len(keys), np.int64)
    np.add.at(sums, at, values)
    return keys, sums


def _byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def word_encoder(encode: Encode, tokens: list[bytes]) -> Encode:
    """The ids of each word with a space before it; -1 where the tokens do not make up its bytes.

    ``encode`` gives whole texts, with a space before each, their ids. Since it starts afresh between words,
    they are encoded as one text and told apart by their bytes. Words that begin or end with white space, and
    all if the bytes differ, are encoded one by one.
    """
    lengths = np.array([*map(len, tokens)])

    def spelled(ids: Iterable[int]) -> bytes:
        return b"".join(map(tokens.__getitem__, ids))

    def one_by_one(words: list[str]) -> list[list[int]]:
        return [ids if spelled(ids) == f" {w}".encode() else [-1] for w, ids in zip(words, encode(words))] if words else []

    def encode_words(words: list[str]) -> list[list[int]]:
        plain = [w for w in words if w and w == w.strip()]
        if len(plain) < len(words):
            others = [w for w in words if not w or w != w.strip()]
            found = dict(zip([*plain, *others], [*encode_words(plain), *one_by_one(others)]))
            return [found[w] for w in words]
        if not words:
            return []
        text = " ".join(words)
        [ids] = encode([text])
        if spelled(ids) == f" {text}".encode():
            reached, ends = np.cumsum(lengths[ids]), np.cumsum([len(w.encode()) + 1 for w in words])
            last = np.searchsorted(reached, ends)
            if (reached[last] == ends).all():
                return [ids[start:end] for start, end in pairwise([0, *(last + 1).tolist()])]
        return one_by_one(words)

    return encode_words


@dataclass
class Aligner:
    """Aligns the tokens of a byte-level vocabulary (``a``) with those of a sentence-piece model (``b``)."""

    words: WordTable
    length_a: np.ndarray
    length_b: np.ndarray
    text_a: np.ndarray
    text_b: np.ndarray

    def align(self, text: str) -> tuple[list[int], str, np.ndarray, np.ndarray]:
        """The four counts, the hash of the groups, and the linked id pairs with their numbers."""
        counts, digest, parts = np.zeros(4, np.int64), hashlib.sha256(), []
        for section in sections(" " + text) if text else ():
            words = BREAK.split(section[1:])
            a, b = self.words.look_up(words)
            if (a < 0).any() or (b < 0).any():
                counts, parts = np.zeros(4, np.int64), []
                break
            at_a, at_b = common_ends(np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b]))
            pairs = linked_pairs(a.astype(np.int64), b.astype(np.int64), at_a + 1, at_b + 1)
            digest.update((";" if parts else "").encode() + self._groups(a, b, at_a + 1, at_b + 1).encode())
            parts.append(pairs)
            counts += len(a), len(b), len(at_a), pairs[1].sum()
        if not parts:
            return counts.tolist(), "", np.zeros(0, np.int64), np.zeros(0, np.int64)
        return counts.tolist(), digest.hexdigest(), *add_up(parts)

    def _groups(self, a: np.ndarray, b: np.ndarray, end_a: np.ndarray, end_b: np.ndarray) -> str:
        """The ids as ``a1,a2|b1;a3|b2,b3``."""
        out = np.empty(len(a) + len(b), object)
        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[end_a - 1] = last_b[end_b - 1] = 1
        before_b = np.repeat(np.append(0, end_b[:-1]), np.diff(end_a, prepend=0))
        out[np.arange(len(a)) + before_b] = self.text_a[last_a, a]
        out[np.arange(len(b)) + np.repeat(end_a, np.diff(end_b, prepend=0))] = self.text_b[last_b, b]
        return "".join(out.tolist())[:-1]


def _texts(size: int, last: str) -> np.ndarray:
    return np.array([[f"{i}{mark}" for i in range(size)] for mark in (",", last)], object)


@lru_cache(maxsize=2)
def load_aligner(byte_level_file: str, pieces_file: str) -> Aligner:
    """An aligner of the two vocabularies; special tokens in a text are ordinary text."""
    tokenizer = load_tokenizer(byte_level_file)
    tokenizer.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=pieces_file)
    value = _byte_of_char()
    tokens_a = [bytes(value.get(c, 63) for c in tokenizer.id_to_token(i) or "") for i in range(tokenizer.get_vocab_size())]
    tokens_b = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
                for i in range(model.get_piece_size())]

    def encode_a(texts: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast([f" {t}" for t in texts], add_special_tokens=False)]

    def encode_b(texts: list[str]) -> list[list[int]]:  # the model adds the leading space itself
        return model.encode(texts, num_threads=1)

    return Aligner(WordTable(word_encoder(encode_a, tokens_a), word_encoder(encode_b, tokens_b)), *(np.array([*map(len, t)]) for t in (tokens_a, tokens_b)),
                   _texts(len(tokens_a), "|"), _texts(len(tokens_b), ";"))


def align_documents(docs: DataFrame, byte_level_file: str, pieces_file: str) -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, n_links, groups_sha256, pairs, times)`` of every whole text.

    ``pairs`` are the linked id pairs, ``times`` how many links each has. Null and empty texts, and those
    that either vocabulary cannot give back byte by byte, have no tokens and an empty hash. Only ``doc_id``
    and ``text`` are read; an empty table gives no rows.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load_aligner(byte_level_file, pieces_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                counts, hashes, pairs, times = zip(*(aligner.align(t.as_py() or "") for t in part.column("text")))
                offsets = pa.array(np.cumsum([0, *map(len, pairs)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(c, pa.int64()) for c in zip(*counts)), pa.array(hashes),
                     pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(pairs))),
                     pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(times).astype(np.int32)))],
                    ["doc_id", *COUNTS, "groups_sha256", "pairs", "times"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        align, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>")


@dataclass
class PairCounts:
    """Numbers of documents per id pair, in one pair of files for every ``width`` ids of the first vocabulary."""

    folder: str
    width: int
    parts: int

    def find(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The counts of these stored pairs, and whether each is the highest of its first id."""
        order = np.argsort(pairs)
        keys, values = pairs[order], np.zeros(len(pairs), np.int64)
        bounds = np.searchsorted(keys, np.arange(self.parts + 1) * self.width << 32)
        for part in np.flatnonzero(np.diff(bounds)):
            rows = slice(bounds[part], bounds[part + 1])
            stored = _open(f"{self.folder}/{part}.pairs")
            values[order[rows]] = _open(f"{self.folder}/{part}.counts")[np.searchsorted(stored, keys[rows])]
        return values >> 1, values & 1


@lru_cache(maxsize=4096)
def _open(uri: str) -> np.ndarray:
    return map_array(uri, "<i8")


def count_pairs(aligned: DataFrame, parts: int = 64) -> PairCounts:
    """Count the documents that link each id pair and store the counts.

    Counting adds up in every task before rows travel. A part holds no more pairs than its share of the
    two vocabularies has, whatever the number of documents.
    """
    counted = materialize(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), "pair_counts")
    highest = counted.agg(F.max(F.shiftright("pair", 32))).first()[0] or 0
    counts = PairCounts(scratch_path(aligned.sparkSession, "pairs"), int(highest) // parts + 1, parts)

    def store(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("pair")
        pair, n = rows["pair"].to_numpy(), rows["n"].to_numpy()
        first = np.flatnonzero(np.diff(pair >> 32, prepend=-1))
        top = np.repeat(np.maximum.reduceat(n, first), np.diff(np.append(first, len(n))))
        write_array(f"{counts.folder}/{key[0]}.pairs", pair.astype("<i8"))
        write_array(f"{counts.folder}/{key[0]}.counts", (n * 2 + (n == top)).astype("<i8"))
        return pd.DataFrame({"pairs": [len(n)]})

    part = F.floor(F.shiftright("pair", 32) / counts.width).cast("int")
    counted.groupBy(part.alias("part")).applyInPandas(store, "pairs long").agg(F.sum("pairs")).first()
    return counts


def score_alignments(aligned: DataFrame, counts: PairCounts) -> DataFrame:
    """``aligned`` with ``n_best``, the links whose id pair no other pair of its first id exceeds, and
    ``count_sum``, the counts of all links added up, in place of the pairs."""
    kept = ["doc_id", *COUNTS, "groups_sha256"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, times = batch.column("pairs"), batch.column("times").flatten().to_numpy()
            n, best = counts.find(pairs.flatten().to_numpy())
            ends = np.cumsum(pairs.value_lengths().to_numpy())
            sums = [np.diff(np.append(0, np.cumsum(x * times))[ends], prepend=0) for x in (best, n)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *map(pa.array, sums)], [*kept, "n_best", "count_sum"])

    return aligned.mapInArrow(score, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                                     "n_best long, count_sum long")


def align_tokenizers(docs: DataFrame, byte_level_file: str, pieces_file: str) -> DataFrame:
    """Every document's alignment, scored by the counts of all of them; see ``align_documents``."""
    aligned = materialize(align_documents(docs, byte_level_file, pieces_file), "aligned")
    return score_alignments(aligned, count_pairs(aligned))
