"""Pack tokenized documents into as few sequences of a fixed length as possible.

Documents longer than a sequence are cut into full pieces and a rest.  What remains is bin
packing by minimum bin slack: each sequence takes the longest piece left and the
combination of other lengths that fills it best, found by subset sums held in the bits of
one integer.  Only lengths matter for that, and there are no more of them than a sequence
has tokens.  So the plan is made from the number of pieces of each length; a combination
is used as often as its lengths last, and the pieces then look up their places in it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from vitrine.llm.tokens import Encode, WordTable, load_tokenizer, sections
from vitrine.operators.rank import global_rank
from vitrine.session import materialize

SEQUENCE_TOKENS = 2048
END = 0
#: Signs after a word that tokenizers cut off as a part of its own.
SIGNS = "!\"#$%&()*+,-./:;=?@"
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def word_encoder(tokenizer: Tokenizer) -> Encode:
    """The ids of each word, for tokenizers that drop white space.

    A vocabulary that marks the ends of parts lets words be encoded as one text, which takes about half the
    time, and told apart by counting: letters are one part, signs after them another. If the count differs,
    as when a letter is written as two characters, and for all other words, each is encoded on its own.
    """
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    ends_part = np.zeros(tokenizer.get_vocab_size(), bool)
    if suffix:
        ends_part[[i for token, i in tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def encode(texts: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_words(words: list[str]) -> list[list[int]]:
        parts = [1 if w.isalpha() else 2 if w.rstrip(SIGNS).isalpha() else 0 for w in words]
        plain = [w for w, n in zip(words, parts) if n]
        if not suffix or not plain:
            return encode(words)
        [ids] = encode([" ".join(plain)])
        ends = np.flatnonzero(ends_part[ids]) + 1
        last = np.cumsum([n for n in parts if n])
        if len(ends) != last[-1]:
            return encode(words)
        found = (ids[start:end] for start, end in pairwise([0, *ends[last - 1].tolist()]))
        others = iter(encode([w for w, n in zip(words, parts) if not n]))
        return [next(found if n else others) for n in parts]

    return encode_words


@lru_cache(maxsize=4)
def _words_of(tokenizer_file: str) -> WordTable:
    return WordTable(word_encoder(load_tokenizer(tokenizer_file)))


def document_ids(tokenizer_file: str, text: str) -> Iterator[np.ndarray]:
    """The ids of a text in order, then the end id, for tokenizers that drop white space."""
    table = _words_of(tokenizer_file)
    for section in sections(text):
        [ids] = table.look_up(section.replace("\n", " ").split(" "))
        yield ids.astype("<u4")
    yield np.array([END], "<u4")


def cut_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: each document's tokens in runs of ``capacity``,
    the last one with what is left. A null or empty text is its end id alone."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                start, held = 0, np.zeros(0, "<u4")
                for ids in document_ids(tokenizer_file, text.as_py() or ""):
                    held = np.concatenate([held, ids])
                    whole = len(held) // capacity * capacity
                    for at in range(0, whole, capacity):
                        rows.append((doc_id, start // capacity, start, capacity, zlib.crc32(held[at:at + capacity])))
                        start += capacity
                    held = held[whole:]
                if len(held):
                    rows.append((doc_id, start // capacity, start, len(held), zlib.crc32(held)))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def fullest(available: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` best, the longest lengths tried first."""
    reached, steps = 1, []
    for length in sorted(available, reverse=True):
        left, copies = min(available[length], room // length), 1
        while left > 0 and not reached >> room & 1:
            taken = min(copies, left)
            steps.append((reached, length, taken))
            reached |= reached << length * taken & (2 << room) - 1
            left, copies = left - taken, copies * 2
    total, chosen = reached.bit_length() - 1, {}
    for before, length, taken in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + taken
            total -= length * taken
    return chosen


@dataclass
class Plan:
    """Runs of pieces in ascending order of length: ``first`` is a run's first piece, of which ``copies``
    at a time stand in one sequence from ``offset`` on; its sequences are numbered from ``sequence``."""

    first: np.ndarray
    length: np.ndarray
    copies: np.ndarray
    offset: np.ndarray
    sequence: np.ndarray
    sequences: int

    def places(self, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these positions in ascending order of length."""
        run = np.searchsorted(self.first, rank, "right") - 1
        turn, copy = np.divmod(rank - self.first[run], self.copies[run])
        return self.sequence[run] + turn, self.offset[run] + copy * self.length[run]


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> Plan:
    """Sequences for ``counts[length]`` pieces of each length. Takes at most a few thousand steps,
    however many pieces there are, since every combination uses up one of its lengths."""
    left, used, runs, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    before = dict(zip(sorted(counts), np.cumsum([0] + [counts[n] for n in sorted(counts)]).tolist()))
    while left:
        longest = max(left)
        rest = {n: c - (n == longest) for n, c in left.items() if c > (n == longest)}
        chosen = fullest(rest, capacity - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[n] // k for n, k in chosen.items())
        offset = 0
        for n, k in chosen.items():
            runs.append((before[n] + used[n], n, k, offset, sequence))
            used[n] += k * times
            left[n] -= k * times
            offset += n * k
            if not left[n]:
                del left[n]
        sequence += times
    return Plan(*np.array(sorted(runs), np.int64).reshape(-1, 5).T, sequence)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document with ``sequence_id`` and its ``offset`` there.

    The tokenizer must drop white space and know no token across it. Only ``doc_id`` and ``text`` are
    read, so other columns may have any name; repeated documents are packed each. An empty table gives
    no pieces. The pieces are numbered by length in one sort over all tasks, so a length that a third of
    them share is no single task's work.
    """
    pieces = materialize(cut_pieces(docs, tokenizer_file, capacity), "pieces")
    # at most one row for each length that fits a sequence
    plan = plan_sequences({r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}, capacity)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = plan.places(batch.column("rank").to_numpy() - 1)
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, found)],
                                                 [*batch.schema.names[:-1], "sequence_id", "offset"])

    order = [F.col(c) for c in ("length", "doc_id", "piece")]
    return global_rank(pieces, order).mapInArrow(place, f"{PIECES}, sequence_id long, offset long")
