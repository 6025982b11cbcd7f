"""Remove repeated lines from a corpus, exact and slightly altered ones.

Lines are compared in lower case with single spaces.  Equal lines form a group; lines of
at least five words also join a group when they are near copies, with an edit similarity
of 0.8 or more.  Near copies are looked for among the lines that share one of ten sampled
runs of three words; those with unlike lengths or SimHashes are set aside, all others are
compared in full.  Each group keeps its first occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from vitrine.llm.buckets import broadcast_if_small, bucket_groups, group_links
from vitrine.llm.sequences import common_length, common_lengths, in_order, similarity
from vitrine.llm.words import mix, shingle_hashes, split_words, text_blocks
from vitrine.operators.graph import connected_components
from vitrine.session import materialize

FUZZY_WORDS = 5
MIN_SIMILARITY = 0.8
#: A line of up to ten words has all its runs as keys, a longer one those with the least hashes.
RUN_WORDS = 3
KEYS = 10
#: A mark holds a SimHash in its low bits and the length of the line in eighths of a power of two above them.
HASH_BITS = 56
#: Lines with one word in five replaced differ in about 16 bits, and in more than this in one case of fifty.
MAX_BITS = 22
#: Edit similarity 0.8 allows lengths of two to three, which are 4.7 eighths, and one for rounding.
MAX_LENGTHS = 5
#: Share of the words that a line holds once which a near copy has too, in the same order. Lines of edit similarity
#: 0.8 share two thirds and more unless most of their words have typing errors; others rarely share half.
SHARED_WORDS = 0.5
#: Up to this many lines are compared one by one; more are compared at once, after counting the words they share.
FEW_LINES = 8
#: How much similarity a comparison between shared words may miss.
LACKING = 0.1
#: Texts are marked in pieces of about this many bytes; what is computed for their words takes many times as much.
MARK_BYTES = 1 << 18
BYTE_ONES = np.uint64(0x0101010101010101)


def simhashes(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """SimHash of each run of word hashes that begins at ``starts``."""
    if not len(starts):
        return np.zeros(0, np.int64)
    sizes = np.diff(np.append(starts, len(hashes)))
    # eight bits are counted at once, each in a byte, which holds the count of 255 words
    parts = -(-sizes // 255)
    first = np.cumsum(parts) - parts
    begin = np.repeat(starts - 255 * first, parts) + 255 * np.arange(parts.sum())
    ones = np.empty((len(begin), 8, 8), np.uint8)
    for bit in range(8):
        ones[:, :, bit] = np.add.reduceat(hashes >> np.uint64(bit) & BYTE_ONES, begin).astype("<u8").view(np.uint8).reshape(-1, 8)
    counts = np.add.reduceat(ones.reshape(-1, 64), first, axis=0, dtype=np.int32) if len(begin) > len(starts) else ones.reshape(-1, 64)
    return np.packbits(counts > (sizes // 2)[:, None], axis=1, bitorder="little").view("<i8").ravel()


def _following(values: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """For each word of the lines that start at ``begin`` the value of the next one; the first follows the last."""
    out = np.roll(values, -1)
    out[np.append(begin[1:], len(values)) - 1] = values[begin]
    return out


def _pairs(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash for each word with the next word of its line, the last with the first; single words
    would make all lines of common words alike."""
    return mix(hashes * np.uint64(0x9FB21C651E98DF25) + _following(hashes, starts))


def _run_keys(hashes: np.ndarray, begin: np.ndarray, line: np.ndarray, place: np.ndarray) -> pa.ListArray:
    """The sampled runs of each line, which goes on from its last word to its first; short lines have none."""
    size = np.diff(np.append(begin, len(hashes)))
    runs, word = hashes, hashes
    for _ in range(1, RUN_WORDS):
        word = _following(word, begin)
        runs = runs * np.uint64(0xD6E8FEB86659FD93) + word
    room = np.uint64(64 - len(begin).bit_length())
    runs = mix(runs)
    order = np.argsort(line.astype(np.uint64) << room | runs >> (np.uint64(64) - room))
    keys = runs[order[(place < KEYS) & (size >= FUZZY_WORDS)[line]]]
    counts = np.where(size >= FUZZY_WORDS, np.minimum(size, KEYS), 0)
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)),
                                    pa.array(keys.astype(np.uint32).view(np.int32)))


def line_marks(docs: DataFrame) -> DataFrame:
    """``(doc_id, line_no, line, words, mark, keys)`` of every line with a word: a hash of its words, their
    number, its SimHash with its length, and the keys under which near copies are looked for."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_blocks(batch, limit=MARK_BYTES):
                found = split_words(texts)
                if not len(found.hashes):
                    continue
                breaks = np.flatnonzero(np.frombuffer(found.data, np.uint8) == 10)
                line = np.searchsorted(breaks, found.start)
                begin = np.flatnonzero(np.diff(line, prepend=-1))
                text_start = np.searchsorted(breaks, np.cumsum([0] + [len(t) + 1 for t in texts])[:-1])
                owner = np.searchsorted(text_start, line[begin], "right") - 1
                size = np.diff(np.append(begin, len(line)))
                # the hash of a line depends on its words and their order
                place = np.arange(len(line)) - np.repeat(begin, size)
                whole = np.add.reduceat(shingle_hashes(found.hashes, 1) * (2 * place.astype(np.uint64) + np.uint64(1)), begin)
                # spaces between words do not count towards the length, so that more of them change nothing
                length = np.add.reduceat(found.end - found.start, begin) + size - 1
                marks = (simhashes(_pairs(found.hashes, begin), begin) & ((1 << HASH_BITS) - 1)
                         | (8 * np.log2(length)).astype(np.int64) << HASH_BITS)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, len(texts)).take(pa.array(owner)),
                    pa.array((line[begin] - text_start[owner]).astype(np.int32)), pa.array(whole.view(np.int64)),
                    pa.array(size.astype(np.int32)), pa.array(marks),
                    _run_keys(found.hashes, begin, np.repeat(np.arange(len(begin)), size), place)],
                    ["doc_id", "line_no", "line", "words", "mark", "keys"])

    return docs.select("doc_id", "text").mapInArrow(mark, "doc_id long, line_no int, line long, words int, mark long, keys array<int>")


def _near_marks(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    lengths = (many >> HASH_BITS & 255) - (one >> HASH_BITS & 255)
    return (np.bitwise_count((many ^ one) & ((1 << HASH_BITS) - 1)) <= MAX_BITS) & (np.abs(lengths) <= MAX_LENGTHS)


class _SharedWords:
    """How many of the words that a line holds once each other line of a group holds once too."""

    def __init__(self, once: list[dict[str, int]]):
        number: dict[str, int] = {}
        words = np.fromiter((number.setdefault(w, len(number)) for line in once for w in line), np.int64)
        self.sizes = np.fromiter(map(len, once), np.int64, len(once))
        line = np.repeat(np.arange(len(once)), self.sizes)
        # a word of one line alone is shared with none
        common = np.bincount(words, minlength=1)[words] > 1
        self._words, line = words[common], line[common]
        self._first = np.searchsorted(line, np.arange(len(once) + 1))
        self._lines = line[np.argsort(self._words, kind="stable")]
        self._ends = np.cumsum(np.bincount(self._words, minlength=len(number)))

    def with_line(self, at: int) -> np.ndarray:
        words = self._words[self._first[at]:self._first[at + 1]]
        begin = np.where(words > 0, self._ends[words - 1], 0)
        sizes = self._ends[words] - begin
        places = np.arange(sizes.sum()) + np.repeat(begin - np.cumsum(sizes) + sizes, sizes)
        return np.bincount(self._lines[places], minlength=len(self.sizes))


def _line_items(items: np.ndarray) -> np.ndarray:
    """Marks, texts, lengths and words, the places of the words that a line holds once, in order, and its place in the group."""
    out = np.empty(len(items), [("mark", "<i8"), ("text", object), ("length", "<i8"), ("line", object), ("at", "<i8"), ("shared", object)])
    for i, x in enumerate(items):
        words = x["text"].split(" ")
        last = dict(zip(words, range(len(words))))
        if len(last) < len(words):
            first = dict(zip(reversed(words), range(len(words) - 1, -1, -1)))
            last = {w: at for w, at in last.items() if first[w] == at}
        out[i] = x["mark"], x["text"], len(x["text"]), (words, last), i, None
    if len(items) > FEW_LINES:
        out["shared"] = _SharedWords([once for _, once in out["line"]])
    return out


def _similar(a: tuple[list[str], dict[str, int]], b: tuple[list[str], dict[str, int]], total: int) -> bool:
    """Whether the edit similarity of two lines of together ``total`` characters is high enough. Words that both
    hold once, in the same order, decide most cases: too few of them mean unlike lines; otherwise only what lies
    between them is compared. That finds nearly all that the lines have in common, so they are compared as a
    whole only if little is lacking."""
    (words_a, once_a), (words_b, once_b) = a, b
    least = SHARED_WORDS * min(len(once_a), len(once_b))
    if len(once_a.keys() & once_b.keys()) < least:
        return False
    chain = [w for w in once_a if w in once_b]
    places = [once_b[w] for w in chain]
    if places != sorted(places):
        chain = in_order(chain, once_b)
        if len(chain) < least:
            return False
    if chain:
        # each of these words but one also has a space on one side
        known, open_gaps, room, from_a, from_b = sum(map(len, chain)) + len(chain) - 1, [], 0, 0, 0
        if 2 * known >= MIN_SIMILARITY * total:
            return True
        for to_a, to_b in [*((once_a[w], once_b[w]) for w in chain), (len(words_a), len(words_b))]:
            if to_a > from_a and to_b > from_b:
                gap_a, gap_b = " ".join(words_a[from_a:to_a]), " ".join(words_b[from_b:to_b])
                if gap_a == gap_b:
                    known += len(gap_a)
                else:
                    open_gaps.append((gap_a, gap_b))
                    room += min(len(gap_a), len(gap_b))
            from_a, from_b = to_a + 1, to_b + 1
        for gap_a, gap_b in open_gaps:
            # what is left to compare may no longer matter
            if 2 * known >= MIN_SIMILARITY * total or 2 * (known + room) < (MIN_SIMILARITY - LACKING) * total:
                break
            known += common_length(gap_a, gap_b)
            room -= min(len(gap_a), len(gap_b))
        if not MIN_SIMILARITY - LACKING <= 2 * known / total < MIN_SIMILARITY:
            return 2 * known >= MIN_SIMILARITY * total
    return similarity(" ".join(words_a), " ".join(words_b)) >= MIN_SIMILARITY


def _near_lines(one: np.void, many: np.ndarray) -> np.ndarray:
    """Compares the lines whose marks are near; a group holds many that are near to others only."""
    # lengths too far apart exclude the similarity
    near = _near_marks(one["mark"], many["mark"]) & (
        2 * np.minimum(one["length"], many["length"]) >= MIN_SIMILARITY * (one["length"] + many["length"]))
    if np.count_nonzero(near) > FEW_LINES:
        # most lines of a large group share a passage only; counting words for all at once is much faster
        shared, at = one["shared"], many["at"]
        near &= shared.with_line(one["at"])[at] >= SHARED_WORDS * np.minimum(shared.sizes[one["at"]], shared.sizes[at])
    left = np.flatnonzero(near)
    if len(left) > FEW_LINES:
        near[left] = 2 * common_lengths(one["text"], many["text"][left]) >= MIN_SIMILARITY * (one["length"] + many["length"][left])
        return near
    for i in left:
        near[i] = _similar(one["line"], many["line"][i], int(one["length"] + many["length"][i]))
    return near


def near_line_groups(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """``(line, component)`` of the distinct lines that are near copies of another one."""
    keyed = distinct.select(F.explode(F.array_distinct("keys")).alias("key"), F.col("line").alias("id"), F.col("mark").alias("item"))
    # lines that share several keys are mostly found in equal groups, which are read once
    likely = materialize(bucket_groups(keyed, _near_marks).select(
        F.xxhash64("ids").alias("key"), F.explode("ids").alias("id")), "likely_lines")
    wanted = materialize(likely.select(F.col("id").alias("line")).distinct().join(distinct, "line").groupBy("first.doc_id").agg(
        F.collect_list(F.struct("line", "first.line_no", "mark")).alias("wanted")), "wanted_lines")

    def plain(line: Column) -> Column:
        return F.lower(F.trim(F.regexp_replace(line, r"[\x20\x09-\x0D]+", " ")))

    texts = docs.select("doc_id", F.split("text", "\n").alias("lines")).join(broadcast_if_small(wanted), "doc_id").select(F.explode(
        F.transform("wanted", lambda w: F.struct(w["line"].alias("id"), F.struct(
            w["mark"].alias("mark"), plain(F.get("lines", w["line_no"])).alias("text")).alias("item")))).alias("t"))
    links = group_links(likely.join(texts.select("t.*"), "id"), _near_lines, _line_items)
    return connected_components(links).withColumnRenamed("node", "line")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with ``text`` less every line that repeats an earlier one, and ``removed_lines``.

    Earlier means a smaller doc_id, then a smaller line number. Lines without words stay.
    A document may be left without text; null texts stay null; other columns pass through.
    Two different lines are taken for equal when their 64-bit hashes agree.
    """
    marks = materialize(line_marks(docs).drop("words"), "line_marks")
    place = F.struct("doc_id", "line_no")
    distinct = materialize(marks.groupBy("line").agg(
        F.min(place).alias("first"), F.count("*").alias("n"), F.max("mark").alias("mark"), F.max("keys").alias("keys")), "distinct_lines")
    groups = near_line_groups(docs, distinct)
    repeated = distinct.join(groups, "line", "left").filter("n > 1 or component is not null").select(
        "line", "first", F.coalesce("component", "line").alias("component"))
    kept = repeated.groupBy("component").agg(F.min("first").alias("kept"))
    dropped = marks.join(repeated.join(kept, "component").select("line", "kept"), "line").filter(place != F.col("kept"))
    dropped = materialize(dropped.groupBy("doc_id").agg(F.collect_set("line_no").alias("__dropped")), "dropped_lines")

    @F.pandas_udf("string")
    def without(text: pd.Series, numbers: pd.Series) -> pd.Series:
        return pd.Series([None if t is None or n is None else _without(t, set(n)) for t, n in zip(text, numbers)], dtype=object)

    # a later filter on the text would otherwise have Spark compute it twice, with twice the Python processes
    without = without.asNondeterministic()
    touched = F.col("__dropped").isNotNull()
    return (docs.join(broadcast_if_small(dropped, 200_000), "doc_id", "left")
            .withColumn("__text", without(F.when(touched, F.col("text")), F.col("__dropped")))
            .withColumns({"text": F.when(touched, F.col("__text")).otherwise(F.col("text")),
                          "removed_lines": F.when(touched, F.size("__dropped")).otherwise(0)}).drop("__dropped", "__text"))


def _without(text: str, numbers: set[int]) -> str:
    return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in numbers)
