"""Toxicity scores from how well two zstandard dictionaries compress a text.

One dictionary is trained on ordinary text, the other also on words that are typical of
toxic text.  A text is cut into windows; a window that holds toxic wording is shorter
when compressed with the second dictionary.  The differences are calibrated to a
probability on labelled texts that the dictionaries have not seen.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, functions as F

from vitrine.llm.words import split_words
from vitrine.session import materialize

#: The classifier is fitted on about this many labelled texts, picked by a hash of their doc_id.
SAMPLE_TEXTS = 15_000
WINDOW_WORDS = 40
GRAM_BYTES = 5
#: A typical word belongs in the toxic dictionary if at least this share of the toxic texts hold it.
WORD_SHARE = 0.03
#: How many times less often ordinary texts hold what is typical of toxic ones.
TIMES_RARER = 20
ORDINARY_BYTES = 120
#: Every window begins with these bytes, which both dictionaries hold. Without them zstandard stores
#: a window as it is when little can be saved, and a single match would not show.
OPENING = bytes(range(128, 192))


def _words(text: str | None) -> list[bytes]:
    w = split_words([(text or "").encode()])
    return [w.data[s:e] for s, e in zip(w.start.tolist(), w.end.tolist())]


def _grams(word: bytes) -> set[bytes]:
    word = b" " + word
    return {word[i:i + GRAM_BYTES] for i in range(max(1, len(word) - GRAM_BYTES + 1))}


def train_dictionaries(texts: list[str], toxic: list[int]) -> tuple[bytes, bytes]:
    """Contents of the ordinary and the toxic dictionary.

    A word is typical when it holds a piece that at least 1.5 % of the toxic texts have and
    ordinary ones have far less often. All typical words that are common enough in toxic
    texts are kept, three times over, as zstandard indexes every third position of a dictionary only.
    """
    seen = [Counter(), Counter()]
    pieces = [Counter(), Counter()]
    size = [0, 0]
    for text, label in {t: y for t, y in zip(texts, toxic)}.items():
        words = set(_words(text))
        seen[label].update(words)
        pieces[label].update(set().union(*map(_grams, words)))
        size[label] += 1

    def typical(found: list[Counter], least: float) -> set[bytes]:
        return {x for x, n in found[1].items() if n >= least and n * max(1, size[0]) >= TIMES_RARER * size[1] * (found[0][x] + 0.5)}

    marks = typical(pieces, max(3, 0.015 * size[1]))
    chosen = sorted((w for w in typical(seen, max(2, WORD_SHARE * size[1])) if _grams(w) & marks), key=lambda w: (-seen[1][w], w))
    marked = b" ".join([b"", *chosen]) + b" "
    marked += b" " * ((1 - len(marked)) % 3)
    ordinary = b" ".join(w for w, _ in sorted(seen[0].items(), key=lambda x: (-x[1], x[0]))[:200])[:ORDINARY_BYTES]
    return ordinary + OPENING, marked * 3 + ordinary + OPENING


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    # the fast strategy with a target length stores literals as they are, so lengths differ by matches alone
    settings = zstandard.ZstdCompressionParameters(
        window_log=max(13, len(content).bit_length() + 1), hash_log=14, chain_log=14, search_log=1, min_match=5, target_length=1,
        strategy=zstandard.STRATEGY_FAST,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_dict_id=0, write_checksum=0)
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


@dataclass
class Model:
    ordinary: bytes
    toxic: bytes
    weights: np.ndarray

    def distances(self, texts: list[str | None]) -> np.ndarray:
        """Per text: mean and greatest window difference, marked windows, and a constant."""
        plain, marked = _compressor(self.ordinary), _compressor(self.toxic)
        rows = []
        for text in texts:
            words = _words(text)
            windows = [OPENING + b" ".join([b"", *words[i:i + WINDOW_WORDS], b""]) for i in range(0, len(words), WINDOW_WORDS)]
            saved = np.array([len(plain.compress(w)) - len(marked.compress(w)) for w in windows] or [0])
            # few words tell little: short texts are taken as if they filled one window
            rows.append((saved.mean(), saved.max(), (saved >= 4).sum() / len(saved) ** 0.5, 1 / (1 + len(words) / 40), 1))
        return np.array(rows, float).reshape(-1, 5)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.distances(texts) @ self.weights, -30, 30)))


def calibrate(x: np.ndarray, y: np.ndarray, penalty: float = 0.01) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty * np.eye(len(w)), x.T @ (y - p) - penalty * w)
        w += np.clip(step, -5, 5)
    return w


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_TEXTS) -> Model:
    """Fit on labelled texts: half train the dictionaries, the other half calibrate.

    Rows with a null label are left out; a document with several labels has the greatest.
    Without any labelled row every score is 0.5.
    """
    known = labels.filter("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("label"))
    share = min(1.0, sample / max(1, known.count()))
    drawn = known.withColumn("draw", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))).filter(F.col("draw") < int(share * (1 << 30)))
    # about ``sample`` rows of three numbers, whatever the size of the corpus
    texts = materialize(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"), "labelled_texts")
    first = texts.filter("draw % 2 = 0").toPandas().sort_values(["draw", "doc_id"])
    model = Model(*train_dictionaries(first["text"].fillna("").tolist(), first["label"].astype(int).tolist()), np.zeros(5))

    @F.pandas_udf("array<double>")
    def distances(text: pd.Series) -> pd.Series:
        return pd.Series(list(model.distances(text.tolist())))

    second = texts.filter("draw % 2 = 1").select("draw", "doc_id", "label", distances("text").alias("x")).toPandas()
    if len(second):
        second = second.sort_values(["draw", "doc_id"])
        model.weights = calibrate(np.stack(second["x"].tolist()), second["label"].to_numpy(float))
    return model


def toxicity_score(model: Model, text: Column) -> Column:
    """Probability that a whole text is toxic; null counts as an empty text."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.scores(batch.tolist()))

    return score(text)
