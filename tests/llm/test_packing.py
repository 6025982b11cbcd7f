import os
import random
import struct
import zlib
from itertools import combinations

import pytest
from tokenizers import Tokenizer

from vitrine.llm import packing, tokens


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check_layout(rows, capacity):
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for spans in by_sequence.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by_sequence)


def test_every_token_is_packed_once(spark, tokenizer_file):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("aeiouklmnrstéß") for _ in range(rng.randint(1, 8)))
    texts = [None, "", " ", "\n\n", "One  TWO\tthree four five", "é ́x ǅ don't <|endoftext|>x 12,5%",
             "x" * 5000, *(" ".join(word() for _ in range(rng.randint(1, 900))) for _ in range(60))]
    texts += texts[:5] + [texts[-1]] * 3
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(4)
    rows = packing.pack_documents(docs, tokenizer_file, 256).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    want = []
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for start in range(0, len(ids), 256):
            part = ids[start:start + 256]
            want.append((i, start // 256, start, len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part))))
    assert sorted(r[:5] for r in rows) == want
    assert check_layout(rows, 256) <= -(-sum(w[3] for w in want) // 256) + 1
    assert packing.pack_documents(docs.limit(0), tokenizer_file).count() == 0


def test_long_texts_are_encoded_in_sections(tokenizer_file, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_WORDS", 5)
    rng = random.Random(5)
    text = "".join(rng.choice(["ab", "c", " ", "  ", "\n", " \n", "d e"]) for _ in range(500))
    parts = list(tokens.sections(text, 20))
    assert "".join(parts) == text and len(parts) > 10
    monkeypatch.setattr(packing, "sections", lambda t: tokens.sections(t, 20))
    got = [int(i) for ids in packing.document_ids(tokenizer_file, text) for i in ids]
    assert got == Tokenizer.from_file(tokenizer_file).encode(text, add_special_tokens=False).ids + [0]


def test_fullest_combination_matches_all_subsets():
    rng = random.Random(6)
    for _ in range(200):
        pieces = [rng.randint(1, 30) for _ in range(rng.randint(0, 9))]
        room = rng.randint(0, 60)
        best = max(sum(c) for n in range(len(pieces) + 1) for c in combinations(pieces, n) if sum(c) <= room)
        chosen = packing.fullest({n: pieces.count(n) for n in pieces}, room)
        assert sum(n * k for n, k in chosen.items()) == best
        assert all(k <= pieces.count(n) for n, k in chosen.items())


def test_plan_of_many_pieces_is_short():
    counts = {n: 10**9 + n for n in range(1, 2049)}
    plan = packing.plan_sequences(counts)
    assert len(plan.first) < 20_000
    assert plan.sequences <= sum(n * c for n, c in counts.items()) / 2048 * 1.0001


def test_words_keep_their_ids_when_others_are_forgotten(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_WORDS", 50)
    rng, asked = random.Random(7), []

    def encode(words):
        asked.extend(words)
        return [[len(w), *map(ord, w)] for w in words]

    table = tokens.WordTable(encode)
    for _ in range(400):
        words = ["common", "often", *(f"w{rng.randrange(10**6)}" for _ in range(5)), "", "common"]
        assert table.look_up(words)[0].tolist() == [i for w in words for i in (len(w), *map(ord, w))]
    assert asked.count("common") == asked.count("often") == 1 and len(table._places) < 70


def test_words_are_encoded_as_one_text(tokenizer_file):
    tokenizer, asked = Tokenizer.from_file(tokenizer_file), []

    class Counting:
        def encode_batch_fast(self, texts, **settings):
            asked.append(len(texts))
            return tokenizer.encode_batch_fast(texts, **settings)

        def __getattr__(self, name):
            return getattr(tokenizer, name)

    encode = packing.word_encoder(Counting())
    single = lambda words: [tokenizer.encode(w, add_special_tokens=False).ids for w in words]
    words = [f"{a}{b}" for a in ("Wörter", "ΑΣ", "日本語", "ab", "É") for b in ("", ",", "?!", "$$$")]
    assert encode(words) == single(words) and asked == [1, 0]
    # the last letters are written as several characters, so parts can't be counted
    mixed = [*words, "don't", "a,b", "12,5", "", "!", "…", "x…", "é", "<|endoftext|>", "İ", "क़a"]
    assert encode(mixed) == single(mixed)
    assert encode(mixed[:-2]) == single(mixed[:-2]) and encode([""]) == [[]] and encode(["!"]) == single(["!"])
