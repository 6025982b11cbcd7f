import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from vitrine.llm import alignment, tokens


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_groups(files, text):
    """Groups of ids of both vocabularies, found by comparing the whole text's token ends one by one."""
    tokenizer = Tokenizer.from_file(files[0])
    tokenizer.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=files[1])
    whole = " " + text
    coded = tokenizer.encode(whole, add_special_tokens=False)
    table = alignment._byte_of_char()
    bytes_a = [bytes(table[c] for c in t) for t in coded.tokens]
    ids_b = model.encode(text)
    bytes_b = [bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode()
               for p in map(model.id_to_piece, ids_b)]
    if not text or b"".join(bytes_a) != whole.encode() or b"".join(bytes_b) != whole.encode():
        return []
    groups, i, j, at_a, at_b, group = [], 0, 0, 0, 0, ([], [])
    while i < len(bytes_a) or j < len(bytes_b):
        if at_a <= at_b:
            group[0].append(coded.ids[i])
            at_a, i = at_a + len(bytes_a[i]), i + 1
        else:
            group[1].append(ids_b[j])
            at_b, j = at_b + len(bytes_b[j]), j + 1
        if at_a == at_b:
            groups.append(group)
            group = ([], [])
    return groups


def made_up_texts():
    rng = random.Random(9)
    bits = ["a", "the", "Wörter", "don't", "12,5", " ", "  ", "\n", "\t", "é", "é", "日本語", "🙂", "<|endoftext|>", "</s>", " ", "!!", "xk"]
    texts = ["".join(rng.choice([" ", " ", ""]) + rng.choice(bits) for _ in range(rng.randint(1, 60))) for _ in range(150)]
    return [None, "", " ", "a", "under▁score", "x" * 3000, *texts, *texts[:9]]


def test_alignment_matches_plain_comparison(spark, files):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, pairs int").repartition(3)
    got = {r["doc_id"]: r.asDict() for r in alignment.align_tokenizers(docs, *files).collect()}
    groups = [plain_groups(files, t or "") for t in texts]
    links = [Counter((a, b) for g in found for a in g[0] for b in g[1]) for found in groups]
    count = Counter(pair for found in links for pair in found)
    top = {}
    for (a, _), n in count.items():
        top[a] = max(top.get(a, 0), n)
    assert len(got) == len(texts)
    for i, found in enumerate(groups):
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in found)
        assert got[i] == {
            "doc_id": i, "n_a": sum(len(g[0]) for g in found), "n_b": sum(len(g[1]) for g in found), "n_groups": len(found),
            "n_links": sum(links[i].values()), "groups_sha256": hashlib.sha256(written.encode()).hexdigest() if found else "",
            "n_best": sum(n for (a, b), n in links[i].items() if count[a, b] == top[a]),
            "count_sum": sum(n * count[pair] for pair, n in links[i].items())}, repr(texts[i])
    assert alignment.align_tokenizers(docs.limit(0), *files).count() == 0


def test_sections_and_large_groups_change_nothing(files, monkeypatch):
    aligner = alignment.load_aligner(*files)
    text = " ".join(t for t in made_up_texts() if t and "▁" not in t)
    whole = aligner.align(text)
    monkeypatch.setattr(alignment, "sections", lambda t: tokens.sections(t, 50))
    monkeypatch.setattr(alignment, "LARGE_GROUP", 2)
    parts = aligner.align(text)
    assert whole[:2] == parts[:2] and whole[0][2] > 500
    assert (whole[2] == parts[2]).all() and (whole[3] == parts[3]).all()


def test_common_ends_whatever_the_pieces():
    rng = np.random.default_rng(2)
    for _ in range(300):
        a, b = (np.flatnonzero(rng.random(60) < rng.random()) for _ in range(2))
        for steps in (1, 2, 3, 7, 1000):
            at_a, at_b = alignment.common_ends(a, b, steps)
            assert a[at_a].tolist() == b[at_b].tolist() == np.intersect1d(a, b).tolist()


def test_words_are_encoded_as_one_text():
    asked = []

    def encode(texts):
        asked.append(len(texts))
        return [[*f" {t}".replace("?", "").encode()] for t in texts]

    words = ["ab", "é", "x  y", "日本"]
    found = alignment.word_encoder(encode, [bytes([i]) for i in range(256)])
    assert found(words) == [[*f" {w}".encode()] for w in words] and asked == [1]
    assert found([" c", *words, "d\n", ""]) == [[*f" {w}".encode()] for w in (" c", *words, "d\n", "")] and asked == [1, 1, 3]
    assert found(["a", "b?", "c"]) == [[*b" a"], [-1], [*b" c"]]
