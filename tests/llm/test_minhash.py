import hashlib
import random

from vitrine.llm import minhash


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else {()}


def jaccard(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b)


def test_fingerprints_and_edits(spark):
    rng = random.Random(2)
    texts = {i * 7 - 20: " ".join(f"wörd{rng.randrange(3000)}" for _ in range(rng.choice([3, 40, 400]))) for i in range(60)}
    texts |= {1000: None, 1001: "", 1002: "x", 1003: texts[1], 1004: texts[1].upper().replace("Ö", "ö"), 1005: "go on " * 200_000}
    docs = spark.createDataFrame([(i, t, "z") for i, t in texts.items()], "doc_id long, text string, fingerprint string").repartition(6)
    got = {r["doc_id"]: r for r in minhash.edited_fingerprints(docs).collect()}
    assert set(got) == set(texts)
    order = sorted(texts)
    for at, i in enumerate(order):
        text, following = texts[i] or "", texts[order[(at + 1) % len(order)]] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert got[i]["n_chars"] == len(text)
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert abs(got[i]["near_edited"] - jaccard(text, edited)) < 0.2
        assert abs(got[i]["near_next"] - jaccard(text, following)) < 0.2
    assert got[1]["fingerprint"] == got[1003]["fingerprint"] == got[1004]["fingerprint"] != got[8]["fingerprint"]
    assert minhash.edited_fingerprints(docs.limit(0)).count() == 0
    assert minhash.edited_fingerprints(docs.filter("doc_id = 1")).first()["near_next"] == 1


def test_near_copies_are_those_of_comparing_all_pairs(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(12):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([6, 60, 300]))]
        texts += [" ".join(words), " ".join(words)]
        for _ in range(4):
            words = list(words)
            for _ in range(rng.choice([1, 2, 6])):
                words[rng.randrange(len(words))] = f"x{rng.randrange(5000)}"
            texts.append(" ".join(words))
    texts += [None, "", "one", "one"]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if jaccard(texts[i], texts[j]) >= 0.8 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], "doc_id long, text string, item string").repartition(5)
    got = {r["doc_id"]: r["component_id"] for r in minhash.near_copies(docs).collect()}
    assert got == dict(enumerate(group))
    assert len(set(group)) < len(texts) - 12
    assert minhash.near_copies(docs.limit(0)).count() == 0
