import math
import random
from collections import Counter, defaultdict

from vitrine.llm import language_model as lm


def brute(training, text):
    """The same model from plain dictionaries."""
    pairs = Counter()
    for t in training:
        words = ["<s>", *(t or "").lower().split(), "</s>"]
        pairs.update(zip(words, words[1:]))
    count, followed, after = Counter(), Counter(), defaultdict(list)
    for (v, w), n in pairs.items():
        count[w] += n
        followed[w] += 1
        after[v].append(n)

    def discount(values):
        d = lm.discounts([sum(x == k for x in values) for k in (1, 2, 3, 4)])
        return lambda n: d[min(n, 3) - 1] if n else 0

    d2, d1 = discount(pairs.values()), discount(followed.values())
    score = base = 0
    words = ["<s>", *(text or "").lower().split(), "</s>"]
    for v, w in zip(words, words[1:]):
        lower = (followed[w] - d1(followed[w])) / len(pairs) + sum(map(d1, followed.values())) / len(pairs) / (len(count) + 1)
        total = sum(after[v])
        score += math.log10((pairs[v, w] - d2(pairs[v, w])) / total + sum(map(d2, after[v])) / total * lower if total else lower)
        base += math.log10((count[w] + 0.5) / (sum(count.values()) + 0.5 * (len(count) + 1)))
    return len(words) - 1, sum(count[w] > 0 for w in words[1:]), base, score


def test_scores_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lm, "RUN_PAIRS", 300)
    rng = random.Random(6)
    vocabulary = [f"Wö{i}" for i in range(150)]
    texts = [" ".join(rng.choice(vocabulary[: rng.choice([5, 30, 150])]) for _ in range(rng.randrange(60))) for _ in range(120)]
    texts += [None, "", " \t\n", "one", texts[3]]
    train = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, token string")
    model = lm.train(train.repartition(4))
    unseen = ["wö1 new wö2 wö3", "quite other words", None, "wö1 " * 50_000]
    docs = train.unionByName(spark.createDataFrame([(900 + i, t, None) for i, t in enumerate(unseen)], train.schema))
    got = {r[0]: tuple(r)[1:] for r in lm.score_documents(model, docs).collect()}
    for i, text in [*enumerate(texts), *((900 + i, t) for i, t in enumerate(unseen[:3]))]:
        n_tokens, n_known, base, score = brute(texts, text)
        assert got[i][:2] == (n_tokens, n_known)
        assert math.isclose(got[i][2], base, rel_tol=1e-9) and math.isclose(got[i][3], score, rel_tol=1e-6), i
    assert got[903][0] == 50_001
    vocabulary = {w for t in texts for w in (t or "").lower().split()} | {"</s>"}
    assert model.types == len(vocabulary)


def test_empty_training(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert lm.score_documents(lm.train(docs.limit(0)), docs).first()["n_known"] == 0
