import random

from vitrine.llm import decontamination


def test_leaks_and_paraphrases_are_found(spark):
    rng = random.Random(11)
    common = ["the", "of", "and", "a", "to", "is"]
    word = lambda: rng.choice(common) if rng.random() < 0.4 else "".join(rng.choice("abcdefghiklmnoprst") for _ in range(rng.randint(3, 8)))
    text = lambda n: [word() for _ in range(n)]
    items = {i: text(rng.randint(16, 60)) for i in range(40)}
    rows, want = [], set()
    for i in range(300):
        body = text(rng.randint(30, 600))
        if i % 3 == 0:
            item = rng.randrange(40)
            part = list(items[item])
            if i % 2:  # a paraphrase changes every tenth word
                for k in range(5, len(part), 10):
                    part[k] = word()
            at = rng.randrange(len(body))
            body[at:at] = part
            want.add((i, item))
        rows.append((i, " ".join(body).capitalize(), "x"))
    rows += [(900, None, None), (901, "", None), (902, " ".join(items[3]), None), (903, "the of " * 200_000, None)]
    want.add((902, 3))
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string").repartition(4)
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(77, None), (78, "")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, bench).collect()}
    assert len(want & got) >= 0.95 * len(want) and not got - want, (len(want), len(want & got), got - want)
    clean = decontamination.drop_leaks(docs, bench)
    assert {r["doc_id"] for r in clean.collect()} == {r[0] for r in rows} - {d for d, _ in got}
    assert decontamination.find_leaks(docs, bench.limit(0)).count() == 0
    assert decontamination.find_leaks(docs.limit(0), bench).count() == 0


def test_leaks_are_found_whatever_the_size_of_the_corpus(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefghiklmnoprst") for _ in range(6))
    item = [w for _ in range(7) for w in ("the", word())] + ["end"]
    replaced = list(item)
    replaced[3], replaced[9] = word(), word()
    # items stand amid words that no other document holds
    texts = [" ".join([word() for _ in range(40)] + part + [word() for _ in range(40)]) for part in (item, replaced, [])]
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    filler = spark.range(10, 20_010).selectExpr("id as doc_id", "concat('the end ', id) as text")
    bench = spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")
    for corpus in (docs, docs.union(filler)):
        assert sorted((r["doc_id"], round(r["common"], 2)) for r in decontamination.find_leaks(corpus, bench).collect()) == [(0, 1.0), (1, 0.87)]
