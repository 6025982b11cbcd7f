import random

from vitrine.llm import toxicity


def test_held_out_accuracy(spark):
    """Made-up words; a few of them, with varying endings, mark the toxic texts."""
    rng = random.Random(4)
    plain = ["".join(rng.choice("aeioubcdfglmnprst") for _ in range(rng.randint(2, 8))) for _ in range(800)]
    marked = ["zorkle", "quibbax", "vexmor", "wuzzful"]

    def text(toxic):
        words = [rng.choice(plain) for _ in range(rng.randint(20, 300))]
        for _ in range(3 * toxic):
            words[rng.randrange(len(words))] = rng.choice(marked) + rng.choice(["", "s", "ing", ","])
        return " ".join(words)

    truth = {i: int(i % 5 == 0) for i in range(1200)}
    rows = [(i, text(y), "x") for i, y in truth.items()]
    docs = spark.createDataFrame(rows + [(9001, None, None), (9002, "", None), (9003, "word " * 200_000, None)],
                                 "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, y) for i, y in truth.items() if i % 3] + [(9002, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    got = {r["doc_id"]: r["s"] for r in docs.select("doc_id", toxicity.toxicity_score(model, docs["text"]).alias("s")).collect()}
    assert len(got) == len(rows) + 3 and all(0 <= s <= 1 for s in got.values())
    held = [i for i in truth if i % 3 == 0]
    assert sum((got[i] >= 0.3) == truth[i] for i in held) > 0.95 * len(held)
    assert got[9001] == got[9002] < 0.3 and got[9003] < 0.3


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r[0] for r in docs.select(toxicity.toxicity_score(model, docs["text"])).collect()] == [0.5]
