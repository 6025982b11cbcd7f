from collections import defaultdict

from vitrine.llm import mixing


def water_fill(sizes, weights, share=1.5, most=2):
    """Targets by trying: give by weight, fix those above their limit, share again."""
    left, open_, out = share * sum(sizes), set(range(len(sizes))), {}
    while open_:
        rate = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * rate > most * sizes[i]}
        if not full:
            return {**out, **{i: weights[i] * rate for i in open_}}
        for i in full:
            out[i] = most * sizes[i]
            left -= out[i]
        open_ -= full
    return out


def rows():
    out = [(i, " ".join(f"w{i}_{j}" for j in range(40 + i % 7)), f"s{i % 5}", "x") for i in range(200)]
    out += [(900 + i, "long " * 2500 + "end\n", None, None) for i in range(3)]
    return out + [(1000, None, "s1", None), (1001, " \n", "s9", None), (1002, "", None, None), (1003, "\tone two  three ", "ß", "y")]


def test_mix_takes_each_target_exactly(spark):
    data = rows()
    docs = spark.createDataFrame(data, "doc_id long, text string, source string, shard string").repartition(5)
    mix = mixing.mix_sources(docs)
    got = [r.asDict() for r in mix.collect()]
    size = {i: len((t or "").split()) for i, t, _, _ in data}
    names = sorted({s for _, _, s, _ in data if s is not None}) + [None]
    per_source = [sum(size[i] for i, _, s, _ in data if s == n) for n in names]
    want = water_fill(per_source, [(3, 1, 2)[k % 3] for k in range(len(names))])
    taken, of_doc, shards = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in got:
        assert len(r["text"].split()) == r["words"]
        taken[r["source"]] += r["words"]
        of_doc[r["doc_id"]] += r["words"]
        shards[r["shard"]] += 1
    for k, name in enumerate(names):
        assert abs(taken[name] - want[k]) <= 1, (name, taken[name], want[k])
    assert all(n <= 2 * size[i] for i, n in of_doc.items())
    assert len(shards) == 16 and max(shards.values()) - min(shards.values()) <= 4
    assert len({(r["doc_id"], r["block"], r["repeat"]) for r in got}) == len(got)
    whole = {i: t for i, t, _, _ in data}
    for i in {r["doc_id"] for r in got}:
        parts = sorted((r["block"], r["text"], r["words"]) for r in got if r["doc_id"] == i and r["repeat"] == 0)
        if sum(p[2] for p in parts) == size[i]:
            assert "".join(p[1] for p in parts) == whole[i]
    assert sorted(map(str, got)) == sorted(str(r.asDict()) for r in mixing.mix_sources(docs.repartition(3)).collect())


def test_shards_follow_the_hypergeometric_law(spark):
    """Each shard draws 32 of 512 blocks; 128 are of the first source, so 8 on average."""
    blocks = spark.createDataFrame([(0, 128), (1, 384)], "source_no int, blocks long")
    counts = []
    for seed in range(10):
        ends = {r["source_no"]: r["ends"] for r in mixing.shard_quotas(blocks, 4, seed).collect()}
        assert ends[0][-1] == 128 and ends[1][-1] == 384
        first = [b - a for a, b in zip([0, *ends[0]], ends[0])]
        second = [b - a for a, b in zip([0, *ends[1]], ends[1])]
        assert all(a + b == 32 for a, b in zip(first, second))
        counts += first
    variance = sum((c - 8) ** 2 for c in counts) / len(counts)
    expected = 32 * 0.25 * 0.75 * (512 - 32) / 511
    assert 0.65 * expected < variance < 1.4 * expected


def test_empty_table(spark):
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
