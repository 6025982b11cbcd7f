import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from vitrine.llm import buckets, simhash


def brute_fingerprint(text, size=3):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_keys_are_shared_by_every_pair_within_three_bits():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 400).astype(np.int64)
    for errors in (0, 1, 2, 3):
        other = base.copy()
        for i in range(len(other)):
            for b in rng.choice(64, errors, replace=False):
                other[i] = np.int64(np.uint64(other[i]) ^ np.uint64(1 << int(b)))
        a = set(zip(*map(list, simhash.golay_keys(base))))
        b = set(zip(*map(list, simhash.golay_keys(other))))
        assert {row for row, _ in a & b} == set(range(len(base)))


def test_groups_match_brute_force(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)]
    rows, text = [], [rng.choice(vocabulary) for _ in range(300)]
    for i in range(90):
        edited = list(text)
        for _ in range(rng.choice([0, 1, 2, 6])):
            edited[rng.randrange(len(edited))] = rng.choice(vocabulary)
        if rng.random() < 0.1:
            text = [rng.choice(vocabulary) for _ in range(300)]
        rows.append((i * 3, " ".join(edited), "x"))
    rows += [(900, None, None), (901, "", "y"), (902, " \n\t", None), (903, "One", None), (904, "ONE ", None),
             (905, "Ünï code x", None), (906, "long " * 200_000, None)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicate_groups(docs).collect()}
    marks = {i: brute_fingerprint(t) for i, t, _ in rows}
    want = components(marks, [(a, b) for a, b in combinations(marks, 2) if (marks[a] ^ marks[b]).bit_count() <= 3])
    assert {i: (f % 2**64, c) for i, (f, c) in got.items()} == {i: (marks[i], want[i]) for i in marks}
    assert len(set(want.values())) > 3
    kept = simhash.keep_one_per_group(docs)
    assert {r["doc_id"] for r in kept.collect()} == set(want.values()) and kept.columns == docs.columns


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("block", [5, 2000])
@pytest.mark.parametrize("pair", [None, lambda a, b: (a - b).between(-4, 4)])
def test_large_buckets_lose_no_connection(spark, monkeypatch, block, pair):
    monkeypatch.setattr(buckets, "BLOCK", block)
    rng = random.Random(3)
    items = {i: rng.randrange(200) for i in range(40)}
    keyed = spark.createDataFrame([(i % 2, i, v) for i, v in items.items()], "key long, id long, item long")
    links = buckets.bucket_links(keyed, lambda x, many: abs(many - x) <= 4, pair).collect()
    want = components(items, [(a, b) for a, b in combinations(items, 2) if a % 2 == b % 2 and abs(items[a] - items[b]) <= 4])
    assert components(items, [(r["src"], r["dst"]) for r in links]) == want


def test_keyed_rows_are_not_broadcast(spark, capsys):
    keyed = spark.range(1000).selectExpr("explode(sequence(0L, 49L)) as key", "id", "id as item")
    buckets.bucket_links(keyed, lambda one, many: many == one).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
