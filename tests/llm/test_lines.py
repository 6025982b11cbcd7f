import random
from itertools import combinations, product

import numpy as np

from vitrine.llm import buckets, lines, sequences
from vitrine.llm.buckets import near_groups


def test_similarity():
    assert sequences.common_length("abcbdab", "bdcaba") == 4
    assert sequences.similarity("kitten", "sitting") == 8 / 13
    assert sequences.similarity("", "") == 1 and sequences.similarity("a", "") == 0


def test_one_text_is_compared_with_many_at_once(monkeypatch):
    rng = random.Random(2)
    text = lambda: "".join(rng.choice("abcdé\U0001F600") for _ in range(rng.randint(0, 90)))
    for i in range(200):
        monkeypatch.setattr(sequences, "SIDE_BY_SIDE", (1 << 18, 100)[i % 2])
        one, many = text(), [text() for _ in range(rng.randint(1, 9))]
        assert sequences.common_lengths(one, many).tolist() == [sequences.common_length(one, other) for other in many]


def test_longest_selection_in_order():
    rng = random.Random(1)
    for _ in range(200):
        places = rng.sample(range(20), rng.randint(0, 7))
        found = sequences.in_order(range(len(places)), places)
        assert found == sorted(found) and [places[i] for i in found] == sorted(places[i] for i in found)
        assert len(found) == max(sum(chosen) for chosen in product((0, 1), repeat=len(places)) if (
            kept := [p for p, c in zip(places, chosen) if c]) == sorted(kept))


def test_repeated_and_altered_lines_go(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9)))
    line = lambda n: " ".join(word() for _ in range(n))
    passage, clean = line(60), [line(30) for _ in range(40)]
    altered = [passage.split(" ") for _ in range(30)]
    for words in altered:
        words[rng.randrange(60)] = word()
    texts = {0: f"{clean[0]}\n{passage}\n\n{clean[1]}", 1: f"  {passage.upper()}  \n{clean[2]}", 2: "short one\nShort  ONE\nshort two",
             3: None, 4: "", 5: "\n \n", 6: "z " * 100_000, 7: passage}
    texts |= {10 + i: f"{clean[3 + i]}\n{' '.join(words)}" for i, words in enumerate(altered)}
    docs = spark.createDataFrame([(i, t, "k") for i, t in texts.items()], "doc_id long, text string, line string").repartition(5)
    got = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in lines.drop_repeated_lines(docs).collect()}
    want = {0: (texts[0], 0), 1: (clean[2], 1), 2: ("short one\nshort two", 1), 3: (None, 0), 4: ("", 0), 5: ("\n \n", 0),
            6: (texts[6], 0), 7: ("", 1)}
    assert {i: got[i] for i in want} == want
    found = sum(got[10 + i] == (clean[3 + i], 1) for i in range(30))
    assert found >= 28
    assert all(clean[3 + i] in got[10 + i][0] for i in range(30))
    assert lines.drop_repeated_lines(docs.limit(0)).count() == 0


def test_a_line_is_marked_alike_whatever_surrounds_it(spark):
    shared = "one line of words that stands in two texts"
    docs = spark.createDataFrame([(1, f"before it\n{shared}\nafter it"), (2, shared)], "doc_id long, text string").coalesce(1)
    marks = {r["mark"] for r in lines.line_marks(docs).collect() if r["words"] == 9}
    assert len(marks) == 1
    apart = [r for i in (1, 2) for r in lines.line_marks(docs.filter(f"doc_id = {i}")).collect() if r["words"] == 9]
    assert len(apart) == 2 and apart[0]["keys"] == apart[1]["keys"]


def test_single_pairs_of_near_lines_are_found(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(3000)]
    pairs = []
    for size in (5, 10, 20, 40) * 60:
        line = [rng.choice(words) for _ in range(size)]
        other = list(line)
        for at in rng.sample(range(size), rng.randint(1, size // 5)):
            other[at] = rng.choice(words)
        pairs.append((size, " ".join(line), " ".join(other)))
    docs = spark.createDataFrame([(2 * i + k, pair[1 + k]) for i, pair in enumerate(pairs) for k in range(2)], "doc_id long, text string")
    removed = {r["doc_id"] for r in lines.drop_repeated_lines(docs).filter("removed_lines = 1").collect()}
    near = {2 * i + 1: size for i, (size, a, b) in enumerate(pairs) if sequences.similarity(a, b) >= 0.8}
    assert removed <= set(near)
    for size in (5, 10, 20, 40):
        of_size = {i for i, n in near.items() if n == size}
        assert len(of_size) > 30 and len(of_size & removed) >= 0.95 * len(of_size), (size, len(of_size), len(of_size & removed))


def test_lines_that_share_only_a_passage_are_not_compared_one_by_one(monkeypatch):
    rng = random.Random(5)
    words = lambda n: ["".join(rng.choice("abcdefghijklmnop") for _ in range(8)) for _ in range(n)]
    passage = words(10)
    texts = [" ".join(words(10) + passage + words(10)) for _ in range(200)]
    texts += [texts[0] + " end", texts[50].replace(passage[0], "other")]
    group = lines._line_items(np.array([{"text": t, "mark": 0} for t in texts], object))
    similar, compared = lines._similar, []
    monkeypatch.setattr(lines, "_similar", lambda *pair: compared.append(pair) or similar(*pair))
    assert near_groups(np.arange(len(texts)), group, lines._near_lines) == [[0, 200], [50, 201]]
    # of 20,301 pairs; the last few lines of a group are compared one by one
    assert len(compared) <= 2 + sum(range(lines.FEW_LINES + 1))


def test_lines_that_share_most_of_their_words_are_compared_at_once(monkeypatch):
    rng = random.Random(7)
    words = lambda n: ["".join(rng.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(n)]
    passage = words(14)
    texts = [" ".join(words(5) + passage + words(5)) for _ in range(60)]
    texts += [texts[0] + " end", texts[30].replace(passage[0], "other")]
    near = {(a, b) for a, b in combinations(range(len(texts)), 2) if sequences.similarity(texts[a], texts[b]) >= 0.8}
    group = lines._line_items(np.array([{"text": t, "mark": 0} for t in texts], object))
    similar, compared = lines._similar, []
    monkeypatch.setattr(lines, "_similar", lambda *pair: compared.append(pair) or similar(*pair))
    assert near == {(0, 60), (30, 61)}
    assert near_groups(np.arange(len(texts)), group, lines._near_lines) == [[0, 60], [30, 61]]
    # of 1,891 pairs
    assert len(compared) <= sum(range(lines.FEW_LINES + 1))


def test_buckets_beyond_a_block_lose_no_group(spark, monkeypatch):
    rng = random.Random(6)
    rows = [(key, 1000 * key + i, 1000 * rng.randrange(size)) for key, size in enumerate((1, 2, 3, 9, 10, 11, 19, 45)) for i in range(size)]
    expected = {frozenset((a, b)) for k, a, x in rows for j, b, y in rows if k == j and a < b and x == y}
    monkeypatch.setattr(buckets, "BLOCK", 10)
    keyed = spark.createDataFrame(rows, "key int, id long, item long").repartition(4)
    search = buckets.bucket_groups(keyed, lambda one, many: many == one)
    found = [r["ids"] for r in search.collect()]
    assert {frozenset(pair) for ids in found for pair in combinations(ids, 2)} == expected
    assert all(ids == sorted(ids) for ids in found)
