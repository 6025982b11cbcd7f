import hashlib
import random
import re
from itertools import product

from vitrine.llm import conversations


def plain_repair(rows):
    """Tries every edit of every row and up to two insertions before each and at the end."""
    best, seen = None, set()
    faults = []
    for role, text in rows:
        visible = re.sub(r"[\x20\x09-\x0d]", "", text or "")
        faults.append("b" if not visible else "d" if (role, text) in seen else "-" if visible[-1] in ".!?" else "t")
        seen.add((role, text))
    inserts = [(), ("u",), ("a",), ("u", "a"), ("a", "u")]
    changes = [[("D", None)] + ([("K", None), ("R", "u"), ("R", "a")] if f not in "bd" else []) for f in faults]
    for places in product(inserts, repeat=len(rows) + 1):
        for edits in product(*changes):
            audit, out, cost = "", [], 0
            for (role, text), fault, before, (edit, to) in zip(rows, faults, places, edits):
                out += [({"u": "user", "a": "assistant"}[x], "") for x in before]
                audit += "I" * len(before) + edit
                cost += 3 * len(before) + {"D": 4, "K": 0, "R": 3}[edit] + 3 * (fault == "t" and edit != "D")
                if edit != "D":
                    out.append(({"u": "user", "a": "assistant"}.get(to, role), text))
            out += [({"u": "user", "a": "assistant"}[x], "") for x in places[-1]]
            audit, cost = audit + "I" * len(places[-1]), cost + 3 * len(places[-1])
            if (best is None or (cost, audit) < best[:2]) and re.fullmatch("(s?(ua)+)?", "".join((r or "?")[0] for r, _ in out)):
                best = cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
    return faults, best


def made_up_conversations(rng, count, most):
    """Invented turns with the faults that the repair looks for."""
    return [[(rng.choice(["user", "assistant", "user", "assistant", "system", None, "tool"]),
              rng.choice(["Why?", "So.", "and then", " ", None, "", "It is. \n", "Yes!"])) for _ in range(rng.randint(1, most))]
            for _ in range(count)]


def check(spark, found, want):
    rows = [(i, t, r, x, "k") for i, turns in enumerate(found) for t, (r, x) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, steps string").repartition(3)
    got = {r["conv_id"]: r for r in conversations.summarize_repairs(conversations.repair_conversations(turns)).collect()}
    assert len(got) == len(found)
    for i, (faults, (cost, audit, digest)) in enumerate(want):
        r = got[i]
        assert (r["cost"], r["audit"], r["repaired_sha256"]) == (cost, audit, digest), found[i]
        assert [r["blank"], r["duplicate"], r["truncated"]] == [faults.count(f) for f in "bdt"] and r["gaps"] == 0


def test_repairs_match_trying_all_edits(spark):
    found = made_up_conversations(random.Random(1), 120, 3)
    check(spark, found, [plain_repair(rows) for rows in found])


def test_a_conversation_over_many_parts_is_repaired_as_one(spark):
    rng = random.Random(2)
    rows = [(0, t, rng.choice(["user", "assistant", "system"]), f"{rng.random()}{rng.choice(['', '.', '!'])}") for t in range(3000)]
    rows += [(1, t, r, "Hi.") for t, r in enumerate(["user", "assistant"])] + [(None, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert conversations.mark_turns(conversations.place_turns(turns)).filter("conv_id = 0").count() > 3
    got = {r["conv_id"]: r for r in conversations.summarize_repairs(conversations.repair_conversations(turns)).collect()}
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    marks = "".join(("-" if x[-1] in ".!" else "t") + r[0] for c, _, r, x in rows if c == 0)
    cost, edits = conversations.lightest(marks)
    assert (got[0]["cost"], got[0]["audit"]) == (cost, "".join(edits))
    assert got[1]["audit"] == "KK" and got[None]["audit"] == "D"
    assert conversations.repair_conversations(turns.limit(0)).count() == 0


def test_segments_join_to_the_same_repair():
    rng = random.Random(3)
    for _ in range(400):
        marks = ["".join(rng.choice(x) for x in ("--tbd", "suuaa?")) for _ in range(rng.randint(2, 12))]
        cuts = sorted({0, len(marks), *(rng.randint(0, len(marks)) for _ in range(3))})
        parts = ["".join(marks[a:b]) for a, b in zip(cuts, cuts[1:])]
        ends = conversations.join_segments([conversations.segment_costs(p) for p in parts])
        joined = [conversations.lightest(p, *e) for p, e in zip(parts, ends)]
        whole = conversations.lightest("".join(marks))
        assert sum(j[0] for j in joined) == whole[0]
        assert "".join("".join(j[1]) for j in joined) == "".join(whole[1])
