import random

from pyspark.sql import functions as F

from vitrine.museum.fields import CSV_FIELDS
from vitrine.museum.history import object_history
from vitrine.operators.changes import table_changes


def plain_history(rows, files):
    held = {}
    for name, line, key, title, culture in sorted(rows, key=lambda r: r[1]):
        held.setdefault(key, {})[name] = (title, culture)
    out = set()
    for key, versions in held.items():
        runs = []
        for i, name in enumerate(files):
            fields = versions.get(name)
            if fields is None:
                continue
            if runs and runs[-1][1] == i - 1 and runs[-1][2] == fields:
                runs[-1][1] = i
            else:
                runs.append([i, i, fields])
        for n, (first, last, fields) in enumerate(runs):
            old = runs[n - 1][2] if n else fields
            changed = tuple(c for c, a, b in (("culture", old[1], fields[1]), ("title", old[0], fields[0])) if a != b)
            out.add((key, n + 1, files[first], files[last + 1] if last + 1 < len(files) else None, last + 1 == len(files), changed, *fields))
    return out


def test_versions_match_a_plain_replay_of_the_files(spark):
    rng = random.Random(5)
    files = [f"f{i:02d}" for i in range(12)]
    rows = [(name, line, rng.randint(1, 25), rng.choice(["a", "b", None]), rng.choice(["x", "x", None]))
            for name in files for line in range(rng.randint(1, 40))]
    given = spark.createDataFrame(rows, "source_file string, line_no long, object_id long, title string, culture string")
    normalized = given.select("source_file", "line_no", "object_id", *[
        F.col(c) if c in ("title", "culture") else F.lit(None).cast("string").alias(c) for c in CSV_FIELDS])
    columns = ["object_id", "version_no", "valid_from", "valid_to", "is_current", "changed_fields", "title", "culture"]
    got = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in object_history(normalized, files).select(columns).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_history(rows, files)
    assert object_history(normalized.limit(0), []).count() == 0


def test_changes_lead_from_one_table_to_the_other(spark):
    table = lambda rows: spark.createDataFrame(rows, "id int, a string, b int, seen int")
    before = table([(1, "x", 1, 0), (2, None, 2, 0), (3, "z", None, 0), (4, "w", 4, 0)])
    after = table([(1, "x", 1, 9), (2, "y", 3, 9), (3, "z", None, 9), (5, None, None, 9)])
    got = {r["id"]: (r["change"], r["changed_columns"], r["a"]) for r in table_changes(before, after, "id", ["seen"]).collect()}
    assert got == {2: ("changed", ["a", "b"], "y"), 4: ("removed", [], "w"), 5: ("added", [], None)}
    assert table_changes(after, after, "id").count() == 0
