from datetime import datetime

from pyspark.sql import functions as F

from vitrine.museum.fields import CSV_FIELDS
from vitrine.museum.snapshot import tombstoned_snapshot

TIMES = [datetime(2026, 1, day) for day in (1, 2, 3, 4)]


def _rows(spark, rows):
    given = spark.createDataFrame(rows, "source_file string, line_no long, object_id long, title string")
    return given.select("source_file", "line_no", "object_id",
                        *[F.col("title") if c == "title" else F.lit(None).cast("string").alias(c) for c in CSV_FIELDS])


def test_objects_that_left_are_marked_when_the_next_file_loads(spark):
    rows = _rows(spark, [("a", 1, 1, "stays"), ("a", 2, 2, "leaves"), ("a", 3, 3, "returns"),
                         ("b", 1, 1, "stays"), ("b", 2, 4, "leaves later"), ("d", 1, 1, "stays"), ("d", 2, 3, "returned")])
    # file c holds no valid row
    got = {r["object_id"]: (r["title"], r["_is_deleted"], r["_deleted_at"], r["_deletion_reason"])
           for r in tombstoned_snapshot(rows, ["a", "b", "c", "d"], TIMES).collect()}
    assert got == {1: ("stays", False, None, None), 2: ("leaves", True, TIMES[1], "snapshot_anti_join"),
                   3: ("returned", False, None, None), 4: ("leaves later", True, TIMES[3], "snapshot_anti_join")}
    assert tombstoned_snapshot(rows.limit(0), [], []).count() == 0
