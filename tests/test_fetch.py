"""Pauses and results of fetching, with answers made up for the test."""

from datetime import datetime, timezone

from vitrine.museum.fetch import fetch_responses, retry_wait


def test_pause_follows_the_header_or_doubles():
    now = datetime(2026, 6, 20, 12, 0, tzinfo=timezone.utc).timestamp()
    assert retry_wait("120", 1, now) == 120
    assert retry_wait("Sat, 20 Jun 2026 12:01:30 GMT", 1, now) == 90
    assert retry_wait("Sat, 20 Jun 2026 11:00:00 GMT", 1, now) == 0
    assert [retry_wait(None, k, now) for k in (1, 2, 3, 9)] == [1, 2, 4, 60]


def test_every_row_is_tried_until_answered(spark):
    rows = spark.createDataFrame([(i, f"batch-{i % 2}") for i in range(6)], "object_id long, claimed_by_batch string")

    def answer(row, attempt):
        return (200, None, "{}", None) if attempt > row["object_id"] else (429, "5", None, None)

    got = fetch_responses(rows, answer, max_attempts=4, tasks=2, sleep=lambda seconds: None).collect()
    assert {(r["object_id"], r["batch_id"], r["attempts"], r["http_status"]) for r in got} == {
        (i, f"batch-{i % 2}", min(i + 1, 4), 200 if i < 4 else 429) for i in range(6)}


def test_the_budget_is_shared_by_the_tasks(spark):
    rows = spark.createDataFrame([(i, "b") for i in range(5)], "object_id long, claimed_by_batch string").coalesce(1)
    pauses = spark.sparkContext.accumulator(0.0)
    fetch_responses(rows, lambda row, attempt: (200, None, None, None), tasks=1, requests_per_second=0.5,
                    clock=lambda: 0.0, sleep=pauses.add).collect()
    assert pauses.value == 4 * 2.0
