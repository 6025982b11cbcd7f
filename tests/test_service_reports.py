import random
import re
from datetime import datetime, timedelta

from vitrine.museum.refreshes import late_refreshes
from vitrine.museum.throttling import throttle_report

START = datetime(2026, 3, 4, 7, 0, 0)


def replay(rows):
    """Reads one batch's request log line by line."""
    out = dict(requests=0, throttle_403=0, throttle_429=0, throttle_other=0, backoff_seconds=0.0, early_requests=0)
    failures, until = 0, None
    for _, _, at, status, header in sorted(rows, key=lambda r: (r[2], r[1])):
        out["requests"] += 1
        out["early_requests"] += until is not None and at < until
        throttled = status in (403, 410, 429, 500, 502, 503, 504)
        if throttled or status is None:
            failures += 1
            pause = 0
            if throttled and header:
                text = header.strip(" ")
                if re.fullmatch(r"\d+(\.\d+)?", text):
                    pause = float(text)
                elif text.endswith("GMT"):
                    pause = (datetime.strptime(text, "%a, %d %b %Y %H:%M:%S GMT") - at).total_seconds()
            end = at + timedelta(seconds=pause if pause > 0 else min(60, 0.8 * 2 ** (failures - 1)))
            until = end if until is None else max(until, end)
            if throttled:
                out["throttle_403" if status == 403 else "throttle_429" if status == 429 else "throttle_other"] += 1
                out["backoff_seconds"] += (until - at).total_seconds()
        elif status == 404 or status < 400:
            failures = 0
    return out


def test_throttling_matches_a_replay_of_the_log(spark):
    # the log is made up for this test
    rng = random.Random(4)
    headers = [None, "", " 2.5 ", "30", "0", "-4", "soon", "NaN", "Wed, 04 Mar 2026 07:10:00 GMT", "Wed, 04 Mar 2026 06:00:00 GMT"]
    rows, at = [], START
    for i in range(600):
        at += timedelta(microseconds=rng.choice([0, 250_000, 1_000_001, 9_000_000]))
        rows.append((rng.choice(["a", "b", "c"]), i, at, rng.choice([200, 200, 404, 400, 403, 410, 429, 503, None, None]), rng.choice(headers)))
    log = spark.createDataFrame(rows, "batch_id string, request_id long, requested_at timestamp_ntz, http_status int, retry_after string")
    got = {r["batch_id"]: r.asDict() for r in throttle_report(log.repartition(4)).collect()}
    for batch in "abc":
        want = replay([r for r in rows if r[0] == batch])
        found = got[batch]
        assert abs(found.pop("backoff_seconds") - want.pop("backoff_seconds")) < 1e-3
        assert found == {"batch_id": batch, **want}


def test_gaps_between_refreshes(spark):
    hour = lambda n: START + timedelta(hours=n)
    times = [("a", 0), ("a", 10), ("a", 10.5), ("a", 40), ("b", 0), ("b", 30)]
    refreshes = spark.createDataFrame([(t, hour(n), 10) for t, n in times], "target string, refreshed_at timestamp_ntz, limit_hours int")
    got = sorted((tuple(r) for r in late_refreshes(refreshes, hour(50.5)).collect()), key=str)
    assert got == [("a", hour(10.5), hour(40), 29.5, 10), ("a", hour(40), None, 10.5, 10),
                   ("b", hour(0), hour(30), 30.0, 10), ("b", hour(30), None, 20.5, 10)]
