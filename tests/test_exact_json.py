"""Timestamps keep their microseconds in exported and enveloped JSON."""

import json
from datetime import datetime

from vitrine.session import scratch_path
from vitrine.sources.envelope import to_envelope
from vitrine.sources.ndjson import read_ndjson, write_ndjson

ROWS = [(1, datetime(2026, 1, 5, 3, 4, 5, 123456)), (2, None), (3, datetime(2026, 1, 5, 3, 4, 5))]


def test_round_trips(spark):
    df = spark.createDataFrame(ROWS, "id long, at timestamp_ntz")
    path = scratch_path(spark, "export")
    assert sum(r["line_count"] for r in write_ndjson(df, path).collect()) == 3
    assert sorted(map(tuple, read_ndjson(spark, path, "id long, at timestamp_ntz").collect())) == ROWS
    wrapped = to_envelope(df, "id", "museum", "b1", datetime(2026, 2, 1)).collect()
    texts = {r["key"]: json.loads(r["raw_payload"])["at"] for r in wrapped}
    assert texts == {1: "2026-01-05T03:04:05.123456", 2: None, 3: "2026-01-05T03:04:05.000000"}
