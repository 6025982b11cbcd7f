"""Golden and edge cases on small rows built here, including odd rows."""

import json
import os
import tempfile
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from vitrine.functions import parse_truncated_int, surrogate_key
from vitrine.museum import aic, enrichment as en, gold, reports, silver, snapshot
from vitrine.museum.fields import CSV_FIELDS, CONTROL_COLUMNS
from vitrine.operators.explode import explode_aligned
from vitrine.operators.graph import connected_components
from vitrine.operators.rank import global_rank
from vitrine.sources.ndjson import write_ndjson

NOW = datetime(2026, 6, 20, 12, 0, 0)


def met_raw(spark, rows):
    """rows: (object_id, extracted_at, csv dict, api_images dict)."""
    data = [(oid, json.dumps({"object_id": oid, "csv": csv, "api_images": api}), ts, "met_museum", "b1")
            for oid, ts, csv, api in rows]
    return spark.createDataFrame(data, "object_id bigint, raw_payload string, _extracted_at timestamp_ntz,"
                                       " _source_system string, _batch_id string")


def test_surrogate_key_matches_known_hash(spark):
    row = spark.createDataFrame([("met_museum", 1)], "s string, i long").select(surrogate_key("s", "i")).first()
    assert row[0] == "90b131ebf3565192a7bd392b6614df4c"


def test_object_id_parsing(spark):
    df = spark.createDataFrame([("7",), (" 8.9 ",), ("x",), ("",), (None,), ("NaN",), ("-3.5",), (" 12\n",)], "t string")
    got = [r[0] for r in df.select(parse_truncated_int("t")).collect()]
    assert got == [7, 8, None, None, None, None, -3, 12]


def test_met_artists_latest_credit_wins(spark):
    first = {"artist_display_name": "Vincent van Gogh|Paul Gauguin", "artist_alpha_sort": "van Gogh, Vincent|Gauguin, Paul",
             "artist_display_bio": "Dutch painter|French painter", "artist_ulan_url": "ulan/1|ulan/2"}
    second = {"artist_display_name": "Vincent van Gogh", "artist_alpha_sort": "van Gogh, Vincent",
              "artist_display_bio": "Dutch painter (updated bio)", "artist_ulan_url": "ulan/1"}
    raw = met_raw(spark, [(1, datetime(2026, 1, 1), first, {}), (2, datetime(2026, 2, 1), second, {})])
    got = {r["artist_alpha_sort"]: r["artist_display_bio"] for r in silver.met_artists(raw).collect()}
    assert got == {"van Gogh, Vincent": "Dutch painter (updated bio)", "Gauguin, Paul": "French painter"}


def test_explode_aligned_short_and_null_lists(spark):
    df = spark.createDataFrame([(1, "A|B| C ", "bio", None), (2, None, "x", "y")], "id long, n string, b string, g string")
    rows = explode_aligned(df, "n", ["b", "g"], keep=["id"]).orderBy("position").collect()
    assert [(r["position"], r["n"], r["b"], r["g"]) for r in rows] == [(1, "A", "bio", None), (2, "B", None, None),
                                                                     (3, "C", None, None)]


def test_met_images_keep_gaps_and_orphans(spark):
    raw = met_raw(spark, [
        (1, datetime(2026, 1, 1), {}, {"primary_image": "p", "primary_image_small": "", "additional_images": ["a", "", "b"]}),
        (2, datetime(2026, 1, 1), {}, {"primary_image": "", "additional_images": ["c"]}),
    ])
    got = sorted((r["object_id"], r["ordinal_position"], r["image_type"], r["image_url_small"])
                 for r in silver.met_images(raw).collect())
    assert got == [(1, 1, "primary", None), (1, 2, "additional", None), (1, 4, "additional", None),
                   (2, 2, "additional", None)]


def aic_raw(spark, rows):
    """rows: (artwork_id, payload dict, is_deleted)."""
    data = [(i, json.dumps(p), datetime(2026, 2, 1), "art_institute_chicago", "b0", d, None, None) for i, p, d in rows]
    return spark.createDataFrame(data, "artwork_id bigint, raw_payload string, _extracted_at timestamp_ntz,"
                                       " _source_system string, _batch_id string, _is_deleted boolean,"
                                       " _deleted_at timestamp_ntz, _deletion_reason string")


def test_aic_images_need_a_primary_and_titles_default(spark):
    raw = aic_raw(spark, [(1, {"id": 1, "image_id": None, "alt_image_ids": ["x"], "title": None}, False),
                          (2, {"id": 2, "image_id": "u", "alt_image_ids": [None, "v"]}, False),
                          (3, {"id": 3, "image_id": "w"}, True), (4, {"id": 4, "title": ""}, None)])
    imgs = sorted((r["artwork_id"], r["ordinal_position"]) for r in silver.aic_images(raw).collect())
    assert imgs == [(2, 1), (2, 3)]
    titles = {r["artwork_id"]: r["title"] for r in silver.aic_artworks(raw).collect()}
    assert titles == {1: "Untitled", 2: "Untitled"}


def agents_raw(spark, payloads):
    data = [(p["id"], json.dumps(p), datetime(2026, 2, 1), "art_institute_chicago", "b0") for p in payloads]
    return spark.createDataFrame(data, "agent_id bigint, raw_payload string, _extracted_at timestamp_ntz,"
                                       " _source_system string, _batch_id string")


def test_ulan_url_only_for_positive_ids(spark):
    raw = agents_raw(spark, [{"id": 1, "ulan_id": 500}, {"id": 2, "ulan_id": 0}, {"id": 3, "ulan_id": None}, {"id": 4}])
    got = {r["agent_id"]: r["_ulan_url"] for r in silver.aic_artists(raw).collect()}
    assert got == {1: "http://vocab.getty.edu/page/ulan/500", 2: None, 3: None, 4: None}


def test_dim_artists_smallest_begin_date_in_text_order(spark):
    raw = agents_raw(spark, [{"id": i, "is_artist": True, "title": f"N{i}", "sort_title": "Same", "birth_date": b}
                             for i, b in [(1, 900), (2, 1850), (3, None)]])
    met = spark.createDataFrame([], "artist_id string, artist_display_name string, artist_alpha_sort string,"
                                    " artist_display_bio string, artist_nationality string, artist_begin_date string,"
                                    " artist_end_date string, artist_gender string, artist_role string,"
                                    " artist_ulan_url string, artist_wikidata_url string, _extracted_at timestamp_ntz")
    rows = gold.dim_artists(met, silver.aic_artists(raw), NOW).collect()
    assert [(r["artist_begin_date"], r["artist_display_name"]) for r in rows] == [("1850", "N2")]


def test_image_blocks(spark):
    outcomes = spark.createDataFrame([
        (1, "b", 1, 404, None, "{}", None), (2, "b", 1, 200, None, '{"primaryImage": ""}', None),
        (3, "b", 1, 200, None, '{"primaryImage": "p", "primaryImageSmall": "s"}', None),
        (4, "b", 1, 400, None, "bad request", None), (5, "b", 8, 403, None, "", None),
        (6, "b", 1, 200, None, "<html>", None), (7, "b", 1, None, None, None, "ConnectTimeout: t"),
    ], "object_id long, batch_id string, attempts int, http_status int, retry_after string, body string, exception string")
    got = {r["object_id"]: (r["enrichment_status"], r["enrichment_error"], r["additional_images"])
           for r in en.image_blocks(outcomes).collect()}
    assert got[1] == ("no_image", None, []) and got[2][0] == "no_image"
    assert got[3] == ("done", None, [])
    assert got[4] == ("error", "HTTP 400: bad request", []) and got[5] == ("error", "HTTP 403", [])
    assert got[6][0] == "error" and got[6][1].startswith("JSONDecodeError")
    assert got[7] == ("error", "ConnectTimeout: t", [])


def control(spark, rows):
    """rows: (object_id, status, claimed_by_batch, claimed_at)."""
    data = [(o, s, None, None, None, "unknown", None, b, c, None) for o, s, b, c in rows]
    return spark.createDataFrame(data, "object_id bigint, enrichment_status string, last_enriched_at timestamp_ntz,"
                                       " metadata_date date, has_primary_image boolean, image_status string,"
                                       " last_head_check_at timestamp_ntz, claimed_by_batch string,"
                                       " claimed_at timestamp_ntz, enrichment_error string")


def test_reclaim_strictly_older_than_ttl(spark):
    c = control(spark, [(1, "pending", "b", NOW - timedelta(minutes=30)), (2, "pending", "b", NOW - timedelta(minutes=31)),
                        (3, "done", None, None)])
    got = {r["object_id"]: r["claimed_by_batch"] for r in en.reclaim_leases(c, NOW).collect()}
    assert got == {1: "b", 2: None, 3: None}


def snapshot_rows(spark, rows):
    """rows: (object_id, department, is_public_domain)."""
    data = [(o, d, p, "False") for o, d, p in rows]
    return spark.createDataFrame(data, "object_id bigint, department string, is_public_domain string, is_highlight string")


def test_worklist_rank_and_claims_are_disjoint(spark):
    c = control(spark, [(1, "pending", None, None), (2, "error", None, None), (3, "done", None, None),
                        (4, "pending", "old", NOW), (5, "pending", None, None), (6, "pending", None, None)])
    snap = snapshot_rows(spark, [(1, "Drawings and Prints", "True"), (2, "European Paintings", "True"),
                                 (3, "X", "True"), (4, "X", "True"), (5, None, None), (6, "Photographs", "false")])
    ranked = {r["object_id"]: (r["worklist_rank"], r["department_priority"]) for r in en.worklist(c, snap).collect()}
    assert ranked == {2: (1, 1), 1: (2, 2), 3: (3, 9), 6: (4, 3), 5: (5, 9)}
    first = en.claim_batch(c, snap, 2, "b1", NOW)
    second = en.claim_batch(first, snap, 2, "b2", NOW)
    got = {r["object_id"]: r["claimed_by_batch"] for r in second.collect()}
    assert got == {1: "b1", 2: "b1", 3: "b2", 4: "old", 5: None, 6: "b2"}


def test_century_buckets(spark):
    snap = spark.createDataFrame([("-50", "True"), ("1899", "False"), ("n.d.", "True"), ("1850.5", "true")],
                                 "object_begin_date string, is_public_domain string")
    got = sorted(tuple(r) for r in reports.century_histogram(snap).collect())
    assert got == [(-100, 1, 1), (1800, 2, 1)]


def test_match_rate_threshold(spark):
    from vitrine.operators.quality import check_match_rate
    passed = check_match_rate(spark.createDataFrame([("a",), ("b",), ("c",), (None,)], "x string"), "x").first()
    failed = check_match_rate(spark.createDataFrame([("a",), ("b",), (None,), (None,)], "x string"), "x").first()
    empty = check_match_rate(spark.createDataFrame([], "x string"), "x").first()
    assert passed["passed"] and not failed["passed"] and empty["passed"]


def docs(spark, ids):
    return spark.createDataFrame([(f"dump/json/artworks/{i}.json", json.dumps({"id": i, "title": f"t{i}"})) for i in ids]
                                 + [("dump/json/README", "not json"), ("dump/json/artworks/x.json", '{"title": "no id"}')],
                                 "member_path string, body string")


def test_delete_then_reload_revives(spark):
    bronze = aic_raw(spark, [])
    for ids, live in [([1, 2], {1, 2}), ([1], {1}), ([1, 2], {1, 2})]:
        staged = aic.staged_documents(docs(spark, ids), "artwork_id")
        bronze = spark.createDataFrame(aic.load_artworks(bronze, staged, "b", NOW).collect(), bronze.schema)
        assert {r["artwork_id"] for r in bronze.collect() if r["_is_deleted"] is False} == live
    empty = aic.staged_documents(docs(spark, []), "artwork_id")
    assert aic.load_artworks(bronze, empty, "b", NOW).count() == 2


def csv_rows(spark, rows):
    """rows: (source_file, line_no, object_id text, title)."""
    data = [(f, n, i, *[t if c == "title" else None for c in CSV_FIELDS]) for f, n, i, t in rows]
    schema = "source_file string, line_no bigint, object_id string, " + ", ".join(f"{c} string" for c in CSV_FIELDS)
    return spark.createDataFrame(data, schema)


def test_one_pass_snapshot_equals_file_by_file_loads(spark):
    raw = csv_rows(spark, [("a.csv", 1, "1", "x"), ("a.csv", 2, " 1.0 ", "y"), ("a.csv", 3, "2", "z"),
                           ("a.csv", 4, "bad", "w"), ("b.csv", 1, "2", "z2"), ("b.csv", 2, "3", " q "),
                           ("b.csv", 3, "3", "q")])
    rows = snapshot.normalize_csv_rows(raw)
    times = [datetime(2026, 3, 2, 6), datetime(2026, 6, 1, 6)]
    one_pass = snapshot.latest_snapshot(rows, ["a.csv", "b.csv"], times)
    target = snapshot.empty_snapshot(spark)
    for name, t in zip(["a.csv", "b.csv"], times):
        target = snapshot.merge_file(target, rows.filter(F.col("source_file") == name), name, t)
    key = ["object_id", "title", "_batch_id", "_extracted_at"]
    assert sorted(map(tuple, one_pass.select(key).collect())) == sorted(map(tuple, target.select(key).collect()))
    assert sorted(map(tuple, one_pass.select("object_id", "title").collect())) == [(1, "y"), (2, "z2"), (3, "q")]
    counts = {r["source_file"]: tuple(r)[1:] for r in snapshot.load_counts(rows).collect()}
    assert counts == {"a.csv": (2, 2, 0, 0), "b.csv": (2, 1, 1, 0)}


def test_global_rank_matches_brute_force(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 500).alias("v"), F.col("id"))
    ranked = {r["id"]: r["rank"] for r in global_rank(df.repartition(7), [F.col("v").desc(), F.col("id")], "rank").collect()}
    brute = {row[1]: i + 1 for i, row in enumerate(sorted(((r["v"], r["id"]) for r in df.collect()),
                                                          key=lambda t: (-t[0], t[1])))}
    assert ranked == brute


def test_components_match_brute_force(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("g", "c")]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()}
    groups = [{"a", "b", "c", "g"}, {"d", "e"}]
    want = {n: min(g) for g in groups for n in g}
    assert got == want


def test_ndjson_round_trip(spark):
    df = spark.createDataFrame([(i, json.dumps({"k": i, "n": None}), "s" if i % 2 else None) for i in range(23)],
                               "object_id long, raw_payload string, tag string")
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "out")
    files = write_ndjson(df, folder, rows_per_file=5, json_cols=["raw_payload"]).collect()
    assert max(r["line_count"] for r in files) <= 5 and sum(r["line_count"] for r in files) == 23
    back = spark.read.text(folder).collect()
    parsed = sorted((json.loads(r[0])["object_id"], json.loads(r[0])["raw_payload"], json.loads(r[0])["tag"]) for r in back)
    assert parsed == sorted((i, {"k": i, "n": None}, "s" if i % 2 else None) for i in range(23))
    assert all('"tag":null' in r[0] for r in back if json.loads(r[0])["tag"] is None)


def test_apply_outcomes_is_idempotent(spark):
    c = control(spark, [(1, "pending", "b", NOW), (2, "pending", None, None)])
    blocks = spark.createDataFrame([(1, "b", "done", True, None), (3, "b", "error", False, "HTTP 500")],
                                   "object_id long, batch_id string, enrichment_status string, has_primary_image boolean,"
                                   " enrichment_error string")
    once = en.apply_outcomes(c, blocks, NOW)
    twice = en.apply_outcomes(once, blocks, NOW)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    got = {r["object_id"]: (r["enrichment_status"], r["claimed_by_batch"]) for r in once.collect()}
    assert got == {1: ("done", None), 2: ("pending", None)}
    assert once.columns == CONTROL_COLUMNS


def test_head_checks_mark_dead_links(spark):
    from vitrine.museum.fetch import head_check_urls
    c = control(spark, [(1, "done", None, None), (2, "done", None, None), (3, "pending", None, None), (4, "done", None, None)])
    c = c.withColumn("has_primary_image", F.lit(True))
    urls = spark.createDataFrame(
        [(1, "primary", "https://x/ok.jpg"), (2, "primary", "https://x/gone.jpg"), (4, "primary", "https://x/4.jpg"),
         (4, "additional", "https://x/gone4.jpg")], "object_id long, image_type string, image_url string")
    checks = head_check_urls(urls, lambda row: 404 if "gone" in row["image_url"] else 200, tasks=2)
    got = {r["object_id"]: (r["image_status"], r["has_primary_image"], r["last_head_check_at"])
           for r in en.record_head_checks(c, checks, NOW).collect()}
    assert got == {1: ("ok", True, NOW), 2: ("dead", False, NOW), 3: ("unknown", True, None), 4: ("dead", True, NOW)}
