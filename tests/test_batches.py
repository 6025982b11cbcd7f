import json

from pyspark.sql import functions as F

from vitrine.museum.portfolios import artist_portfolios
from vitrine.operators.quality import Check, check_not_null, check_unique, run_checks


def _deliver(folder, batch, lines):
    path = folder / f"delivery={batch}"
    path.mkdir(parents=True)
    (path / "part.json").write_text("".join(f"{line}\n" for line in lines))


def _line(key, batch, when="2026-01-02T03:04:05.000007"):
    return json.dumps({"object_id": key, "raw_payload": {"n": 1.10, "none": None}, "_extracted_at": when, "_source_system": "m", "_batch_id": batch})


def test_checks_of_rows_are_counted_together_and_only_failures_stored(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (1, None), (2, "b")], "id int, name string")
    suite = [Check("named", "error", lambda t: check_not_null(t["t"], "name"), table="t", failing=F.col("name").isNull()),
             Check("numbered", "error", lambda t: check_not_null(t["t"], "id"), table="t", failing=F.col("id").isNull()),
             Check("unique", "warn", lambda t: check_unique(t["t"], "id"))]
    got = {tuple(r) for r in run_checks({"t": rows}, suite, str(tmp_path)).collect()}
    assert got == {("named", "error", 1, False, True), ("numbered", "error", 0, True, False), ("unique", "warn", 1, False, False)}
    assert sorted(p.name for p in tmp_path.iterdir()) == ["named", "unique"]


def test_linked_artists_share_a_portfolio(spark):
    met, aic = "met_museum", "art_institute_chicago"
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    artists = frame([("m1", "Ada", met), ("m2", "Ben", met), ("x", "Ada", aic)], "artist_id string, artist_display_name string, source_system string")
    agents = frame([(7, "ADA", True), (8, "Cy", True), (9, "Dan", False)], "agent_id long, title string, is_artist boolean")
    clusters = frame([(met, "m1", "aic:7", 2), (aic, "7", "aic:7", 2)], "source_system string, source_artist_id string, canonical_artist_id string, cluster_size long")
    works = frame([("w1", 1, "m1", 1800, 1810, met), ("w2", 1, None, -5, None, aic), ("w3", 2, "x", 1700, 1900, aic), ("w4", 3, None, 1, 2, aic),
                   ("w5", 4, None, 1, 2, met)], "artwork_id string, source_object_id long, artist_id string, object_begin_date long, object_end_date long, source_system string")
    aic_works = frame([(1, 7), (2, 8), (3, 9)], "artwork_id long, artist_id long")
    catalog = frame([("w2",), ("w3",), ("w4",)], "artwork_id string")
    got = {tuple(tuple(v) if isinstance(v, list) else v for v in r)
           for r in artist_portfolios(artists, agents, clusters, works, aic_works, catalog).collect()}
    assert got == {("aic:7", ("ADA", "Ada"), 1, 1, 1, -5, 1810), ("aic:8", ("Cy",), 0, 1, 1, 1700, 1900)}
