"""Order-insensitive comparison of a Spark result with a DuckDB result."""

import math
from datetime import date, datetime

import duckdb

TABLES = ["met_csv_rows", "met_control", "met_fetch_attempts", "met_objects_raw", "aic_artworks_raw",
          "aic_agents_raw", "aic_artwork_docs", "aic_agent_docs", "load_log", "run_steps", "query_history"]


def duck(base, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    return v


def rows_of(cols, rows, order):
    idx = [cols.index(c) for c in order]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rows), key=repr)


def assert_same(df, base, sql):
    spark_cols = df.columns
    got = [tuple(r) for r in df.collect()]
    cols, want = duck(base, sql)
    assert sorted(cols) == sorted(spark_cols), (cols, spark_cols)
    assert rows_of(spark_cols, got, spark_cols) == rows_of(cols, want, spark_cols)
