"""Run a report's SQL statement in DuckDB over the Parquet tables and compare results.

Both sides are compared as plain Python rows, so NULL and NaN stay distinct.
"""

import datetime as dt
import math
import os

import duckdb

TABLES = ["txn_csv", "person_csv", "item_csv", "person_pages", "product_feed", "landing_lines",
          "run_pages", "run_products", "txn_arrivals", "person_exports", "quoted_lines"]


class Result:
    def __init__(self, columns, rows):
        self.columns = list(columns)
        self.rows = [tuple(r) for r in rows]


def duck(base_dir: str, sql: str) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return Result(columns, cur.fetchall())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(x)) for x in row)


def spark_rows(df):
    return Result(df.columns, [tuple(r) for r in df.collect()])


def assert_same(spark_df, expected: Result, rel=1e-6):
    got = spark_rows(spark_df)
    assert got.columns == expected.columns, (got.columns, expected.columns)
    g_rows = sorted((tuple(_norm(x) for x in r) for r in got.rows), key=_key)
    e_rows = sorted((tuple(_norm(x) for x in r) for r in expected.rows), key=_key)
    assert len(g_rows) == len(e_rows), f"row count {len(g_rows)} != {len(e_rows)}"
    for g, e in zip(g_rows, e_rows):
        for a, b in zip(g, e):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None, (g, e)
                if isinstance(a, str) or isinstance(b, str):
                    assert a == b, (g, e)
                else:
                    assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), (g, e)
            else:
                assert a == b, (g, e)
