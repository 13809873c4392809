"""Compare a Spark DataFrame with a DuckDB query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "muletrace", "operators", "sql")

TABLES = (
    "bank_txns", "txn_details", "bank_accounts", "account_schemes", "branches", "account_holders", "holders",
    "holder_profiles", "holder_products", "mule_labels", "scoring_accounts", "mule_scores",
)


def duckdb_rows(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places) + 0.0
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "__float__") and not isinstance(v, str):
        return round(float(v), places) + 0.0
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, sf_dir: str, sql: str, places: int = 6) -> None:
    cols, expected = duckdb_rows(sf_dir, sql)
    actual_rows = spark_df.select(*cols).collect()
    got = sorted((tuple(_norm(v, places) for v in r) for r in actual_rows), key=_key)
    want = sorted((tuple(_norm(v, places) for v in r) for r in expected), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = []
    for g, w in zip(got, want):
        for c, a, b in zip(cols, g, w):
            if isinstance(a, float) and isinstance(b, float):
                if not math.isclose(a, b, rel_tol=1e-6, abs_tol=10 ** -(places - 1)):
                    bad.append((c, g, w))
                    break
            elif a != b:
                bad.append((c, g, w))
                break
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"


def read_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
