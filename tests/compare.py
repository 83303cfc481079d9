"""Result comparison helpers: multisets of rows with numeric tolerance."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["tracks_raw", "country_seed", "genre_seed", "check_catalog", "metric_log", "sla_log"]


def normalize(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 6):.6f}"))
        else:
            out.append((1, str(v)))
    return out


def close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def duckdb_rows(sf_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def compare(spark_df, sf_dir: str, sql: str, ordered: bool = False, rel=1e-9, abs_tol=1e-9, tolerances=None):
    """Compare a Spark result with a SQL result over the SQL's columns; return a list of problems."""
    cols, expected = duckdb_rows(sf_dir, sql)
    missing = [c for c in cols if c not in spark_df.columns]
    if missing:
        return [f"missing columns {missing}"]
    got = [tuple(normalize(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    want = [tuple(normalize(v) for v in r) for r in expected]
    problems = []
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
        return problems
    if not ordered:
        got = sorted(got, key=sort_key)
        want = sorted(want, key=sort_key)
    tolerances = tolerances or {}
    for i, (g, w) in enumerate(zip(got, want)):
        for c, a, b in zip(cols, g, w):
            r = tolerances.get(c, rel)
            if not close(a, b, r, abs_tol):
                problems.append(f"row {i} col {c}: got {a!r} want {b!r}")
                if len(problems) > 8:
                    return problems
    return problems
