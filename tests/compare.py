"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["turbine_readings", "reading_lines", "reading_edits", "turbines", "turbine_models", "sites"]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    return list(sdf.columns), [tuple(_norm(v) for v in r) for r in sdf.collect()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _sort_key(row: tuple):
    out = []
    for v in row:
        if v is None:
            out.append((0, "", 0))
        elif isinstance(v, float):
            out.append((1, "num", round(v, 6)))
        elif isinstance(v, bool):
            out.append((1, "bool", int(v)))
        elif isinstance(v, int):
            out.append((1, "num", float(v)))
        else:
            out.append((1, type(v).__name__, v))
    return tuple(out)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if a == "NaN" or b == "NaN":
        return a == b
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_matches_sql(sdf, sql: str, data_dir: str, rel: float = 1e-9, abs_: float = 1e-9, ordered: bool = False):
    """Assert that Spark frame ``sdf`` equals the rows of ``sql`` as a multiset (or as a list)."""
    cols, got = spark_rows(sdf)
    exp_cols, expected = duckdb_rows(sql, data_dir)
    assert exp_cols == cols, f"columns differ: {cols} vs {exp_cols}"
    assert len(got) == len(expected), f"row counts differ: spark {len(got)} vs sql {len(expected)}"
    if not ordered:
        got = sorted(got, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    bad = []
    for g, e in zip(got, expected):
        if not all(_close(a, b, rel, abs_) for a, b in zip(g, e)):
            bad.append((g, e))
            if len(bad) > 5:
                break
    assert not bad, "rows differ:\n" + "\n".join(f"spark {g}\nsql   {e}" for g, e in bad)
