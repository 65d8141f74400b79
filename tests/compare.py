"""Comparison of a Spark result with a DuckDB reference over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("instrument_dump", "daily_bars", "macro_obs", "fin_statements", "profile_cache", "profile_arrivals")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _same(a, b, rel=1e-9, abs_=1e-12) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(df, sql: str, data_dir: str, keys: list[str], columns: list[str] | None = None):
    """Rows of ``df`` equal the rows of ``sql`` (matched on ``keys``), within float tolerance."""
    columns = columns or df.columns
    got = {tuple(_norm(r[k]) for k in keys): r for r in df.select(*columns).collect()}
    con = duck(data_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = {}
    for row in cur.fetchall():
        rec = dict(zip(names, row))
        want[tuple(_norm(rec[k]) for k in keys)] = rec
    assert len(got) == len(want), f"{len(got)} rows against {len(want)} expected"
    assert set(got) == set(want), sorted(set(got) ^ set(want))[:5]
    for key, row in got.items():
        for c in columns:
            a, b = _norm(row[c]), _norm(want[key][c])
            assert _same(a, b), f"{key} {c}: {a!r} != {b!r}"


def assert_same_sequence(df, sql: str, data_dir: str):
    """Rows of ``df`` equal the rows of ``sql`` in the same order, repeats included."""
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    con = duck(data_dir)
    want = [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]
    assert len(got) == len(want), f"{len(got)} rows against {len(want)} expected"
    for i, (a, b) in enumerate(zip(got, want)):
        assert all(_same(x, y) for x, y in zip(a, b)), f"row {i}: {a!r} != {b!r}"
