"""Compare a Spark DataFrame with the rows a DuckDB query returns over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["meter_readings", "reading_corrections", "meter_registry", "asset_classes"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_file(module_file: str, name: str) -> str:
    with open(os.path.join(os.path.dirname(module_file), f"{name}.sql")) as fh:
        return fh.read()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_df, con, sql: str, key_cols=None, rel=1e-6, abs_=1e-9, ordered=False):
    """Rows of ``spark_df`` equal the SQL result, as multisets (or in order)."""
    names = spark_df.columns
    got = [tuple(_norm(r[c]) for c in names) for r in spark_df.collect()]
    res = con.execute(sql)
    duck_names = [d[0] for d in res.description]
    assert [n.lower() for n in duck_names] == [n.lower() for n in names], (duck_names, names)
    want = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    assert len(got) == len(want), f"{len(got)} rows against {len(want)}"
    if not ordered:
        if key_cols:
            idx = [names.index(k) for k in key_cols]
            got.sort(key=lambda r: _key([r[i] for i in idx]))
            want.sort(key=lambda r: _key([r[i] for i in idx]))
        else:
            got.sort(key=_key)
            want.sort(key=_key)
    for g, w in zip(got, want):
        assert all(_close(a, b, rel, abs_) for a, b in zip(g, w)), f"\nspark {g}\nduck  {w}"
