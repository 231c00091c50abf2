"""Every job with a reference SQL file equals DuckDB's answer over the same tables."""

import os

import pytest

import gridlens
from gridlens import catalog
from tests.compare import assert_same_rows, duck

ROOT = os.path.dirname(gridlens.__file__)


def _sql_files():
    out = []
    for sub in ("operators", "plans"):
        for f in sorted(os.listdir(os.path.join(ROOT, sub))):
            if f.endswith(".sql"):
                out.append((f[:-4], os.path.join(ROOT, sub, f)))
    return out


SQL = _sql_files()
# Rows of the same (ts, consumption, injection) may come in either order; compare as sets.
UNORDERED = {"single_meter_series"}
# Within its error bound the sketch returns the exact count on these small inputs.
APPROX = {"approx_daily_active_meters"}


def test_every_sql_file_has_a_job():
    assert SQL
    for name, _ in SQL:
        assert hasattr(catalog, name), name


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,path", SQL, ids=[n for n, _ in SQL])
def test_job_matches_reference_sql(spark, folder, name, path):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    with open(path) as fh:
        sql = fh.read()
    df = getattr(catalog, name)(spark, data_dir)
    if name in APPROX:
        got = {r["date"]: (r["approx_meters"], r["n_rows"]) for r in df.collect()}
        want = {r[0]: (r[1], r[2]) for r in duck(data_dir).execute(sql).fetchall()}
        assert got.keys() == want.keys()
        for d, (a, n) in got.items():
            assert n == want[d][1]
            assert abs(a - want[d][0]) <= 0.05 * want[d][0] + 1
        return
    assert_same_rows(df, duck(data_dir), sql)
    if name in UNORDERED:
        rows = df.collect()
        keys = [(r["ts"], r["consumption_kwh"] if r["consumption_kwh"] is not None else float("-inf")) for r in rows]
        assert keys == sorted(keys)
