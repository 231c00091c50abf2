"""Laws: results ignore row order, partitioning and other meters; chunked scans equal a plain scan."""

import datetime as dt
import os
import tempfile

from hypothesis import given, settings, HealthCheck
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridlens import catalog
from gridlens.operators import features, signatures
from tests.fixtures import readings_df


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_feature_matrix_ignores_order_and_partitioning(spark, odd):
    r = catalog.readings(spark, odd)
    a = _rows(features.build_feature_matrix(r))
    b = _rows(features.build_feature_matrix(r.repartition(5, F.rand(11)).orderBy(F.rand(2))))
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert _same_row(x, y)


def _same_row(x, y):
    """Equal rows, floats to 1e-9 relative: sums may add in another order."""
    for u, v in zip(x, y):
        if isinstance(u, float):
            if abs(u - v) > 1e-9 * max(1.0, abs(u)):
                return False
        elif isinstance(u, list):
            if len(u) != len(v) or not all(abs(p - q) <= 1e-9 * max(1.0, abs(p)) for p, q in zip(u, v)):
                return False
        elif u != v:
            return False
    return len(x) == len(y)


def test_meter_features_ignore_other_meters(spark, sf0001):
    r = catalog.readings(spark, sf0001)
    some = r.select("meter_id").distinct().orderBy("meter_id").first()[0]
    whole = {x["meter_id"]: x for x in features.build_feature_matrix(r).collect()}[some]
    alone = features.build_feature_matrix(r.where(F.col("meter_id") == some)).first()
    assert tuple(alone) == tuple(whole)


def _longest(flags):
    best = cur = 0
    for f in flags:
        cur = cur + 1 if f else 0
        best = max(best, cur)
    return best


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.integers(0, 6)), min_size=1, max_size=40), st.integers(1, 30))
def test_chunked_runs_equal_plain_scan(spark, values, step_hours):
    start = dt.datetime(2024, 1, 1)
    rows = [(1, start + dt.timedelta(hours=step_hours * k), None if v is None else float(v), 0.0)
            for k, v in enumerate(values)]
    got = signatures.load_signatures(readings_df(spark, rows)).first()
    known = [v for v in values if v is not None]
    filled, last = [], None
    for v in values:
        last = v if v is not None else last
        filled.append(last if last is not None else (known[0] if known else None))
    if known:
        mean = sum(filled) / len(filled)
        above = [f > mean for f in filled] if max(filled) > min(filled) else [False] * len(filled)
        rising = [False] + [b > a for a, b in zip(filled, filled[1:])]
    else:
        above = rising = [False]
    assert got["longest_above_mean"] == _longest(above)
    assert got["longest_increase_streak"] == _longest(rising)


def _made_up_tables(folder):
    """Made-up readings and corrections: meter 11 is untouched, 12 has a later
    revision of one interval, 13 a negative reading, 14 a correction; the
    catch-all code also sends rows."""
    import pandas as pd

    rows = []
    for m in (11, 12, 13, 14, 541448819999999999):
        for k in range(2 * 96):
            ts = dt.datetime(2024, 1, 5) + dt.timedelta(minutes=15 * k)
            c = 0.1 + 0.01 * ((k * 7 + m) % 13) + (1.5 if 17 <= ts.hour <= 20 else 0.0)
            i = 0.4 if 10 <= ts.hour <= 13 and m != 13 else 0.0
            rows.append((m, ts, c, i, "A", ts + dt.timedelta(minutes=20)))
    t = dt.datetime(2024, 1, 5, 18, 0)
    rows.append((12, t, 9.0, 0.0, "A", t + dt.timedelta(hours=5)))
    rows.append((13, dt.datetime(2024, 1, 6, 3, 0), -1.0, 0.0, "A", dt.datetime(2024, 1, 6, 4, 0)))
    readings = pd.DataFrame(rows, columns=["meter_id", "ts", "consumption_kwh", "injection_kwh", "quality", "received_at"])
    corrections = pd.DataFrame(
        [(14, "2024-01-06 12:00:00", 3.0, 0.0, dt.datetime(2024, 1, 8), "estimate replaced")],
        columns=["meter_id", "interval_start", "consumption_kwh", "injection_kwh", "issued_at", "reason"],
    )
    for df, name in ((readings, "meter_readings"), (corrections, "reading_corrections")):
        for col in ("ts", "received_at", "issued_at"):
            if col in df:
                df[col] = df[col].astype("datetime64[us]")
        df.to_parquet(os.path.join(folder, f"{name}.parquet"), index=False)


def test_lookup_filters_at_the_scan(spark, sf0001):
    plan = catalog.meter_feature_lookup(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(meter_id), EqualTo(meter_id," in plan
