"""Completeness, high-load sessions, load shapes and differences between groups of meters."""

import datetime as dt
import random

import numpy as np

from gridlens.operators import clusters, features, reports, shift
from tests.fixtures import readings_df, series_rows


def test_completeness_counts_registered_meters_only(spark):
    spring = dt.datetime(2024, 3, 31)
    whole = series_rows([1] * 96, meter=1, start=spring)
    rows = [r for r in whole if r[1].hour != 2]  # 92 intervals exist
    rows += [r for r in series_rows([1] * 96, meter=2, start=spring) if r[1].hour not in (2, 5)] + whole[8:9]
    rows += series_rows([1] * 96, meter=9, start=spring)
    rows += series_rows([1] * 95 + [None], meter=1, start=spring + dt.timedelta(days=2))
    rows += series_rows([None], meter=2, start=spring + dt.timedelta(days=2))
    registry = spark.createDataFrame([(1,), (1,), (2,), (3,), (4,)], "meter_id bigint")
    got = reports.readings_completeness_by_day(readings_df(spark, rows), registry).orderBy("date")
    assert [tuple(r)[1:] for r in got.collect()] == [(4, 2, 1, 0.25), (4, 0, 0, 0.0), (4, 1, 0, 0.0)]


def test_sessions_cross_midnight_and_the_skipped_hour(spark):
    night = series_rows([1.0, 2.0, 3.0, 0.99, 5.0, None, 1.5], start=dt.datetime(2024, 1, 1, 23, 30))
    spring = [r for r in series_rows([2] * 12, meter=2, start=dt.datetime(2024, 3, 31, 1)) if r[1].hour != 2]
    new_year = series_rows([1, 1], meter=3, start=dt.datetime(2023, 12, 31, 23, 45))
    got = reports.high_load_sessions(readings_df(spark, night + spring + new_year)).orderBy("meter_id", "start_ts")
    t = dt.datetime
    assert [tuple(r) for r in got.collect()] == [
        (1, t(2024, 1, 1, 23, 30), t(2024, 1, 2, 0, 0), 3, 6.0, 3.0),
        (1, t(2024, 1, 2, 0, 30), t(2024, 1, 2, 0, 30), 1, 5.0, 5.0),
        (1, t(2024, 1, 2, 1, 0), t(2024, 1, 2, 1, 0), 1, 1.5, 1.5),
        (2, t(2024, 3, 31, 1, 0), t(2024, 3, 31, 3, 45), 8, 16.0, 2.0),
        (3, t(2023, 12, 31, 23, 45), t(2024, 1, 1, 0, 0), 2, 2.0, 1.0),
    ]


def check_clusters(rows, k):
    shapes, number = np.array([r["shape"] for r in rows]), np.array([r["cluster"] for r in rows])
    centres = {r["cluster"]: np.array(r["centre"]) for r in rows}
    assert set(centres) == set(range(k))
    for c, centre in centres.items():
        assert np.abs(shapes[number == c].mean(axis=0) - centre).max() < 1e-3
    far = np.stack([np.linalg.norm(shapes - centres[c], axis=1) for c in range(k)], axis=1)
    assert (far[np.arange(len(rows)), number] <= far.min(axis=1) + 1e-3).all()


def test_clusters_of_load_shapes(spark):
    rng = random.Random(1)
    rows = []
    for m in range(40):
        peak = 5 * (m % 4)
        rows += series_rows([rng.random() + 9 * (peak <= h < peak + 3) for h in range(24)], meter=m, step_minutes=60)
    rows += series_rows([0, 0], meter=99)
    got = clusters.load_profile_clusters(readings_df(spark, rows)).collect()
    assert {r["meter_id"] for r in got} == set(range(40))
    check_clusters(got, 5)


def test_clusters_with_many_equal_shapes(spark):
    rows = [r for m in range(30) for r in series_rows([m + 1.0], meter=m)]  # all alike but for their size
    for m in range(30, 34):
        rows += series_rows([1.0], meter=m, start=dt.datetime(2024, 1, 1, m - 20))
    check_clusters(clusters.load_profile_clusters(readings_df(spark, rows)).collect(), 5)
    few = clusters.load_profile_clusters(readings_df(spark, rows[:30] + rows[-1:])).collect()
    assert len({r["cluster"] for r in few}) == 2 and len(few) == 31
    assert clusters.load_profile_clusters(readings_df(spark, rows[:0])).collect() == []


def test_shift_equals_brute_force(spark):
    rng = random.Random(2)
    rows = [r for m in range(60) for r in series_rows([rng.choice([0, 0, 1, rng.random()]) for _ in range(60)], meter=m)]
    matrix = features.build_feature_matrix(readings_df(spark, rows)).selectExpr("*", "meter_id % 3 = 0 AS labelled")
    flat = features.flatten_features(matrix, keep=["labelled"]).toPandas()
    got = shift.feature_shift(matrix).orderBy("position").collect()
    assert [r["feature"] for r in got] == features.flat_feature_names() and len(got) == 89
    for r in got:
        x = flat[r["feature"]].astype(float)
        a, b = (np.sort(x[flat["labelled"] == g].round(6)) for g in (True, False))
        at = np.union1d(a, b)
        gap = np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()
        assert abs(r["shift"] - gap) < 1e-9
        assert np.isclose(r["mean_labelled"], x[flat["labelled"]].mean())
    alone = shift.feature_shift(matrix.where("labelled")).collect()
    assert len(alone) == 89 and all(r["shift"] is None and r["mean_unlabelled"] is None for r in alone)
