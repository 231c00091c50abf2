"""Hand-computed expectations for the feature operators on small made-up series."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridlens.functions.calendar import with_time_features
from gridlens.operators import daily, features, series, signatures
from tests.fixtures import ramp_rows, readings_df, series_rows

def approx(x):
    return pytest.approx(x, rel=1e-6, abs=1e-6)


@pytest.fixture(scope="module")
def ramp(spark):
    return readings_df(spark, ramp_rows())


def test_ramp_daily_stats(ramp):
    rows = {r["date"]: r for r in daily.daily_meter_stats(ramp).collect()}
    fri, sat = rows[dt.date(2024, 1, 5)], rows[dt.date(2024, 1, 6)]
    assert (fri["daily_avg_consumption"], fri["daily_max_consumption"]) == (47.5, 95.0)
    assert fri["daily_std_consumption"] == approx(27.856777)
    assert sat["daily_std_consumption"] == approx(55.713553)
    assert fri["daily_avg_injection"] == approx(0.166667)
    assert fri["daily_std_injection"] == approx(0.374634)
    assert sat["daily_std_injection"] == 0.0
    assert fri["daily_consumption_injection_ratio"] == approx(284.999982)
    assert sat["daily_consumption_injection_ratio"] == approx(9.12e9)
    assert (fri["daily_net_consumption"], sat["daily_net_consumption"]) == (4544.0, 9120.0)
    assert fri["daily_skew_consumption"] == approx(0.0)
    assert fri["daily_kurt_consumption"] == approx(-1.200260)
    assert (fri["daily_peak_hour"], sat["daily_peak_hour"]) == (23, 23)


def test_ramp_household_and_profiles(ramp):
    h = daily.household_daily_means(daily.daily_meter_stats(ramp)).first()
    assert h["daily_avg_consumption"] == 71.25
    assert h["daily_std_consumption"] == approx(41.785165)
    assert h["daily_avg_injection"] == approx(0.083333)
    assert h["daily_std_injection"] == approx(0.187317)
    assert h["daily_consumption_injection_ratio"] == approx(4560000142.499991)
    assert h["daily_net_consumption"] == 6832.0
    assert h["most_frequent_peak_hour"] == 23
    m = features.build_feature_matrix(ramp).first()
    assert m["avg_cons_hour"] == [approx(6 * hh + 2.25) for hh in range(24)]
    assert m["avg_inj_hour"] == [0.5 if 10 <= hh <= 13 else 0.0 for hh in range(24)]
    assert m["peak_hour_mode"] == [1 if hh == 23 else 0 for hh in range(24)]


def test_ramp_signatures(ramp):
    s = signatures.load_signatures(ramp).first()
    assert s["midday_dip"] == approx(6.75)
    assert s["evening_ramp"] == approx(18.0)
    assert s["night_day_ratio"] == approx(0.25)
    assert s["weekend_load_factor"] == approx(2.0)
    assert s["peak_to_avg"] == approx(2.666667)
    assert s["longest_above_mean"] == 60
    assert s["longest_increase_streak"] == 95


def test_calendar_fields(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2021, 1, 3),), (dt.datetime(2024, 12, 30),), (dt.datetime(2024, 2, 29),)], "ts timestamp_ntz"
    )
    got = [(r["day_of_week"], r["day_of_year"], r["week_of_year"]) for r in with_time_features(df).collect()]
    assert got == [(6, 3, 53), (0, 365, 1), (3, 60, 9)]


def test_band_edges(spark):
    base = dt.datetime(2024, 1, 1)
    times = [base.replace(hour=14), base.replace(hour=14, microsecond=1), base.replace(hour=6), base.replace(hour=18)]
    rows = [(1, t, float(k + 1), 0.0) for k, t in enumerate(times)]
    bands = {(r["band"]): r["n_rows"] for r in signatures.time_of_day_band_means(readings_df(spark, rows)).collect()}
    assert bands == {"midday": 1, "afternoon": 1, "evening": 1, "night": 1, "day": 4}


def test_lag_one_counts_null_as_zero(spark):
    df = readings_df(spark, series_rows([1.0, None, 3.0]))
    got = [r["consumption_lag_1"] for r in series.lag_rows(df, 1).orderBy("ts").collect()]
    assert got == [0.0, 1.0, 0.0]


@pytest.mark.parametrize("missing", [None, float("nan")])
def test_forward_then_backward_fill(spark, missing):
    df = readings_df(spark, series_rows([missing, missing, 2.0, missing, 5.0, missing]))
    got = [r["filled_consumption"] for r in series.gap_filled(df).orderBy("ts").collect()]
    assert got == [2.0, 2.0, 2.0, 2.0, 5.0, 5.0]


def test_fill_crosses_days(spark):
    df = readings_df(spark, series_rows([1.0, None, None, 4.0], step_minutes=12 * 60))
    rows = series.gap_filled(df).orderBy("ts").collect()
    assert [r["filled_consumption"] for r in rows] == [1.0, 1.0, 1.0, 4.0]
    assert [r["interval_delta"] for r in rows] == [None, 0.0, 0.0, 3.0]


def test_run_lengths(spark):
    s = signatures.load_signatures(readings_df(spark, series_rows([1, 2, 3, 3, 4, 1]))).first()
    assert (s["longest_above_mean"], s["longest_increase_streak"]) == (3, 2)


def test_run_lengths_across_days(spark):
    values = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 0.0, 7.0]
    s = signatures.load_signatures(readings_df(spark, series_rows(values, step_minutes=8 * 60))).first()
    assert s["longest_increase_streak"] == 5
    assert s["longest_above_mean"] == 3


def test_flat_day(spark):
    df = readings_df(spark, series_rows([0.1] * 96))
    s = signatures.load_signatures(df).first()
    assert (s["longest_above_mean"], s["longest_increase_streak"]) == (0, 0)
    d = daily.daily_meter_stats(df).first()
    assert d["daily_skew_consumption"] is None
    assert d["daily_peak_hour"] == 0


@pytest.mark.parametrize(
    "values,std,skew,kurt",
    [([1, 2, 3, 10], 4.082483, 1.018234, -0.7696), ([1, None, 2, 6], 2.645751, None, None), ([1], None, None, None)],
)
def test_daily_shape(spark, values, std, skew, kurt):
    d = daily.daily_meter_stats(readings_df(spark, series_rows([None if v is None else float(v) for v in values]))).first()
    assert d["daily_std_consumption"] == (approx(std) if std is not None else None)
    assert d["daily_skew_consumption"] == (approx(skew) if skew is not None else None)
    assert d["daily_kurt_consumption"] == (pytest.approx(kurt, abs=1e-4) if kurt is not None else None)


def test_net_keeps_half_missing_rows(spark):
    t = dt.datetime(2024, 1, 1)
    df = readings_df(spark, [(1, t, 2.0, None), (1, t + dt.timedelta(minutes=15), 3.0, 1.0)])
    assert daily.daily_meter_stats(df).first()["daily_net_consumption"] == 4.0


def test_peak_hour_first_wins_and_ignores_null(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(1, t.replace(hour=h), v, 0.0) for h, v in ((1, 5.0), (2, 5.0), (3, None))]
    assert daily.daily_meter_stats(readings_df(spark, rows)).first()["daily_peak_hour"] == 1


def test_usual_peak_hour_smallest_wins(spark):
    rows = []
    for k, h in enumerate([19, 7, 19, 7, 22]):
        rows.append((1, dt.datetime(2024, 1, 1 + k, h), 9.0, 0.0))
        rows.append((1, dt.datetime(2024, 1, 1 + k, 0), 1.0, 0.0))
    h = daily.household_daily_means(daily.daily_meter_stats(readings_df(spark, rows))).first()
    assert h["most_frequent_peak_hour"] == 7


def test_weekdays_only_meter(spark):
    df = readings_df(spark, series_rows([1.0, 2.0, 3.0], start=dt.datetime(2024, 1, 1)))
    assert features.build_feature_matrix(df).first()["weekend_load_factor"] == 0.0


def test_all_null_meter_gets_zeros(spark):
    df = readings_df(spark, [(1, dt.datetime(2024, 1, 1), None, None), (1, dt.datetime(2024, 1, 2), None, None)])
    row = features.flatten_features(features.build_feature_matrix(df)).first().asDict()
    row.pop("meter_id")
    assert len(row) == 89
    assert all(v == 0 for v in row.values())


def test_gap_across_an_empty_day(spark):
    from gridlens.operators import reports

    rows = [
        (1, dt.datetime(2024, 1, 1, 23, 30), 1.0, 0.0),
        (1, dt.datetime(2024, 1, 1, 23, 45), 1.0, 0.0),
        (1, dt.datetime(2024, 1, 3, 0, 15), 1.0, 0.0),
        (1, dt.datetime(2024, 1, 3, 0, 30), 1.0, 0.0),
        (2, dt.datetime(2024, 1, 2, 10, 0), 1.0, 0.0),
    ]
    got = [tuple(r) for r in reports.reading_gaps(readings_df(spark, rows)).collect()]
    assert got == [(1, dt.datetime(2024, 1, 2, 0, 0), dt.datetime(2024, 1, 3, 0, 0), 97)]
