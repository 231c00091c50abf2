"""Summaries that add up, and what is built on them."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from gridlens import catalog
from gridlens.operators import daily, features, series, signatures, summaries
from gridlens.streaming import jobs
from gridlens.streaming.tables import read_batches
from tests.fixtures import T0, readings_df, series_rows


def by_day(df):
    return {(r["meter_id"], r["date"]): r.asDict() for r in df.collect()}


def assert_same(got, want):
    assert got.keys() == want.keys()
    for k, row in want.items():
        for name, value in row.items():
            assert got[k][name] == (pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value), (k, name)


def test_days_from_any_parts_equal_the_days_from_rows(spark, odd):
    rows = catalog.readings(spark, odd).withColumn("date", F.to_date("ts"))
    parts = summaries.summarise(rows.withColumn("part", F.hash("received_at") % 5), ["meter_id", "date", "part"])
    assert_same(by_day(summaries.daily_stats(parts)), by_day(daily.daily_meter_stats(rows)))


def test_moments_survive_values_close_together(spark):
    values = [1000.0 + k * 1e-4 for k in (1, 2, 3, 5, 8, 13, 21, 34)]
    rows = readings_df(spark, series_rows(values)).withColumn("date", F.to_date("ts"))
    parts = summaries.summarise(rows.withColumn("part", F.minute("ts")), ["meter_id", "date", "part"])
    got, want = (next(iter(by_day(d).values())) for d in (summaries.daily_stats(parts), daily.daily_meter_stats(rows)))
    for name in ("daily_std_consumption", "daily_skew_consumption", "daily_kurt_consumption"):
        assert got[name] == pytest.approx(want[name], rel=1e-5)


def test_feature_matrix_reads_the_readings_once(spark, sf0001):
    matrix = catalog.build_feature_matrix(spark, sf0001)
    matrix.collect()
    plan = matrix._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("FileScan") == 1


def test_feature_matrix_puts_the_readings_in_order_once(spark, sf0001):
    matrix = catalog.build_feature_matrix(spark, sf0001)
    matrix.collect()
    plan = matrix._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert len(re.findall(r"Sort \[meter_id#\d+L? ASC NULLS FIRST, _\w+#\d+ ASC NULLS FIRST, \w+#", plan)) == 1


def test_signatures_carry_values_and_runs_past_midnight(spark):
    # Three readings a day: the second day begins without a value, the third has none.
    values = [None, 1, 2, None, 3, 4, None, None, None, 5, 6, 0]
    got = signatures.load_signatures(readings_df(spark, series_rows(values, step_minutes=8 * 60))).first()
    filled = [1, 1, 2, 2, 3, 4, 4, 4, 4, 5, 6, 0]
    assert got["peak_to_avg"] == pytest.approx(6 / (sum(filled) / 12 + 1e-6))
    assert (got["longest_above_mean"], got["longest_increase_streak"]) == (6, 2)


def test_hours_and_days_are_added_up_without_sorting(spark, sf0001):
    hours = features.summarise_hours(series.dealt_by_chunk(catalog.readings(spark, sf0001)))
    plan = features.aggregates_from_hours(hours)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_peak_hour_is_the_first_with_the_largest_reading(spark):
    values = [1.0, None, 2.0, 5.0, 5.0, 4.0, 5.0, 1.0, None, 5.0]
    matrix = features.build_feature_matrix(readings_df(spark, series_rows(values, start=T0 + dt.timedelta(hours=7)))).first()
    assert matrix["peak_hour_mode"].index(1) == (T0 + dt.timedelta(hours=7, minutes=45)).hour


def test_merged_batches_give_the_same_tables(spark, tmp_path):
    source, p = str(tmp_path / "feed"), {k: str(tmp_path / k) for k in ("daily", "hourly", "c1", "c2")}

    def run():
        for q in (
            jobs.daily_stats_stream(spark, source, p["daily"], p["c1"], files_per_batch=1),
            jobs.hourly_profile_stream(spark, source, p["hourly"], p["c2"], files_per_batch=1),
        ):
            q.awaitTermination()
            assert q.exception() is None

    rows = []
    for k in range(6):
        rows += (new := [(*r, "A", r[1] + dt.timedelta(days=k)) for r in series_rows([k, None, 2.5 * k, 1], start=T0 + dt.timedelta(hours=7 * k))])
        readings_df(spark, new).coalesce(1).write.mode("append").parquet(source)
    run()
    everything = readings_df(spark, rows)
    for keep, taken in ((3, 3), (1, 3), (1, 0)):
        assert jobs.merge_daily_batches(spark, p["daily"], keep) == taken
        assert jobs.merge_hourly_batches(spark, p["hourly"], keep) == taken
        assert_same(by_day(jobs.stored_daily_stats(spark, p["daily"])), by_day(daily.daily_meter_stats(everything)))
    readings_df(spark, late := [(*r, "A", r[1]) for r in series_rows([9])]).coalesce(1).write.mode("append").parquet(source)
    run()  # batches that arrive after a merge are added to it
    everything = readings_df(spark, rows + late)
    assert read_batches(spark, p["daily"]).select("batch").distinct().count() == 3
    assert_same(by_day(jobs.stored_daily_stats(spark, p["daily"])), by_day(daily.daily_meter_stats(everything)))
    want = catalog.profiles.hourly_load_profiles(everything).first()
    assert list(jobs.stored_profiles(spark, p["hourly"]).first()) == pytest.approx(list(want))
