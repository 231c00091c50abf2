"""Stored tables survive stops, late files and reruns."""

import datetime as dt
import os

import pytest

from gridlens import catalog
from gridlens.functions.calendar import quarter_hours_on_date
from gridlens.operators import diagnostics, features, reports
from gridlens.plans import exports, ingest, training
from gridlens.sources import tables
from gridlens.sources.workspace import read_table, table_exists, write_table
from gridlens.streaming import jobs
from gridlens.streaming.tables import read_batches, write_batch
from tests.fixtures import T0, readings_df, series_rows


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_a_stopped_write_leaves_the_last_version(spark, tmp_path):
    path = str(tmp_path / "t")
    assert not table_exists(spark, path)
    first = write_table(spark.range(3), path)
    os.makedirs(f"{path}/version=99999999999999999999-stopped")
    assert read_table(spark, path).count() == 3
    write_table(spark.range(5), path)
    assert first.count() == 3 and read_table(spark, path).count() == 5


def hours_late(rows, hours):
    return [(*r, "A", r[1] + dt.timedelta(hours=hours)) for r in rows]


@pytest.fixture
def feed(spark, tmp_path):
    """A folder that files of made-up readings are added to."""
    folder = str(tmp_path / "feed")

    def add(rows):
        readings_df(spark, rows).coalesce(1).write.mode("append").parquet(folder)
        return folder

    return add


def test_streams_stopped_in_mid_write_end_as_the_batch_jobs(spark, tmp_path, feed):
    first, second = series_rows([1, 2, None, 4]), hours_late(series_rows([1, 9, 3], start=T0 + dt.timedelta(minutes=15)), 30)
    p = {k: str(tmp_path / k) for k in ("clean", "quarantine", "volume", "hourly", "daily", "c1", "c2", "c3", "c4")}

    def run(source):
        for q in (
            jobs.ingest_stream(spark, source, p["clean"], p["quarantine"], p["c1"]),
            jobs.arrival_volume_stream(spark, source, p["volume"], p["c2"]),
            jobs.hourly_profile_stream(spark, source, p["hourly"], p["c3"]),
            jobs.daily_stats_stream(spark, source, p["daily"], p["c4"]),
        ):
            q.awaitTermination()

    run(feed(first))
    # As after a stop: the second batch has begun to write, and its offsets are not committed.
    for name in ("clean", "volume", "hourly", "daily"):
        os.makedirs(f"{p[name]}/batch={1:010d}/_temporary")
    assert jobs.stored_readings(spark, p["clean"]).count() == 4
    run(feed(second))
    raw = readings_df(spark, first + second)
    assert rows_of(jobs.stored_readings(spark, p["clean"])) == rows_of(ingest.clean_readings(raw).select(*tables.READING_COLUMNS))
    volume = jobs.stored_arrival_volume(spark, p["volume"])
    assert sorted((r["window_start"], r["n_rows"], r["n_late"]) for r in volume.collect())[0][1] == 4
    assert sum(r["n_rows"] for r in volume.collect()) == 7 and sum(r["n_late"] for r in volume.collect()) == 3
    assert jobs.stored_arrival_volume(spark, p["volume"], T0 + dt.timedelta(hours=3)).count() == 1
    assert jobs.stored_daily_stats(spark, p["daily"]).count() == 1


def test_readings_after_a_correction_reach_the_corrected_table(spark, tmp_path):
    clean, fixes = str(tmp_path / "clean"), str(tmp_path / "fixes")
    write_batch(ingest.clean_readings(readings_df(spark, series_rows([1, 2]))), clean, 0)
    fix = readings_df(spark, [(1, T0, 7.0, 0.0, "C", T0 + dt.timedelta(hours=2))])
    write_batch(fix, fixes, 0)
    write_batch(ingest.clean_readings(readings_df(spark, hours_late(series_rows([5, 6, 8]), 99))), clean, 1)
    got = jobs.stored_corrected_readings(spark, clean, fixes)
    assert [r["consumption_kwh"] for r in got.orderBy("ts").collect()] == [7.0, 6.0, 8.0]


def test_refresh_goes_on_from_the_last_mark(spark, tmp_path):
    data = str(tmp_path / "in")
    path = tables.table_path(data, "meter_readings")

    def receive(meter, day):
        at = T0 + dt.timedelta(days=day)
        rows = [(*r, "A", at) for r in series_rows([1, 2, 3, meter], meter=meter)]
        readings_df(spark, rows).write.mode("append").parquet(path)

    receive(1, 0)
    receive(2, 1)
    catalog.refresh_changed_meter_features(spark, data)
    receive(3, 4)  # more than a week before the next run's latest arrival
    receive(4, 20)
    assert {r["meter_id"] for r in catalog.refresh_changed_meter_features(spark, data).collect()} == {3, 4}
    stored = read_table(spark, catalog.store(spark, data, "feature_matrix"))
    assert rows_of(stored) == rows_of(catalog.build_feature_matrix(spark, data))
    assert catalog.refresh_changed_meter_features(spark, data).count() == 0


def test_model_folder_follows_the_files(spark, tmp_path):
    data = str(tmp_path / "in")
    for name in ("meter_readings", "meter_registry"):
        spark.range(3).write.parquet(tables.table_path(data, name))
    before = catalog.model_dir(spark, data)
    assert catalog.model_dir(spark, data) == before
    spark.range(1).write.mode("append").parquet(tables.table_path(data, "meter_readings"))
    assert catalog.model_dir(spark, data) != before


def test_autumn_day_and_flat_load_and_tied_seats(spark):
    days = spark.sql("SELECT explode(array(date'2024-03-31', date'2024-10-27', date'2024-10-28')) d")
    assert [r[0] for r in days.select(quarter_hours_on_date("d")).collect()] == [92, 96, 96]
    flat = [r for k, r in enumerate(series_rows([0.1] * 400)) if k % 7]
    row = diagnostics.load_autocorrelation(readings_df(spark, flat)).first()
    assert row["autocorr_1"] is None and row["autocorr_24"] is None
    assert training.split_quotas({"A": 6, "B": 1, "C": 1, "D": 1, "E": 6}, 0.2) == {"A": 2, "B": 0, "C": 0, "D": 0, "E": 1}


def test_missing_hours_are_zero_in_the_matrix(spark):
    row = features.build_feature_matrix(readings_df(spark, series_rows([1, 2, 3, 4]))).first()
    assert row["avg_cons_hour"] == [2.5] + [0.0] * 23


def test_registered_meters_without_readings(spark):
    registry = spark.createDataFrame([(1, "EV_Only"), (2, None), (3, "PV_Only")], "meter_id bigint, category_label string")
    got = reports.registry_without_readings(registry, registry, readings_df(spark, series_rows([1, 2], meter=3)))
    assert sorted(r["meter_id"] for r in got.collect()) == [1, 2]


def test_exported_files_keep_times_keys_and_labels(spark, tmp_path):
    import csv

    import pandas as pd

    times = pd.date_range("2024-01-01 00:00:00.123456", periods=2000, freq="1us").astype("datetime64[ns]")
    meter = 541448811111111111
    frame = pd.DataFrame({"Meter_ID": meter, "Timestamp": times, "Consumption_kWh": float("nan"), "Injection_kWh": 0.5})
    frame.loc[1990:, "Meter_ID"] = [2] * 5 + [3] * 5
    frame.set_index("Meter_ID").to_parquet(tmp_path / "r.parquet", version="2.6")
    label = ' EV, "new"\nsecond line '  # made up, to try the quoting
    with open(tmp_path / "m.csv", "w", newline="") as f:
        csv.writer(f).writerows([("Category_Label", "Other", "Meter_ID"), (label, "x", meter), ("", "y", 2), ("PV", "z", 7)])
    got = exports.import_exported_files(spark, str(tmp_path / "r.parquet"), str(tmp_path / "m.csv")).orderBy("ts").collect()
    assert [r["ts"] for r in got] == [t.to_pydatetime() for t in times[:1995]]
    assert {(r["meter_id"], r["consumption_kwh"], r["injection_kwh"], r["label"]) for r in got} == {
        (meter, None, 0.5, label), (2, None, 0.5, None),
    }
