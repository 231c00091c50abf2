"""Validation, version choice, correction parsing and merging, registry cleaning."""

import datetime as dt

from pyspark.sql import functions as F

from gridlens.plans import ingest
from gridlens.sources.tables import CORRECTIONS_SCHEMA, REGISTRY_SCHEMA, UNMAPPED_METER_ID
from tests.fixtures import readings_df

T = dt.datetime(2024, 3, 5, 14, 15)
R = dt.datetime(2024, 3, 6)


def test_reject_reasons_in_order(spark):
    rows = [
        (UNMAPPED_METER_ID, T + dt.timedelta(seconds=3), -1.0, 0.0, "A", R),
        (1, T + dt.timedelta(seconds=3), -1.0, 0.0, "A", R),
        (1, T + dt.timedelta(microseconds=1), 1.0, 0.0, "A", R),
        (1, T, -0.1, 200.0, "A", R),
        (1, T, 0.1, 9999.999, "A", R),
        (1, T, None, None, "M", R),
        (1, T, float("nan"), 0.0, "M", R),
    ]
    got = [r["reason"] for r in ingest.quarantine_readings(readings_df(spark, rows)).collect()]
    assert sorted(got, key=str) == sorted(
        ["unmapped_meter", "off_grid_ts", "off_grid_ts", "negative_value", "implausible_value"], key=str
    )


def test_latest_version_wins_and_bad_revision_is_ignored(spark):
    rows = [
        (1, T, 0.5, 0.0, "E", R),
        (1, T, 0.7, 0.0, "A", R + dt.timedelta(days=3)),
        (1, T, 0.7, 0.0, "A", R + dt.timedelta(days=3)),
        (1, T, -5.0, 0.0, "A", R + dt.timedelta(days=9)),
        (2, T, 0.2, None, "A", R),
        (2, T, 0.2, 0.1, "A", R),
        (3, T, None, 0.0, "A", R),
        (3, T, 0.0, 0.0, "A", R),
    ]
    got = {r["meter_id"]: r for r in ingest.clean_readings(readings_df(spark, rows)).collect()}
    assert len(got) == 3
    assert (got[1]["consumption_kwh"], got[1]["quality"]) == (0.7, "A")
    assert got[2]["injection_kwh"] == 0.1
    assert got[3]["consumption_kwh"] == 0.0


def test_clean_ignores_row_order_and_partitioning(spark, sf0001):
    from gridlens import catalog

    raw = catalog.readings(spark, sf0001)
    a = set(map(tuple, ingest.clean_readings(raw).collect()))
    b = set(map(tuple, ingest.clean_readings(raw.repartition(7, F.rand(3)).orderBy(F.rand(5))).collect()))
    assert a == b


def _corrections(spark, rows):
    return spark.createDataFrame(rows, CORRECTIONS_SCHEMA)


def test_parse_interval_text(spark):
    texts = [
        "2024-03-05 14:15:00", "2024-03-05T14:15:00", "  2024-03-05 14:15:00 ", "05/03/2024 14:15",
        "2024-02-30 10:00:00", "NaT", "n/a", "", None, "2024-03-05 14:15",
    ]
    df = _corrections(spark, [(1, t, 0.1, 0.0, R, "x") for t in texts])
    got = [r["ts"] for r in ingest.parse_correction_timestamps(df).collect()]
    assert got == [T, T, T, None, None, None, None, None, None, None]


def test_corrections_merge(spark):
    clean = readings_df(spark, [(1, T, 0.5, 0.0, "E", R), (1, T + dt.timedelta(minutes=15), 0.4, 0.0, "A", R)])
    corr = _corrections(spark, [
        (1, "2024-03-05 14:15:00", 0.9, 0.0, R + dt.timedelta(days=1), "manual_read"),
        (1, "2024-03-05 14:15:00", 0.8, None, R + dt.timedelta(days=2), "validation_rule"),
        (1, "2024-03-05 14:15:00", 0.6, None, R + dt.timedelta(days=2), "validation_rule"),
        (1, "2024-03-05 15:00:00", 0.3, 0.1, R, "estimate_replaced"),
        (1, "2024-03-05 15:07:00", 0.3, 0.1, R, "estimate_replaced"),
        (UNMAPPED_METER_ID, "2024-03-05 15:00:00", 0.3, 0.1, R, "estimate_replaced"),
    ])
    merged = {(r["meter_id"], r["ts"]): r for r in ingest.apply_corrections(clean, corr).collect()}
    assert len(merged) == 3
    fixed = merged[(1, T)]
    assert (fixed["consumption_kwh"], fixed["injection_kwh"], fixed["quality"]) == (0.8, None, "C")
    assert fixed["received_at"] == R + dt.timedelta(days=2)
    assert merged[(1, dt.datetime(2024, 3, 5, 15, 0))]["quality"] == "C"
    again = ingest.apply_corrections(ingest.apply_corrections(clean, corr), corr)
    assert set(map(tuple, again.collect())) == set(map(tuple, merged.values()))
    reasons = sorted(r["reject_reason"] for r in ingest.quarantine_corrections(corr).collect())
    assert reasons == ["off_grid_ts", "unmapped_meter"]


def test_registry_conflicts_and_cleaning(spark):
    u = dt.datetime(2024, 1, 1)
    rows = [
        (1, "EV_PV", " 1000", "DUAL ", None, 9.2, u),
        (1, "EV_PV", " 1000", "DUAL ", None, 9.2, u),
        (1, None, "1001", "single", None, None, u + dt.timedelta(days=1)),
        (2, "Baseline", "2000", "single", None, None, u),
        (2, "PV_Only", "2000", "single", None, None, u + dt.timedelta(days=1)),
        (3, None, "3000", "dynamic", None, None, u),
    ]
    reg = spark.createDataFrame(rows, REGISTRY_SCHEMA)
    clean = {r["meter_id"]: r for r in ingest.clean_registry(reg).collect()}
    assert set(clean) == {1, 3}
    assert (clean[1]["category_label"], clean[1]["postcode"], clean[1]["tariff"]) == ("EV_PV", "1001", "single")
    assert clean[3]["category_label"] is None
    q = ingest.quarantine_registry(reg).collect()
    assert [(r["meter_id"], r["labels"], r["n_rows"]) for r in q] == [(2, ["Baseline", "PV_Only"], 2)]
