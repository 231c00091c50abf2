"""Settlement of energy totals, complete series, peaks by postcode, and trust in predictions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from gridlens.plans import trust
from tests.fixtures import readings_df
from tests.test_models import _planted_rows, trained  # noqa: F401


def test_contributions_add_up(trained):  # noqa: F811
    ens, _, _, labelled = trained
    meters = labelled.where(F.col("meter_id").isin(1, 8, 20, 30)).drop("label")
    want = {r["meter_id"]: r for r in ens.predict(meters).collect()}
    got = {}
    for r in trust.explain_predictions(ens, meters).collect():
        assert r["predicted_label"] == want[r["meter_id"]]["predicted_label"]
        assert r["probability"] == pytest.approx(want[r["meter_id"]]["probability"])
        got.setdefault(r["meter_id"], {"base": r["base_probability"]})[r["feature_group"]] = r["contribution"]
    assert set(got) == set(want)
    for meter, parts in got.items():
        assert set(parts) == {"base", *trust.FEATURE_GROUPS}
        assert sum(parts.values()) == pytest.approx(want[meter]["probability"])


def test_scores_from_the_first_days(spark, trained):  # noqa: F811
    ens = trained[0]
    rows, labels = _planted_rows(meters_per_class=2)
    late = [(m, ts + dt.timedelta(days=5), 50.0, 50.0) for m, ts, _, _ in rows if m % 2]  # after the days that count
    truth = spark.createDataFrame(labels, "meter_id bigint, label string")
    plain = trust.score_by_history_length(ens, readings_df(spark, rows), truth, (2, 3, 4)).collect()
    assert [(r["days"], r["n_meters"]) for r in plain] == [(2, 10), (3, 10), (4, 0)]
    assert plain[1]["accuracy"] == plain[1]["full_accuracy"] and plain[1]["macro_f1"] == plain[1]["full_macro_f1"]
    assert plain[2]["accuracy"] is None and plain[2]["full_macro_f1"] is None
    more = trust.score_by_history_length(ens, readings_df(spark, rows + late), truth, (2, 3, 4)).collect()
    assert [(r["accuracy"], r["macro_f1"]) for r in more[:2]] == [(r["accuracy"], r["macro_f1"]) for r in plain[:2]]
    assert more[2]["n_meters"] == 5
