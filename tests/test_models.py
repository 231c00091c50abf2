"""Training and scoring on a small made-up fleet whose classes are planted in the load shape."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gridlens import catalog
from gridlens.operators import features
from gridlens.plans import ensemble as ens_mod
from gridlens.plans import training
from gridlens.sources.workspace import materialize, read_table
from tests.fixtures import readings_df

CLASSES = ["Baseline", "EV_Only", "EV_PV", "HP_PV", "PV_Only"]


def _planted_rows(meters_per_class=6, days=3):
    """Made-up readings: solar classes inject at midday, vehicles charge late at night,
    heat pumps draw early in the morning."""
    rows, labels = [], []
    mid = 0
    for label in CLASSES:
        for k in range(meters_per_class):
            mid += 1
            labels.append((mid, label))
            for d in range(days):
                for s in range(96):
                    ts = dt.datetime(2024, 1, 8) + dt.timedelta(days=d, minutes=15 * s)
                    h = ts.hour
                    c = 0.2 + 0.01 * ((mid * 7 + s) % 5)
                    i = 0.0
                    if "EV" in label and h >= 22:
                        c += 2.0
                    if label == "HP_PV" and 4 <= h <= 7:
                        c += 1.0
                    if "PV" in label and 10 <= h <= 14:
                        i = 0.8
                        c = max(0.0, c - 0.15)
                    rows.append((mid, ts, c, i))
    return rows, labels


@pytest.fixture(scope="module")
def trained(spark):
    rows, labels = _planted_rows()
    readings = readings_df(spark, rows)
    matrix = features.build_feature_matrix(readings)
    lab = spark.createDataFrame(labels, "meter_id BIGINT, label STRING")
    labelled = lab.join(matrix, "meter_id")
    ens, split, scaled = ens_mod.train_ensemble(labelled, trees=20, boost_rounds=5, lr_iter=200)
    return ens, split, scaled, labelled


def test_split_sizes(trained):
    _, split, _, _ = trained
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"test": 6, "train": 24}


def test_probabilities_sum_to_one_and_vote_wins(trained):
    ens, _, scaled, _ = trained
    preds = ens.member_predictions(scaled.select("meter_id", "label", "features"), ["meter_id", "label"])
    for name, df in preds.items():
        for r in df.collect():
            p = r["probabilities"]
            assert len(p) == len(CLASSES)
            assert abs(sum(p) - 1.0) < 1e-9
            assert all(0.0 <= x <= 1.0 for x in p)
            assert r["predicted_label"] == CLASSES[p.index(max(p))]


def test_learns_planted_classes(trained):
    ens, _, scaled, _ = trained
    vote = ens.member_predictions(scaled.select("meter_id", "label", "features"), ["meter_id", "label"])["soft_vote"]
    acc = vote.select(F.avg((F.col("label") == F.col("predicted_label")).cast("double"))).first()[0]
    assert acc > 0.5


def test_save_and_load_give_same_predictions(spark, trained):
    ens, _, _, labelled = trained
    path = os.path.join(tempfile.mkdtemp(prefix="gridlens-model-"), "model")
    ens.save(spark, path)
    loaded = ens_mod.Ensemble.load(spark, path)
    # Both models score one checkpointed copy: tree thresholds are training values,
    # and a recomputed sum may differ in its last bit and take the other branch.
    fixed = materialize(labelled)
    a = {r["meter_id"]: (r["predicted_label"], r["probability"]) for r in ens.predict(fixed).collect()}
    b = {r["meter_id"]: (r["predicted_label"], r["probability"]) for r in loaded.predict(fixed).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k][0] == b[k][0] and a[k][1] == pytest.approx(b[k][1], abs=1e-12)


def test_prediction_ignores_other_meters(trained):
    ens, _, _, labelled = trained
    fixed = materialize(labelled)
    whole = {r["meter_id"]: r["predicted_label"] for r in ens.predict(fixed).collect()}
    one = ens.predict(fixed.where(F.col("meter_id") == 3)).collect()
    assert [(r["meter_id"], r["predicted_label"]) for r in one] == [(3, whole[3])]


def test_align_fills_missing_features(spark, trained):
    ens, _, _, labelled = trained
    from gridlens.plans.training import align_features

    out = align_features(labelled, ["peak_to_avg", "not_a_feature", "daily_avg_consumption"], ["meter_id"])
    assert out.columns == ["meter_id", "peak_to_avg", "not_a_feature", "daily_avg_consumption"]
    assert out.agg(F.max("not_a_feature")).first()[0] == 0.0


def test_ranks_follow_the_hash(spark):
    import hashlib

    meters = [(m, "ab"[m % 5 == 0]) for m in range(500)]
    got = training.hash_ranked(spark.createDataFrame(meters, "meter_id bigint, label string"), 42).collect()
    for label in "ab":
        want = sorted((m for m, x in meters if x == label), key=lambda m: hashlib.md5(f"42:{m}".encode()).hexdigest())
        assert [r["meter_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["label"] == label] == want


def test_fits_run_on_few_partitions_however_many_the_rows_come_in(spark, monkeypatch):
    seen = []

    class Stop(Exception):
        pass

    def fit(_, data):
        seen.append((data.rdd.getNumPartitions(), data.count()))
        raise Stop

    for model in (training.LogisticRegression, training.RandomForestClassifier, training.GBTClassifier):
        monkeypatch.setattr(model, "fit", fit)
    rows = spark.range(9_000).repartition(60).select(
        F.array(F.col("id").cast("double")).alias("features"), (F.col("id") % 2).alias("label_index"), F.lit(1.0).alias("weight")
    )
    with pytest.raises(Stop):
        training.fit_members(rows, 2)
    assert seen == [(3, 9_000)] * 4


def test_scaling_works_out_the_features_once(spark, sf0001):
    scaled = catalog.apply_feature_scaler(spark, sf0001)
    assert "consumption_kwh" not in scaled._jdf.queryExecution().executedPlan().toString()
    assert scaled.count() > 0


def test_disagreements_score_every_meter_once(spark, tmp_path, monkeypatch):
    scored = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def predicted(meter):
        scored.add(1)
        return "EV_PV" if meter % 2 else "PV_Only"

    predictions = spark.range(10).select(
        F.col("id").alias("meter_id"), F.lit("PV_Only").alias("label"), predicted("id").alias("predicted_label"),
        F.lit(0.5).alias("probability"), F.array(F.lit(0.5)).alias("probabilities"),
    )
    monkeypatch.setattr(catalog, "_labelled_predictions", lambda *_: predictions)
    found = catalog.label_disagreements(spark, str(tmp_path)).collect()
    assert sorted(r["meter_id"] for r in found) == [1, 3, 5, 7, 9]
    assert scored.value == 10


def test_every_meter_is_predicted_by_the_other_folds(trained):
    _, _, _, labelled = trained
    got = ens_mod.cross_validated_predictions(labelled, trees=10, boost_rounds=3, lr_iter=50).collect()
    assert sorted(r["meter_id"] for r in got) == list(range(1, 31))
    for label in CLASSES:
        sizes = [sum(r["fold"] == k and r["label"] == label for r in got) for k in range(5)]
        assert sum(sizes) == 6 and max(sizes) - min(sizes) <= 1
    for r in got:
        assert 0 <= r["label_probability"] <= r["probability"] <= 1
        assert (r["label"] != r["predicted_label"]) or r["label_probability"] == r["probability"]


def test_training_stores_scores_and_reports(spark, trained, tmp_path):
    scores = ens_mod.train_and_save(trained[3], str(tmp_path / "m")).collect()
    assert {r["model"] for r in scores} == {*ens_mod.MEMBERS, "soft_vote"} and {r["n_test"] for r in scores} == {6}
    for name in ("feature_schema", "confusion_matrix", "classification_report"):
        assert read_table(spark, os.path.join(ens_mod.published_run(spark, str(tmp_path / "m")), name)).count() > 0


def _unwanted(*_):
    raise AssertionError("the features were worked out again")


def test_surveyed_meters_are_scored_on_the_features_of_their_training(spark, trained, tmp_path, monkeypatch):
    path = str(tmp_path / "m")
    monkeypatch.setattr(ens_mod, "train_ensemble", lambda *_: trained[:3])
    ens_mod.train_and_save(trained[3], path)
    monkeypatch.setattr(catalog, "model_dir", lambda *_: path)
    want = {r["meter_id"]: r["probabilities"] for r in trained[0].predict(trained[3]).collect()}
    monkeypatch.setattr(catalog, "labelled_feature_matrix", _unwanted)
    got = catalog.soft_vote_ensemble(spark, "").collect()
    assert len(got) == 6 and all(r["probabilities"] == pytest.approx(want[r["meter_id"]]) for r in got)
    assert catalog.evaluate_saved_model(spark, "").agg(F.sum("n")).first()[0] == 30


def test_a_model_trained_for_predictions_learns_from_their_features(spark, trained, tmp_path, monkeypatch):
    worked_out, learned = [], []
    surveyed = trained[3].where("meter_id <= 20").select("meter_id", "label")

    def train_ensemble(labelled):
        learned.extend(r["meter_id"] for r in labelled.collect())
        return trained[:3]

    monkeypatch.setattr(ens_mod, "train_ensemble", train_ensemble)
    monkeypatch.setattr(catalog, "model_dir", lambda *_: str(tmp_path / "m"))
    monkeypatch.setattr(catalog, "labelled_meters_df", lambda *_: surveyed)
    monkeypatch.setattr(catalog, "build_feature_matrix", lambda *_: worked_out.append(1) or trained[3].drop("label"))
    monkeypatch.setattr(catalog, "labelled_feature_matrix", _unwanted)
    assert catalog.align_to_feature_schema(spark, "").count() == 30
    assert sorted(learned) == list(range(1, 21)) and worked_out == [1]


def test_a_stopped_training_leaves_the_old_model(spark, trained, tmp_path, monkeypatch):
    ens, _, _, labelled = trained
    path = str(tmp_path / "m")
    ens.save(spark, path)
    before = ens_mod.Ensemble.load(spark, path).predict(labelled).collect()

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(ens_mod, "evaluate", stop)
    monkeypatch.setattr(ens_mod, "train_ensemble", lambda *_: trained[:3])
    with pytest.raises(KeyboardInterrupt):
        ens_mod.train_and_save(labelled, path)
    assert len([d for d in os.listdir(path) if d.startswith("run=")]) == 2
    assert ens_mod.Ensemble.load(spark, path).predict(labelled).collect() == before
