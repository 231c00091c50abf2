"""Scores, report and confusion counts on hand-made predictions."""

import pytest

from gridlens.operators import evaluation
from gridlens.plans import training


def _preds(spark, pairs):
    return spark.createDataFrame([(i, str(a), str(b)) for i, (a, b) in enumerate(pairs)],
                                 "meter_id BIGINT, label STRING, predicted_label STRING")


def test_macro_f1_counts_classes_seen_in_either_column(spark):
    p = _preds(spark, zip([0, 0, 0, 1, 2, 0], [0, 0, 1, 1, 1, 3]))
    row = evaluation.macro_f1(p).first()
    assert row["macro_f1"] == pytest.approx(0.291667, abs=1e-6)
    assert row["n_classes"] == 4


def test_published_report_fixture(spark):
    classes = ["Baseline", "EV_Only", "EV_PV", "HP_PV", "PV_Only"]
    counts = [[29, 1, 0, 0, 0], [3, 7, 0, 0, 0], [0, 0, 29, 1, 0], [0, 0, 2, 24, 4], [0, 0, 1, 5, 24]]
    pairs = [(classes[i], classes[j]) for i in range(5) for j in range(5) for _ in range(counts[i][j])]
    p = _preds(spark, pairs)
    report = {r["class"]: r for r in evaluation.classification_report(p).collect()}
    assert report["accuracy"]["f1"] == pytest.approx(0.869231, abs=1e-6)
    assert report["macro avg"]["precision"] == pytest.approx(0.868929, abs=1e-6)
    assert report["macro avg"]["recall"] == pytest.approx(0.846667, abs=1e-6)
    assert report["macro avg"]["f1"] == pytest.approx(0.855266, abs=1e-6)
    assert report["weighted avg"]["f1"] == pytest.approx(0.867188, abs=1e-6)
    assert report["EV_Only"]["recall"] == pytest.approx(0.70)
    cm = evaluation.confusion_matrix(p).collect()
    assert len(cm) == 25 and sum(r["n"] for r in cm) == 130


def test_split_quotas_largest_remainder():
    counts = {"Baseline": 34, "EV_Only": 26, "EV_PV": 27, "HP_PV": 28, "PV_Only": 35}
    assert training.split_quotas(counts, 0.2) == {"Baseline": 7, "EV_Only": 5, "EV_PV": 5, "HP_PV": 6, "PV_Only": 7}
    assert training.split_quotas({"A": 1}, 0.2) == {"A": 1}
    assert sum(training.split_quotas({"A": 3, "B": 3, "C": 1}, 0.2).values()) == 2


def test_split_is_stable_and_complete(spark):
    rows = [(i, "A" if i % 3 else "B") for i in range(50)]
    df = spark.createDataFrame(rows, "meter_id BIGINT, label STRING")
    a = {r["meter_id"]: r["split"] for r in training.stratified_split(df).collect()}
    b = {r["meter_id"]: r["split"] for r in training.stratified_split(df.repartition(5)).collect()}
    assert a == b and len(a) == 50
    assert sum(v == "test" for v in a.values()) == 10


def test_scaler_uses_population_deviation(spark):
    train = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a DOUBLE, b DOUBLE")
    s = training.fit_scaler(train, ["a", "b"])
    scored = spark.createDataFrame([(3.0, 7.0)], "a DOUBLE, b DOUBLE").select(s.array().alias("x")).first()["x"]
    assert scored == [pytest.approx(1.224745, abs=1e-6), pytest.approx(2.0)]


def test_balanced_weights(spark):
    split = spark.createDataFrame([(1, "A", "train"), (2, "A", "train"), (3, "A", "train"), (4, "B", "train")],
                                  "meter_id BIGINT, label STRING, split STRING")
    w = {r["label"]: r["weight"] for r in training.balanced_class_weights(split).collect()}
    assert w == {"A": pytest.approx(0.666667, abs=1e-6), "B": pytest.approx(2.0)}


def test_soft_vote_ties_go_to_first_class(spark):
    df = spark.createDataFrame([([0.75, 0.25], [0.375, 0.625], [0.375, 0.625])], "a ARRAY<DOUBLE>, b ARRAY<DOUBLE>, c ARRAY<DOUBLE>")
    row = df.select(training.soft_vote(["a", "b", "c"]).alias("p")).select(
        "p", training.argmax_index("p").alias("i")).first()
    assert row["p"] == [pytest.approx(0.5), pytest.approx(0.5)] and row["i"] == 0


def test_index_labels_code_point_order(spark):
    df = spark.createDataFrame([("b",), ("B",), ("a",), ("B",)], "label STRING")
    assert [(r["label"], r["label_index"]) for r in training.index_labels(df).orderBy("label_index").collect()] == [
        ("B", 0), ("a", 1), ("b", 2)]
