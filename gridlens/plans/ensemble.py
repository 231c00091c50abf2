"""The saved asset classifier: feature schema, scaler, class list and three members.

Each training run has its own folder under the model folder, and the table
``published`` names the run in force. It is written last: a stop at any point
leaves the old model or the new one, whole. Layout of a run:
``schema`` (position, feature), ``scaler`` (position, feature, mean, scale),
``classes`` (label, label_index), ``logistic_regression``, ``random_forest``,
``boosted_trees/<k>`` (one binary model per class), plus ``scaled``, the
labelled meters' scaled features, and the evaluation tables ``metrics``,
``confusion_matrix`` and ``classification_report``.
Scoring loads everything once and is a narrow map over the feature matrix.
"""

from __future__ import annotations

import os
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.joins import broadcast_if_small
from gridlens.operators import evaluation
from gridlens.plans import training
from gridlens.plans.training import MEMBERS, Scaler, argmax_index, soft_vote
from gridlens.sources.workspace import materialize, read_table, table_exists, write_table


def new_run(path: str) -> str:
    """A fresh folder for one training run under the model folder ``path``."""
    return os.path.join(path, f"run={time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def publish(spark: SparkSession, path: str, run: str) -> None:
    """Put a run in force as the model under ``path``."""
    write_table(spark.createDataFrame([(os.path.basename(run),)], "run string"), os.path.join(path, "published"))


def is_published(spark: SparkSession, path: str) -> bool:
    """Whether a model is in force under ``path``."""
    return table_exists(spark, os.path.join(path, "published"))


def published_run(spark: SparkSession, path: str) -> str:
    """Folder of the run in force under ``path``, with its ensemble, split, scores and reports."""
    return os.path.join(path, read_table(spark, os.path.join(path, "published")).first()["run"])


@dataclass
class Ensemble:
    features: list[str]
    scaler: Scaler
    classes: list[str]
    models: dict

    # ------------------------------------------------------------ persistence
    def save(self, spark: SparkSession, path: str) -> None:
        """Store the ensemble as the model in force under ``path``."""
        run = new_run(path)
        self.write(spark, run)
        publish(spark, path, run)

    def write(self, spark: SparkSession, path: str) -> None:
        """Store the ensemble's parts in the folder of one run."""
        write_table(training.schema_frame(spark, self.features), os.path.join(path, "schema"))
        write_table(self.scaler.frame(spark), os.path.join(path, "scaler"))
        write_table(
            spark.createDataFrame([(c, i) for i, c in enumerate(self.classes)], "label STRING, label_index INT"),
            os.path.join(path, "classes"),
        )
        self.models["logistic_regression"].write().save(os.path.join(path, "logistic_regression"))
        self.models["random_forest"].write().save(os.path.join(path, "random_forest"))
        for k, m in enumerate(self.models["boosted_trees"]):
            m.write().save(os.path.join(path, "boosted_trees", str(k)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Ensemble":
        """The model in force under ``path``."""
        path = published_run(spark, path)
        schema = sorted(read_table(spark, os.path.join(path, "schema")).collect(), key=lambda r: r["position"])
        scaler = Scaler.from_frame(read_table(spark, os.path.join(path, "scaler")))
        classes = [
            r["label"]
            for r in sorted(read_table(spark, os.path.join(path, "classes")).collect(), key=lambda r: r["label_index"])
        ]
        models = {
            "logistic_regression": LogisticRegressionModel.load(os.path.join(path, "logistic_regression")),
            "random_forest": RandomForestClassificationModel.load(os.path.join(path, "random_forest")),
            "boosted_trees": [
                GBTClassificationModel.load(os.path.join(path, "boosted_trees", str(k))) for k in range(len(classes))
            ],
        }
        return cls([r["feature"] for r in schema], scaler, classes, models)

    # ------------------------------------------------------------ scoring
    def scaled(self, matrix: DataFrame, keep: list[str]) -> DataFrame:
        """Align a feature matrix to the saved schema and scale it; ``features`` array."""
        aligned = training.align_features(matrix, self.features, keep)
        return aligned.select(*keep, self.scaler.array().alias("features"))

    def member_scores(self, scaled: DataFrame) -> DataFrame:
        return training.member_probabilities(self.models, scaled)

    def _labels(self):
        return F.array(*[F.lit(c) for c in self.classes])

    def predict(self, matrix: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """One row per meter: predicted_label and its ensemble probability."""
        keep = keep or ["meter_id"]
        return self.predict_scaled(self.scaled(matrix, keep), keep)

    def predict_scaled(self, scaled: DataFrame, keep: list[str]) -> DataFrame:
        """:meth:`predict` for rows of :meth:`scaled`."""
        scored = self.member_scores(scaled)
        p = soft_vote([f"p_{m}" for m in MEMBERS])
        voted = scored.select(*keep, p.alias("probabilities"))
        idx = argmax_index(F.col("probabilities"))
        return voted.select(
            *keep,
            F.element_at(self._labels(), idx + 1).alias("predicted_label"),
            F.array_max("probabilities").alias("probability"),
            "probabilities",
        )

    def member_predictions(self, scaled: DataFrame, keep: list[str]) -> dict[str, DataFrame]:
        """Per model name (three members and 'soft_vote'): keep columns, predicted_label, probabilities."""
        scored = self.member_scores(scaled)
        labels = self._labels()
        cols = {m: F.col(f"p_{m}") for m in MEMBERS}
        cols["soft_vote"] = soft_vote([f"p_{m}" for m in MEMBERS])
        out = {}
        for name, p in cols.items():
            out[name] = scored.select(*keep, p.alias("probabilities")).select(
                *keep,
                F.element_at(labels, argmax_index(F.col("probabilities")) + 1).alias("predicted_label"),
                "probabilities",
            )
        return out


def train_ensemble(labelled: DataFrame, test_share: float = 0.2, seed: int = 42, lr_iter: int = 1000,
                   trees: int = 100, boost_rounds: int = 100):
    """Split, scale, weight and fit; returns (ensemble, split, scaled rows with split).

    ``labelled`` is a labelled feature matrix (meter_id, label, features...).
    """
    labelled = materialize(labelled)
    split = materialize(training.stratified_split(labelled, test_share, seed))
    ens, scaled = fit_ensemble(labelled, split, seed, lr_iter, trees, boost_rounds)
    return ens, split, scaled


def fit_ensemble(labelled: DataFrame, split: DataFrame, seed: int = 42, lr_iter: int = 1000, trees: int = 100,
                 boost_rounds: int = 100) -> tuple[Ensemble, DataFrame]:
    """The ensemble learned from the meters that ``split`` marks as train, and all scaled rows."""
    names = training.feature_schema(labelled)
    flat = training.align_features(labelled, names, ["meter_id", "label"]).join(split.select("meter_id", "split"), "meter_id")
    scaler = training.fit_scaler(flat.where(F.col("split") == "train"), names)
    classes_df = training.index_labels(labelled)
    classes = [r["label"] for r in sorted(classes_df.collect(), key=lambda r: r["label_index"])]
    weights = training.balanced_class_weights(split)
    scaled = materialize(
        flat.select("meter_id", "label", "split", scaler.array().alias("features"))
        .join(broadcast_if_small(classes_df, len(classes)), "label")
        .join(broadcast_if_small(weights.select("label", "weight"), len(classes)), "label", "left")
    )
    train = scaled.where(F.col("split") == "train")
    models = training.fit_members(train, len(classes), seed, lr_iter, trees, boost_rounds)
    return Ensemble(names, scaler, classes, models), scaled


def train_and_save(labelled: DataFrame, path: str) -> DataFrame:
    """Train on a labelled feature matrix, store the model and its reports under ``path``; returns the test scores."""
    spark = labelled.sparkSession
    ens, split, scaled = train_ensemble(labelled)
    run = new_run(path)
    ens.write(spark, run)
    write_table(split, os.path.join(run, "split"))
    write_table(scaled.select("meter_id", "label", "split", "features"), os.path.join(run, "scaled"))
    write_table(training.schema_frame(spark, ens.features), os.path.join(run, "feature_schema"))
    metrics, preds = evaluate(ens, scaled)
    vote = preds["soft_vote"]
    write_table(evaluation.confusion_matrix(vote), os.path.join(run, "confusion_matrix"))
    write_table(evaluation.classification_report(vote), os.path.join(run, "classification_report"))
    scores = write_table(metrics, os.path.join(run, "metrics"))
    publish(spark, path, run)
    return scores.select("model", "accuracy", "macro_f1", "n_test")


def cross_validated_predictions(labelled: DataFrame, folds: int = 5, seed: int = 42, **fit) -> DataFrame:
    """Every labelled meter scored by an ensemble that learned from the other folds only.

    Kept features, scaling, class weights and members are all learned without
    the meter's fold. A class that the other folds lack has probability 0.
    """
    rows = materialize(labelled.join(training.stratified_folds(labelled, folds, seed).drop("label"), "meter_id"))

    def score(k: int) -> DataFrame:
        others = rows.where(F.col("fold") != k)
        ens, _ = fit_ensemble(others, others.select("meter_id", "label", F.lit("train").alias("split")), seed, **fit)
        scored = ens.predict(rows.where(F.col("fold") == k), keep=["meter_id", "fold", "label"])
        own = F.array_position(F.array(*map(F.lit, ens.classes)), F.col("label")).cast("int") - 1
        return scored.select(
            "meter_id", "fold", "label", "predicted_label", "probability",
            F.coalesce(F.get("probabilities", own), F.lit(0.0)).alias("label_probability"),
        )

    with ThreadPoolExecutor(max_workers=folds) as pool:
        parts = list(pool.map(score, range(folds)))
    return reduce(DataFrame.unionByName, parts)


def evaluate(ensemble: Ensemble, scaled: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Test-set accuracy and macro F1 of each member and the vote, plus their predictions."""
    test = scaled.where(F.col("split") == "test").select("meter_id", "label", "features")
    preds = ensemble.member_predictions(test, ["meter_id", "label"])
    rows = None
    for name in MEMBERS + ["soft_vote"]:
        p = preds[name]
        acc = evaluation.accuracy(p).select(
            F.col("accuracy"), F.col("n_meters").alias("n_test")
        )
        f1 = evaluation.macro_f1(p).select("macro_f1")
        one = _one_row(acc, f1, name)
        rows = one if rows is None else rows.unionByName(one)
    return rows, preds


def _one_row(acc: DataFrame, f1: DataFrame, name: str) -> DataFrame:
    a = acc.first()
    m = f1.first()
    spark = acc.sparkSession
    return spark.createDataFrame(
        [(name, a["accuracy"], m["macro_f1"] if m else None, a["n_test"])],
        "model STRING, accuracy DOUBLE, macro_f1 DOUBLE, n_test BIGINT",
    )
