"""Scores of asset-class predictions: accuracy, macro F1, confusion counts, report.

All scores derive from one small aggregate, the confusion counts per
(label, predicted_label). Classes are those seen as a label or a prediction;
their number is bounded by the class list, so gathering them into one array
to lay out every (true, predicted) pair is safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

C = "consumption_kwh"
I = "injection_kwh"


def rule_predictions(raw: DataFrame, labelled: DataFrame, pv_kwh: float = 0.05,
                     ev_kwh: float = 1.5, implausible_kwh: float = 100.0) -> DataFrame:
    """Threshold stand-in classifier: solar if any injection > pv_kwh, vehicle if any
    consumption in (ev_kwh, implausible_kwh); one row per labelled meter."""
    flags = raw.groupBy("meter_id").agg(
        F.coalesce(F.max(F.col(I) > pv_kwh), F.lit(False)).alias("pv"),
        F.coalesce(F.max((F.col(C) > ev_kwh) & (F.col(C) < implausible_kwh)), F.lit(False)).alias("ev"),
    )
    pred = (
        F.when(F.col("pv") & F.col("ev"), "EV_PV")
        .when(F.col("pv"), "PV_Only")
        .when(F.col("ev"), "EV_Only")
        .otherwise("Baseline")
    )
    return labelled.select("meter_id", "label").join(flags, "meter_id").select(
        "meter_id", "label", pred.alias("predicted_label")
    )


def _classes(predictions: DataFrame) -> DataFrame:
    """One row holding the sorted array of classes seen as label or prediction."""
    seen = predictions.select(F.col("label").alias("c")).union(predictions.select("predicted_label"))
    return seen.agg(F.array_sort(F.collect_set("c")).alias("classes"))


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Meters per (label, predicted_label) for every ordered pair of classes, zeros included."""
    counts = predictions.groupBy("label", "predicted_label").agg(F.count(F.lit(1)).alias("n"))
    grid = _classes(predictions).select(F.explode("classes").alias("label"), "classes").select(
        "label", F.explode("classes").alias("predicted_label")
    )
    return grid.join(counts, ["label", "predicted_label"], "left").select(
        "label", "predicted_label", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def per_class_counts(predictions: DataFrame) -> DataFrame:
    """Per class: true positives, support (true count) and predicted count."""
    cm = confusion_matrix(predictions)
    tp = cm.where(F.col("label") == F.col("predicted_label")).select(F.col("label").alias("class"), F.col("n").alias("tp"))
    support = cm.groupBy(F.col("label").alias("class")).agg(F.sum("n").alias("support"))
    predicted = cm.groupBy(F.col("predicted_label").alias("class")).agg(F.sum("n").alias("predicted"))
    return tp.join(support, "class").join(predicted, "class")


def _zero_if_null(x):
    return F.coalesce(x, F.lit(0.0))


def per_class_scores(predictions: DataFrame) -> DataFrame:
    """Per class: precision, recall, F1 (each 0 when undefined) and support."""
    k = per_class_counts(predictions)
    tp, sup, pred = F.col("tp"), F.col("support"), F.col("predicted")
    return k.select(
        "class",
        _zero_if_null(F.try_divide(tp.cast("double"), pred)).alias("precision"),
        _zero_if_null(F.try_divide(tp.cast("double"), sup)).alias("recall"),
        _zero_if_null(F.try_divide(2.0 * tp, sup + pred)).alias("f1"),
        sup.cast("bigint").alias("support"),
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """One row: meters, correct predictions and their share (NULL without meters)."""
    return predictions.agg(
        F.count(F.lit(1)).alias("n_meters"),
        F.count_if(F.col("label") == F.col("predicted_label")).alias("n_correct"),
    ).withColumn("accuracy", F.try_divide(F.col("n_correct").cast("double"), F.col("n_meters")))


def macro_f1(predictions: DataFrame) -> DataFrame:
    """One row: unweighted mean F1 over classes seen as label or prediction, and their number."""
    return per_class_scores(predictions).agg(
        F.avg("f1").alias("macro_f1"), F.count(F.lit(1)).alias("n_classes")
    )


def classification_report(predictions: DataFrame) -> DataFrame:
    """Per-class rows, then 'accuracy', 'macro avg' and 'weighted avg' rows."""
    scores = per_class_scores(predictions)
    acc = accuracy(predictions)
    acc_row = acc.select(
        F.lit("accuracy").alias("class"),
        F.lit(None).cast("double").alias("precision"),
        F.lit(None).cast("double").alias("recall"),
        F.coalesce("accuracy", F.lit(0.0)).alias("f1"),
        F.col("n_meters").alias("support"),
    )
    # Every meter has exactly one true class, so the supports add up to all meters.
    macro = scores.agg(
        F.avg("precision").alias("precision"), F.avg("recall").alias("recall"), F.avg("f1").alias("f1"),
        F.sum("support").alias("support"),
    ).select(F.lit("macro avg").alias("class"), "precision", "recall", "f1", "support")
    wsum = F.sum("support")
    weighted = scores.agg(
        F.try_divide(F.sum(F.col("precision") * F.col("support")), wsum).alias("precision"),
        F.try_divide(F.sum(F.col("recall") * F.col("support")), wsum).alias("recall"),
        F.try_divide(F.sum(F.col("f1") * F.col("support")), wsum).alias("f1"),
        wsum.alias("support"),
    ).select(F.lit("weighted avg").alias("class"), "precision", "recall", "f1", "support")
    return scores.unionByName(acc_row).unionByName(macro).unionByName(weighted)


def misclassified(predictions: DataFrame) -> DataFrame:
    """Meters whose prediction differs from the surveyed label."""
    return predictions.where(F.col("label") != F.col("predicted_label")).select(
        "meter_id", "label", "predicted_label"
    )


def error_profile(raw: DataFrame, predictions: DataFrame, spike_kwh: float = 1.0) -> DataFrame:
    """Monthly load of each misclassified meter beside the mean of correctly classified
    meters with the same true label in that month."""
    monthly = raw.groupBy("meter_id", F.month("ts").alias("month")).agg(
        F.avg(C).alias("avg_kwh"),
        F.max(C).alias("max_kwh"),
        F.count_if(F.col(C) >= spike_kwh).alias("n_spikes"),
    )
    scored = monthly.join(predictions, "meter_id")
    peers = scored.where(F.col("label") == F.col("predicted_label")).groupBy("label", "month").agg(
        F.avg("avg_kwh").alias("peer_avg_kwh"),
        F.avg("max_kwh").alias("peer_max_kwh"),
        F.avg("n_spikes").alias("peer_n_spikes"),
    )
    wrong = scored.where(F.col("label") != F.col("predicted_label"))
    return wrong.join(peers, ["label", "month"], "left").select(
        "meter_id", F.col("month").cast("int").alias("month"), "label", "predicted_label",
        "avg_kwh", "max_kwh", "n_spikes", "peer_avg_kwh", "peer_max_kwh", "peer_n_spikes",
    )
