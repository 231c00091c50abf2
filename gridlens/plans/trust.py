"""How far to trust the saved classifier: what speaks for a prediction, and how much history it needs."""

from __future__ import annotations

from math import factorial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.operators import evaluation
from gridlens.operators.daily import DAILY_MEASURES
from gridlens.operators.features import build_feature_matrix_by
from gridlens.operators.signatures import SIGNATURE_COLUMNS
from gridlens.plans.ensemble import Ensemble
from gridlens.plans.training import MEMBERS, argmax_index, soft_vote
from gridlens.sources.workspace import materialize

#: Names of the feature groups, with their features.
FEATURE_GROUPS = {
    "daily": DAILY_MEASURES,
    "peak_hour": [f"peak_hour_mode_{h:02d}" for h in range(24)],
    "consumption_profile": [f"avg_cons_hour_{h:02d}" for h in range(24)],
    "injection_profile": [f"avg_inj_hour_{h:02d}" for h in range(24)],
    "signatures": SIGNATURE_COLUMNS,
}


def _shapley_weights(group: int, n_groups: int) -> list[float]:
    """For each set of groups, written as a bit mask, the weight of its probability in the group's Shapley value."""
    weights = []
    for mask in range(2**n_groups):
        others = (mask & ~(1 << group)).bit_count()
        weight = factorial(others) * factorial(n_groups - others - 1) / factorial(n_groups)
        weights.append(weight if mask >> group & 1 else -weight)
    return weights


def explain_predictions(ensemble: Ensemble, matrix: DataFrame) -> DataFrame:
    """Per meter and feature group, how much the group adds to the probability of the predicted class.

    Every set of groups is scored with the other features at their training
    means, so the values are exact Shapley values.
    """
    n = len(FEATURE_GROUPS)
    bit = {f: 1 << k for k, names in enumerate(FEATURE_GROUPS.values()) for f in names}
    bits = F.array(*(F.lit(bit[f]) for f in ensemble.features))
    sets = ensemble.scaled(matrix, ["meter_id"]).withColumn("groups", F.explode(F.sequence(F.lit(0), F.lit(2**n - 1))))
    # Scaled features are 0 at the training mean.
    kept = F.zip_with("features", bits, lambda x, b: F.when(F.col("groups").bitwiseAND(b) != 0, x).otherwise(0.0))
    scored = ensemble.member_scores(sets.select("meter_id", "groups", kept.alias("features")))
    vote = soft_vote([f"p_{m}" for m in MEMBERS])
    by_meter = scored.groupBy("meter_id").agg(F.sort_array(F.collect_list(F.struct("groups", vote.alias("p")))).alias("sets"))
    predicted = by_meter.withColumn("class", argmax_index(F.col("sets")[2**n - 1]["p"]))
    chances = predicted.select("meter_id", "class", F.transform("sets", lambda s: F.get(s["p"], F.col("class"))).alias("p"))

    def contribution(group: int):
        terms = F.zip_with("p", F.array(*map(F.lit, _shapley_weights(group, n))), lambda p, w: p * w)
        return F.aggregate(terms, F.lit(0.0), lambda total, x: total + x)

    groups = F.array(*(F.struct(F.lit(g).alias("feature_group"), contribution(k).alias("contribution")) for k, g in enumerate(FEATURE_GROUPS)))
    return chances.select("*", F.explode(groups).alias("g")).select(
        "meter_id",
        "g.feature_group",
        F.get(F.array(*map(F.lit, ensemble.classes)), F.col("class")).alias("predicted_label"),
        F.col("p")[2**n - 1].alias("probability"),
        F.col("p")[0].alias("base_probability"),
        "g.contribution",
    )


def score_by_history_length(ensemble: Ensemble, readings: DataFrame, labels: DataFrame, days: tuple[int, ...] = (7, 14, 28, 56)) -> DataFrame:
    """Per number of days: scores on meters with that much history, from their first days alone and from all rows.

    ``labels`` has the meters to score and their true classes.
    """
    spark = readings.sparkSession
    day = F.to_date("ts")
    rows = readings.join(labels.select("meter_id"), "meter_id", "left_semi")
    spans = rows.groupBy("meter_id").agg(F.min(day).alias("first"), F.max(day).alias("last"))
    # Length 0 stands for the whole history.
    used = F.filter(
        F.array(*map(F.lit, (0, *days))),
        lambda d: (d == 0) | ((F.date_diff("last", "first") >= d - 1) & (F.date_diff(day, F.col("first")) < d)),
    )
    histories = rows.join(spans, "meter_id").withColumn("days", F.explode(used)).drop("first", "last")
    matrix = build_feature_matrix_by(histories, ["days"]).join(labels, "meter_id")
    scored = materialize(ensemble.predict(matrix, keep=["meter_id", "days", "label"]).drop("probabilities"))
    out = []
    for d in days:
        short = scored.where(F.col("days") == d)
        whole = scored.where(F.col("days") == 0).join(short.select("meter_id"), "meter_id", "left_semi")
        n_meters = short.count()
        scores = [s for part in (short, whole) for s in (evaluation.accuracy(part).first()["accuracy"], evaluation.macro_f1(part).first()["macro_f1"])]
        out.append((d, n_meters, *scores))
    return spark.createDataFrame(out, "days int, n_meters bigint, accuracy double, macro_f1 double, full_accuracy double, full_macro_f1 double")
