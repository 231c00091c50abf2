"""Training of the asset classifier: split, scale, weight, fit three models, vote.

The labelled feature matrix is checkpointed once to the shared folder and
every fit reads that copy. Only bounded summaries reach the driver: class
counts, per-feature scaler statistics and fitted model parameters. The three
members (and the per-class boosted models) are fitted concurrently from
driver threads, each as ordinary distributed MLlib jobs.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.functions.joins import broadcast_if_small
from gridlens.operators.features import ARRAY_FEATURES, DAILY_MEASURES, flatten_features
from gridlens.operators.signatures import SIGNATURE_COLUMNS

MEMBERS = ["logistic_regression", "random_forest", "boosted_trees"]
#: Most training rows in one partition, about.
ROWS_PER_PARTITION = 4_000


# ---------------------------------------------------------------- feature schema

def feature_schema(labelled: DataFrame) -> list[str]:
    """Features training keeps, in matrix order: the 65 non-flag features plus the
    peak-hour flags of hours that are the usual peak of at least one labelled meter."""
    seen = labelled.agg(*[F.max(F.col("peak_hour_mode")[h]).alias(f"h{h}") for h in range(24)]).first()
    kept_hours = [h for h in range(24) if seen is not None and (seen[f"h{h}"] or 0) == 1]
    names = list(DAILY_MEASURES) + [f"peak_hour_mode_{h:02d}" for h in kept_hours]
    for a in ARRAY_FEATURES[1:]:
        names += [f"{a}_{h:02d}" for h in range(24)]
    return names + SIGNATURE_COLUMNS


def schema_frame(spark: SparkSession, names: list[str]) -> DataFrame:
    return spark.createDataFrame(
        [(i, n) for i, n in enumerate(names)],
        T.StructType([T.StructField("position", T.IntegerType()), T.StructField("feature", T.StringType())]),
    )


def align_features(matrix: DataFrame, names: list[str], keep: list[str]) -> DataFrame:
    """Impose a saved feature list: saved order, absent features 0, extra ones dropped."""
    flat = flatten_features(matrix, keep=keep)
    have = set(flat.columns)
    return flat.select(
        *keep, *[(F.col(n).cast("double") if n in have else F.lit(0.0)).alias(n) for n in names]
    )


# ---------------------------------------------------------------- split

def split_quotas(class_counts: dict[str, int], test_share: float) -> dict[str, int]:
    """Test seats per class: floor of the proportional share, then the remaining seats
    one each by largest remainder, ties to the label first in ascending order."""
    n = sum(class_counts.values())
    if n == 0:
        return {}
    t = math.ceil(test_share * n - 1e-9)
    quota = {c: t * k // n for c, k in class_counts.items()}
    left = t - sum(quota.values())
    order = sorted(class_counts, key=lambda c: (-(t * class_counts[c] % n), c))
    for c in order[:left]:
        quota[c] += 1
    return quota


def hash_ranked(labelled: DataFrame, seed: int) -> DataFrame:
    """(meter_id, label, rank): each meter's place in its class, from 1, in the order of md5 of "<seed>:<meter_id>".

    Meters are ranked in buckets of the hash and the buckets' sizes added up, so
    a large class is spread over many tasks.
    """
    key = F.md5(F.concat(F.lit(f"{seed}:"), F.col("meter_id").cast("string")))
    rows = labelled.select("meter_id", "label", key.alias("_key")).withColumn("_bucket", F.substring("_key", 1, 3))
    earlier = Window.partitionBy("label").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("label", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select("label", "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("label", "_bucket").orderBy("_key", "meter_id"))
    return rows.withColumn("_place", place).join(before, ["label", "_bucket"]).select(
        "meter_id", "label", (F.col("_before") + F.col("_place")).alias("rank")
    )


def class_counts(labelled: DataFrame) -> dict[str, int]:
    return {r["label"]: r["n"] for r in labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}


def stratified_folds(labelled: DataFrame, folds: int = 5, seed: int = 42) -> DataFrame:
    """(meter_id, label, fold): a seeded deal into ``folds`` parts, each class's parts differing by one meter at most."""
    counts = class_counts(labelled)
    # Each class goes on where the one before it ended, so that small classes don't all begin with fold 0.
    first, n = F.lit(0), 0
    for label in sorted(counts):
        first = F.when(F.col("label") == label, n % folds).otherwise(first)
        n += counts[label]
    return hash_ranked(labelled, seed).select(
        "meter_id", "label", ((F.col("rank") - 1 + first) % folds).cast("int").alias("fold")
    )


def stratified_split(labelled: DataFrame, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """(meter_id, label, split): a seeded split keeping each class's share.

    Inside a class, meters are ranked by md5 of "<seed>:<meter_id>", so the
    choice does not depend on partitioning or row order.
    """
    spark = labelled.sparkSession
    quotas = split_quotas(class_counts(labelled), test_share)
    quota_df = spark.createDataFrame(
        [(c, q) for c, q in quotas.items()],
        T.StructType([T.StructField("label", T.StringType()), T.StructField("_quota", T.IntegerType())]),
    )
    return hash_ranked(labelled, seed).join(broadcast_if_small(quota_df, len(quotas)), "label", "left").select(
        "meter_id", "label",
        F.when(F.col("rank") <= F.coalesce(F.col("_quota"), F.lit(0)), "test").otherwise("train").alias("split"),
    )


# ---------------------------------------------------------------- scaler, labels, weights

@dataclass
class Scaler:
    """Per-feature centring and scaling learned from training rows."""

    features: list[str]
    means: list[float]
    scales: list[float]

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(i, f, m, s) for i, (f, m, s) in enumerate(zip(self.features, self.means, self.scales))],
            "position INT, feature STRING, mean DOUBLE, scale DOUBLE",
        )

    @classmethod
    def from_frame(cls, df: DataFrame) -> "Scaler":
        rows = sorted(df.collect(), key=lambda r: r["position"])
        return cls([r["feature"] for r in rows], [r["mean"] for r in rows], [r["scale"] for r in rows])

    def array(self) -> Column:
        """The scaled features as one array column, in schema order."""
        return F.array(
            *[(F.col(f) - F.lit(m)) / F.lit(s) for f, m, s in zip(self.features, self.means, self.scales)]
        )


def fit_scaler(train: DataFrame, names: list[str]) -> Scaler:
    """Mean and population deviation of each feature over training rows; 1 where it is 0."""
    aggs = []
    for n in names:
        aggs += [F.avg(n).alias(f"m_{n}"), F.stddev_pop(n).alias(f"s_{n}")]
    row = train.agg(*aggs).first()
    means = [float(row[f"m_{n}"]) if row[f"m_{n}"] is not None else 0.0 for n in names]
    scales = []
    for n in names:
        s = row[f"s_{n}"]
        scales.append(1.0 if s is None or s == 0 else float(s))
    return Scaler(names, means, scales)


def index_labels(labelled: DataFrame) -> DataFrame:
    """(label, label_index): classes numbered in ascending code-point order of the label."""
    classes = labelled.select("label").distinct()
    return classes.withColumn(
        "label_index", (F.row_number().over(Window.orderBy(F.col("label").cast("binary"))) - 1).cast("int")
    )


def balanced_class_weights(split: DataFrame) -> DataFrame:
    """(label, n_train, weight): weight = N / (k * n_train) over training meters."""
    train = split.where(F.col("split") == "train")
    per = train.groupBy("label").agg(F.count(F.lit(1)).alias("n_train"))
    total = F.sum("n_train").over(Window.partitionBy())
    k = F.count(F.lit(1)).over(Window.partitionBy())
    return per.withColumn("weight", total / (k * F.col("n_train")))


# ---------------------------------------------------------------- models

def _vec(df: DataFrame) -> DataFrame:
    return df.withColumn("features_vec", array_to_vector("features"))


def gathered(train: DataFrame, n_rows: int) -> DataFrame:
    """``train`` in as many partitions as its ``n_rows`` rows call for, or fewer.

    Each round of a fit runs a task for every partition and sends a histogram or
    gradient from each, so partitions left over from the readings' far larger
    shuffles would make up most of the time and of the data sent.
    """
    return train.coalesce(max(1, math.ceil(n_rows / ROWS_PER_PARTITION)))


def fit_members(train: DataFrame, n_classes: int, seed: int = 42, lr_iter: int = 1000,
                trees: int = 100, boost_rounds: int = 100) -> dict:
    """Fit the three members on scaled training rows.

    ``train`` has features (array), label_index and weight. Logistic
    regression and the forest use the class weights; boosting does not. The
    L2 strength 1 / total weight makes Spark's averaged loss equal the summed
    weighted log-loss with C = 1.
    """
    total_weight, n_rows = train.agg(F.sum("weight"), F.count(F.lit(1))).first()
    total_weight = total_weight or 1.0
    data = _vec(gathered(train, n_rows))
    lr = LogisticRegression(
        featuresCol="features_vec", labelCol="label_index", weightCol="weight", family="multinomial",
        maxIter=lr_iter, regParam=1.0 / total_weight, elasticNetParam=0.0, standardization=False,
        fitIntercept=True,
    )
    rf = RandomForestClassifier(
        featuresCol="features_vec", labelCol="label_index", weightCol="weight", numTrees=trees,
        maxDepth=30, featureSubsetStrategy="sqrt", impurity="gini", bootstrap=True, seed=seed,
    )

    def gbt(k):
        est = GBTClassifier(
            featuresCol="features_vec", labelCol="_bin", maxIter=boost_rounds, stepSize=0.1, maxDepth=5,
            minInstancesPerNode=20, seed=seed,
        )
        return est.fit(data.withColumn("_bin", (F.col("label_index") == k).cast("double")))

    with ThreadPoolExecutor(max_workers=2 + n_classes) as pool:
        f_lr = pool.submit(lr.fit, data)
        f_rf = pool.submit(rf.fit, data)
        f_gbt = [pool.submit(gbt, k) for k in range(n_classes)]
        return {
            "logistic_regression": f_lr.result(),
            "random_forest": f_rf.result(),
            "boosted_trees": [f.result() for f in f_gbt],
        }


def member_probabilities(models: dict, scored: DataFrame) -> DataFrame:
    """Add p_logistic_regression, p_random_forest, p_boosted_trees (arrays in class order)."""
    data = _vec(scored)
    keep = [c for c in scored.columns]
    out = models["logistic_regression"].transform(data).select(
        *keep, "features_vec", vector_to_array("probability").alias("p_logistic_regression")
    )
    out = models["random_forest"].transform(out).select(
        *keep, "p_logistic_regression", "features_vec",
        vector_to_array("probability").alias("p_random_forest"),
    )
    binaries = []
    for k, m in enumerate(models["boosted_trees"]):
        m = m.copy()
        m.setProbabilityCol(f"_prob{k}").setRawPredictionCol(f"_raw{k}").setPredictionCol(f"_pred{k}")
        out = m.transform(out)
        binaries.append(vector_to_array(F.col(f"_prob{k}"))[1])
    raw = F.array(*binaries)
    total = F.aggregate(raw, F.lit(0.0), lambda a, x: a + x)
    out = out.withColumn("p_boosted_trees", F.transform(raw, lambda x: x / total))
    return out.select(*keep, "p_logistic_regression", "p_random_forest", "p_boosted_trees")


def soft_vote(p_cols: list[str]) -> Column:
    """Element-wise mean of the members' probability arrays."""
    n = float(len(p_cols))
    zipped = F.arrays_zip(*[F.col(c) for c in p_cols])
    return F.transform(zipped, lambda s: sum((s[c] for c in p_cols), F.lit(0.0)) / F.lit(n))


def argmax_index(p: Column) -> Column:
    """0-based index of the largest probability, the lowest index winning a tie."""
    return (F.array_position(p, F.array_max(p)) - 1).cast("int")
