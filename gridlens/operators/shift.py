"""How far two groups of meters differ in each feature."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.operators.features import flat_feature_names, flatten_features
from gridlens.sources.workspace import materialize

# Slices of each feature's values that are ranked apart from one another.
SLICES = 100


def feature_shift(matrix: DataFrame, group: str = "labelled") -> DataFrame:
    """Per feature: both groups' means and the largest gap between their cumulative shares.

    ``group`` is a boolean column of ``matrix``. Values are compared at six
    decimals. They are counted first, and running counts are taken per slice of
    a feature's range, so no task holds a whole feature. Means and gap are NULL
    for a group without meters.
    """
    names = flat_feature_names()
    flat = flatten_features(matrix, keep=[group])
    long = flat.select(F.col(group).alias("g"), F.posexplode(F.array(*(F.col(n).cast("double") for n in names))))
    counts = materialize(
        long.groupBy(F.col("pos").alias("position"), F.round("col", 6).alias("x")).agg(
            F.count_if("g").alias("n1"), F.count_if(~F.col("g")).alias("n0"),
            F.sum(F.when(F.col("g"), F.col("col"))).alias("s1"), F.sum(F.when(~F.col("g"), F.col("col"))).alias("s0"),
        )
    )
    cuts = [k / SLICES for k in range(1, SLICES)]
    totals = counts.groupBy("position").agg(
        F.sum("n1").alias("all1"), F.sum("n0").alias("all0"),
        F.try_divide(F.sum("s1"), F.sum("n1")).alias("mean_labelled"),
        F.try_divide(F.sum("s0"), F.sum("n0")).alias("mean_unlabelled"),
        F.percentile_approx("x", cuts, 1000).alias("cuts"),
    )
    # Shares are compared as whole numbers: n1 / all1 - n0 / all0, times all1 * all0.
    gap = F.col("n1") * F.col("all0") - F.col("n0") * F.col("all1")
    ranked = counts.join(totals, "position").select(
        "position", "x", gap.alias("gap"), F.size(F.filter("cuts", lambda c: c < F.col("x"))).alias("slice")
    )
    running = F.sum("gap").over(Window.partitionBy("position", "slice").orderBy("x"))
    slices = ranked.withColumn("run", running).groupBy("position", "slice").agg(
        F.sum("gap").alias("gap"), F.min("run").alias("low"), F.max("run").alias("high")
    )
    earlier = Window.partitionBy("position").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("gap").over(earlier), F.lit(0))
    widest = slices.select(
        "position", F.greatest(F.abs(before + F.col("low")), F.abs(before + F.col("high"))).alias("gap")
    ).groupBy("position").agg(F.max("gap").alias("gap"))
    features = matrix.sparkSession.createDataFrame(list(enumerate(names)), "position int, feature string")
    return features.join(totals.join(widest, "position"), "position", "left").select(
        "position", "feature", "mean_labelled", "mean_unlabelled",
        F.try_divide("gap", F.col("all1").cast("double") * F.col("all0")).alias("shift"),
    )
