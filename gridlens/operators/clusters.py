"""Typical load profiles: meters grouped by the shape of their average day."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.operators.profiles import hourly_profile_arrays
from gridlens.sources.workspace import materialize

# Squared distances below this are rounding, not a difference in shape.
SAME_SHAPE = 1e-20
# Centres that move less than this have settled.
SETTLED = 1e-5


def load_shapes(readings: DataFrame) -> DataFrame:
    """Per meter: its mean consumption per clock hour as shares of their sum; meters with sum 0 are left out."""
    total = F.aggregate("avg_cons_hour", F.lit(0.0), lambda a, x: a + x)
    profiles = hourly_profile_arrays(readings).withColumn("total", total).where("total <> 0")
    return profiles.select("meter_id", F.transform("avg_cons_hour", lambda x: x / F.col("total")).alias("shape"))


def _array(values: list[float]) -> Column:
    return F.array(*(F.lit(float(v)) for v in values))


def _nearest(shapes: DataFrame, centres: list[list[float]]) -> DataFrame:
    """``shapes`` with the nearest centre's number and its squared distance."""

    def distance(centre: list[float]) -> Column:
        squares = F.zip_with("shape", _array(centre), lambda x, y: (x - y) * (x - y))
        return F.aggregate(squares, F.lit(0.0), lambda a, x: a + x)

    nearest = F.array_min(F.array(*(F.struct(distance(c).alias("d"), F.lit(k).alias("k")) for k, c in enumerate(centres))))
    return shapes.withColumn("_n", nearest).select("*", F.col("_n.k").alias("cluster"), F.col("_n.d").alias("d")).drop("_n")


def load_profile_clusters(readings: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Each meter's load shape, its cluster and the cluster's centre, by k-means.

    MLlib finds the centres. It may return fewer than k, or one that no meter is
    nearest to; the meter farthest from its centre then starts a new cluster and
    the centres are moved to their meters' mean until they settle. Only centres
    reach the driver.
    """
    shapes = materialize(load_shapes(readings))
    if shapes.isEmpty():
        return shapes.select("meter_id", "shape", F.lit(0).alias("cluster"), F.col("shape").alias("centre"))
    model = KMeans(k=k, seed=seed, maxIter=100, featuresCol="v").fit(shapes.select(array_to_vector("shape").alias("v")))
    centres = [c.tolist() for c in model.clusterCenters()]
    while True:
        near = _nearest(shapes, centres)
        means = near.groupBy("cluster").agg(*(F.avg(F.col("shape")[h]) for h in range(24))).orderBy("cluster").collect()
        moved = [list(r)[1:] for r in means]
        if len(moved) < k:
            far = near.agg(F.max(F.struct("d", "shape")).alias("far")).first()["far"]
            if far["d"] > SAME_SHAPE:
                centres = [*moved, far["shape"]]
                continue
        steps = [abs(a - b) for r, new in zip(means, moved) for a, b in zip(centres[r["cluster"]], new)]
        settled = len(moved) == len(centres) and max(steps) < SETTLED
        centres = moved
        if settled:
            break
    return _nearest(shapes, centres).select(
        "meter_id", "shape", "cluster", F.get(F.array(*map(_array, centres)), F.col("cluster")).alias("centre")
    )
