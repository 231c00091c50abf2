"""The surveyed meters whose average day is most like a given meter's.

Exact nearest neighbours without comparing all pairs. Some surveyed meters serve
as pivots, and every meter belongs to the cell of its nearest pivot. A meter is
first compared with the surveyed meters of its own cell. That gives a distance
within which its nearest peers must lie, so by the triangle inequality only the
cells that reach so far are searched afterwards. Large cells are cut into parts
of bounded size on both sides.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.joins import broadcast_if_small
from gridlens.sources.workspace import materialize

#: Surveyed meters in a cell, about, and the most pivots there are; beyond that, cells grow.
CELL_PEERS = 500
MAX_PIVOTS = 1000
#: Most meters of either side that one comparison holds, about.
PART_ROWS = 20_000

_FOUND = "meter_id bigint, peer_id bigint, peer_label string, distance double"


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of every point (rows) to every pivot (columns)."""
    return np.stack([np.sqrt(((points - p) ** 2).sum(axis=1)) for p in pivots], axis=1)


def _home(profile: Column, pivots: np.ndarray) -> Column:
    """The nearest pivot's number and the distance to it."""

    @F.pandas_udf("cell int, to_pivot double")
    def home(profiles: pd.Series) -> pd.DataFrame:
        d = _distances(np.stack(profiles), pivots)
        return pd.DataFrame({"cell": d.argmin(axis=1).astype(np.int32), "to_pivot": d.min(axis=1)})

    return home(profile)


def _cells_in_reach(profile: Column, within: Column, pivots: np.ndarray, radius: np.ndarray, size: np.ndarray, k: int) -> Column:
    """Cells that can hold one of the ``k`` nearest peers, given that ``within`` (NULL: unknown) reaches all of them."""

    @F.pandas_udf("array<int>")
    def cells(profiles: pd.Series, within: pd.Series) -> pd.Series:
        d = _distances(np.stack(profiles), pivots)
        # Whole cells that lie within some distance bound it too; one more peer than wanted, as the meter may be among them.
        far = np.where(size > 0, d + radius, np.inf)
        order = far.argsort(axis=1)
        enough = size[order].cumsum(axis=1) > k
        whole = np.where(enough.any(axis=1), np.take_along_axis(far, order, 1)[np.arange(len(d)), enough.argmax(axis=1)], np.inf)
        limit = np.fmin(within.to_numpy(float), whole)
        # The margin covers rounding in the distances.
        hit = (size > 0) & (d - radius <= limit[:, None] * (1 + 1e-9) + 1e-9)
        return pd.Series([np.flatnonzero(h).astype(np.int32) for h in hit])

    return cells(profile, within)


def _closest(k: int):
    """Pandas function from some meters and some peers to each meter's ``k`` nearest of them."""

    def closest(meters: pd.DataFrame, peers: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(meters) and len(peers):
            ids, labels, profiles = peers["peer_id"].to_numpy(), peers["peer_label"].to_numpy(), np.stack(peers["peer_profile"])
            for meter, profile in zip(meters["meter_id"], meters["profile"]):
                d = np.sqrt(((profiles - profile) ** 2).sum(axis=1))
                d[ids == meter] = np.inf
                near = np.flatnonzero(d <= np.partition(d, k - 1)[k - 1]) if len(d) > k else np.arange(len(d))
                near = near[np.lexsort((ids[near], d[near]))][:k]
                rows += [(meter, ids[j], labels[j], d[j]) for j in near if d[j] < np.inf]
        return pd.DataFrame(rows, columns=["meter_id", "peer_id", "peer_label", "distance"])

    return closest


def _compare(meters: DataFrame, peers: DataFrame, k: int) -> DataFrame:
    """Each meter's ``k`` nearest peers in each part of its cell; both tables have ``cell`` and ``profile``."""

    def parts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).cast("int").alias(name))

    sizes = broadcast_if_small(parts(meters, "_m").join(parts(peers, "_p"), "cell"), MAX_PIVOTS)

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    def one(key: str, n: str) -> Column:
        return F.pmod(F.xxhash64(key), F.col(n)).cast("int")

    left = meters.join(sizes, "cell").select("cell", "meter_id", "profile", one("meter_id", "_m").alias("m"), every("_p").alias("p"))
    right = peers.join(sizes, "cell").select(
        F.col("cell").alias("peer_cell"), "peer_id", "peer_label", F.col("profile").alias("peer_profile"),
        every("_m").alias("m"), one("peer_id", "_p").alias("p"),
    )
    return left.groupBy("cell", "m", "p").cogroup(right.groupBy("peer_cell", "m", "p")).applyInPandas(_closest(k), _FOUND)


def nearest_surveyed_meters(profiles: DataFrame, labels: DataFrame, k: int = 5) -> DataFrame:
    """Per meter and rank from 1: the ``k`` surveyed meters, itself excepted, nearest by average day.

    ``profiles`` has one row per meter with its hourly means ``avg_cons_hour``
    and ``avg_inj_hour``, ``labels`` the surveyed (meter_id, label). Distances
    are Euclidean over the 48 means; of equally distant peers the smaller id
    comes first. Where fewer than ``k`` others are surveyed, all are listed.
    """
    points = profiles.select("meter_id", F.concat("avg_cons_hour", "avg_inj_hour").alias("profile"))
    points = materialize(points.join(labels.where("label is not null").select("meter_id", "label"), "meter_id", "left"))
    surveyed = points.where("label is not null")
    n_pivots = min(MAX_PIVOTS, -(-surveyed.count() // CELL_PEERS))
    if not n_pivots:
        return points.sparkSession.createDataFrame([], "meter_id bigint, rank int, peer_id bigint, peer_label string, distance double")
    pivots = np.array([r["profile"] for r in surveyed.orderBy(F.xxhash64("meter_id"), "meter_id").limit(n_pivots).collect()])

    placed = materialize(points.withColumn("home", _home(F.col("profile"), pivots)).select("meter_id", "profile", "label", "home.*"))
    peers = placed.where("label is not null").select("cell", F.col("meter_id").alias("peer_id"), F.col("label").alias("peer_label"), "profile", "to_pivot")
    radius, size = np.zeros(n_pivots), np.zeros(n_pivots, np.int64)
    for r in peers.groupBy("cell").agg(F.max("to_pivot").alias("radius"), F.count(F.lit(1)).alias("n")).collect():
        radius[r["cell"]], size[r["cell"]] = r["radius"], r["n"]

    at_home = materialize(_compare(placed, peers, k))
    by_distance = Window.partitionBy("meter_id").orderBy("distance", "peer_id")
    within = at_home.withColumn("rank", F.row_number().over(by_distance)).where(F.col("rank") == k).select("meter_id", F.col("distance").alias("within"))
    reach = _cells_in_reach(F.col("profile"), F.col("within"), pivots, radius, size, k)
    away = placed.join(within, "meter_id", "left").select("meter_id", "profile", F.col("cell").alias("home"), F.explode(reach).alias("cell"))
    found = at_home.unionByName(_compare(away.where("cell <> home"), peers, k))
    ranked = found.withColumn("rank", F.row_number().over(by_distance).cast("int")).where(F.col("rank") <= k)
    return ranked.select("meter_id", "rank", "peer_id", "peer_label", "distance")
