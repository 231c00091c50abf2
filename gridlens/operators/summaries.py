"""Summaries of readings that add up: counts, sums, central moments and extremes.

A summary of some readings and one of others give the summary of both, so days
can be put together from hours, and a day's statistics from the summaries of
the batches its readings came in. Moments are kept around each part's own mean
and moved to the common mean when parts are combined (Chan, Golub and LeVeque),
which stays exact where plain sums of powers would cancel out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.calendar import EPS, epsilon_ratio

C = "consumption_kwh"
I = "injection_kwh"


def _number(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def measures() -> list[Column]:
    """Aggregates of a summary, but for its ``peak``; all are plain numbers, so Spark can add them up in a hash table."""
    c, i = F.col(C), F.col(I)
    n, spread = F.count(c), F.count(c) * F.var_pop(c)
    return [
        F.count(F.lit(1)).alias("n_rows"),
        n.alias("n_c"),
        F.sum(c).alias("sum_c"),
        _number(spread).alias("m2_c"),
        _number(F.skewness(c) * F.pow(spread, 1.5) / F.sqrt(n)).alias("m3_c"),
        _number((F.kurtosis(c) + 3) * spread * spread / F.nullif(n, F.lit(0))).alias("m4_c"),
        F.min(c).alias("min_c"),
        F.max(c).alias("max_c"),
        F.count(i).alias("n_i"),
        F.sum(i).alias("sum_i"),
        _number(F.count(i) * F.var_pop(i)).alias("m2_i"),
        F.max(i).alias("max_i"),
    ]


def summarise(readings: DataFrame, keys: list) -> DataFrame:
    """One mergeable summary of consumption (``_c``) and injection (``_i``) for each of ``keys``.

    ``peak`` orders readings by falling consumption, then time; its smallest
    value tells when most was drawn.
    """
    c = F.col(C)
    peak = F.min(F.when(c.isNotNull(), F.struct((-c).alias("neg"), F.col("ts").alias("ts"))))
    return readings.groupBy(*keys).agg(*measures(), peak.alias("peak"))


def centred(parts: DataFrame, keys: list[str]) -> DataFrame:
    """``parts`` with their moments taken around the mean of all parts with the same ``keys``."""
    group = Window.partitionBy(*keys)

    def shift(v: str) -> Column:
        mean = F.try_divide(F.sum(f"sum_{v}").over(group), F.sum(f"n_{v}").over(group))
        return _number(F.try_divide(F.col(f"sum_{v}"), F.col(f"n_{v}")) - mean)

    moved = parts.withColumns({"_dc": shift("c"), "_di": shift("i")})
    n, d, m2, m3 = F.col("n_c"), F.col("_dc"), F.col("m2_c"), F.col("m3_c")
    return moved.withColumns(
        {
            "m4_c": F.col("m4_c") + 4 * d * m3 + 6 * d * d * m2 + n * d * d * d * d,
            "m3_c": m3 + 3 * d * m2 + n * d * d * d,
            "m2_c": m2 + n * d * d,
            "m2_i": F.col("m2_i") + F.col("n_i") * F.col("_di") * F.col("_di"),
        }
    ).drop("_dc", "_di")


def totals() -> list[Column]:
    """Aggregates that add up centred parts to one summary, but for its ``peak``."""
    added = ["n_rows", "n_c", "sum_c", "m2_c", "m3_c", "m4_c", "n_i", "sum_i", "m2_i"]
    return [F.sum(c).alias(c) for c in added] + [
        F.min("min_c").alias("min_c"), F.max("max_c").alias("max_c"), F.max("max_i").alias("max_i")
    ]


def combine(parts: DataFrame, keys: list[str]) -> DataFrame:
    """One summary for each of ``keys`` from any number of partial ones."""
    return centred(parts, keys).groupBy(*keys).agg(*totals(), F.min("peak").alias("peak"))


def daily_measures(eps: float = EPS) -> dict[str, Column]:
    """The daily statistics, as columns over the summary of a meter's day."""
    n, m2 = F.col("n_c"), F.col("m2_c")
    shaped = (n == F.col("n_rows")) & (F.col("max_c") > F.col("min_c"))
    c, i = _number(F.col("sum_c")), _number(F.col("sum_i"))
    return {
        "daily_avg_consumption": F.try_divide(F.col("sum_c"), n),
        "daily_max_consumption": F.col("max_c"),
        "daily_std_consumption": F.when(n > 1, F.sqrt(F.try_divide(m2, n - 1))),
        "daily_avg_injection": F.try_divide(F.col("sum_i"), F.col("n_i")),
        "daily_max_injection": F.col("max_i"),
        "daily_std_injection": F.when(F.col("n_i") > 1, F.sqrt(F.try_divide(F.col("m2_i"), F.col("n_i") - 1))),
        "daily_consumption_injection_ratio": epsilon_ratio(c, i, eps),
        "daily_net_consumption": c - i,
        "daily_skew_consumption": F.when(shaped, F.try_divide(F.sqrt(n) * F.col("m3_c"), F.pow(m2, 1.5))),
        "daily_kurt_consumption": F.when(shaped, F.try_divide(n * F.col("m4_c"), m2 * m2) - 3),
        "daily_peak_hour": F.hour(F.col("peak").getField("ts")),
    }


def daily_stats(parts: DataFrame) -> DataFrame:
    """The daily statistics of each meter from partial summaries with ``meter_id`` and ``date``."""
    days = combine(parts, ["meter_id", "date"])
    return days.select("meter_id", "date", *(c.alias(name) for name, c in daily_measures().items()))
