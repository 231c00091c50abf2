"""Per-meter load diagnostics: base load, volatility, solar dayparts, persistence.

These complement the feature matrix for error analysis and screening. Exact
quantiles are computed from (meter, value) counts, so a meter's group holds
its distinct values, never its raw rows; the approximate variants use Spark's
bounded-memory quantile and distinct-count sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.calendar import hour_start
from gridlens.operators.series import gap_filled

C = "consumption_kwh"
I = "injection_kwh"


def exact_quantile(values: DataFrame, key: str, value: str, q: float, name: str) -> DataFrame:
    """Per ``key``: the value at rank q*(n-1) of its sorted non-NULL values, linearly interpolated."""
    counts = values.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_k"))
    w = Window.partitionBy(key).orderBy(value)
    ranked = counts.select(
        key,
        value,
        F.sum("_k").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_end"),
        F.sum("_k").over(Window.partitionBy(key)).alias("_n"),
        "_k",
    )
    pos = F.lit(q) * (F.col("_n") - 1)
    lo = F.floor(pos)
    hi = F.least(lo + 1, F.col("_n") - 1)
    start = F.col("_end") - F.col("_k")
    ranked = ranked.select(
        key,
        F.when((start <= lo) & (lo < F.col("_end")), F.col(value)).alias("_vlo"),
        F.when((start <= hi) & (hi < F.col("_end")), F.col(value)).alias("_vhi"),
        (pos - lo).alias("_frac"),
    )
    per_key = ranked.groupBy(key).agg(
        F.max("_vlo").alias("_vlo"), F.max("_vhi").alias("_vhi"), F.max("_frac").alias("_frac")
    )
    return per_key.select(
        key, (F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))).alias(name)
    )


def base_load(readings: DataFrame, q: float = 0.05) -> DataFrame:
    """Always-on load: the q quantile of each meter's gap-filled consumption (NULL if none)."""
    filled = gap_filled(readings).select("meter_id", "filled_consumption")
    meters = readings.select("meter_id").distinct()
    quant = exact_quantile(filled, "meter_id", "filled_consumption", q, "base_load")
    return meters.join(quant, "meter_id", "left")


def load_std(readings: DataFrame) -> DataFrame:
    """Sample standard deviation of each meter's gap-filled consumption over its history."""
    filled = gap_filled(readings)
    return filled.groupBy("meter_id").agg(F.stddev_samp("filled_consumption").alias("load_std"))


def injection_dayparts(readings: DataFrame) -> DataFrame:
    """Mean injection in the morning (hours 6-11) and afternoon (12-17): the solar signal."""
    h = F.hour("ts")
    return readings.groupBy("meter_id").agg(
        F.avg(F.when(h.between(6, 11), F.col(I))).alias("avg_injection_morning"),
        F.avg(F.when(h.between(12, 17), F.col(I))).alias("avg_injection_afternoon"),
    )


def _varies(x: str):
    """Whether a column's values differ by more than rounding."""
    return F.max(x) - F.min(x) > 1e-12 * F.greatest(F.abs(F.max(x)), F.abs(F.min(x)))


def safe_correlation(x: str, y: str):
    """Pearson correlation, NULL below two pairs or when either side is constant.

    Means of equal values can differ in the last bit, which is no variance.
    """
    r = F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))
    return F.when((F.count(F.lit(1)) >= 2) & _varies(x) & _varies(y), r)


def load_autocorrelation(readings: DataFrame, lags=(1, 24)) -> DataFrame:
    """Correlation of hourly mean consumption with itself ``k`` wall-clock hours earlier.

    Hourly means come from a map-side combined aggregate; pairs are formed by an
    equi-join on (meter, hour), which spreads a large meter over many tasks.
    """
    hourly = (
        readings.groupBy("meter_id", hour_start("ts").alias("t"))
        .agg(F.avg(C).alias("x"))
        .where(F.col("x").isNotNull())
    )
    meters = readings.select("meter_id").distinct()
    out = meters
    for k in lags:
        earlier = hourly.select(
            "meter_id", F.timestamp_add("HOUR", F.lit(k), F.col("t")).alias("t"), F.col("x").alias("y")
        )
        corr = (
            hourly.join(earlier, ["meter_id", "t"])
            .groupBy("meter_id")
            .agg(safe_correlation("x", "y").alias(f"autocorr_{k}"))
        )
        out = out.join(corr, "meter_id", "left")
    return out


def approx_base_load(readings: DataFrame, q: float = 0.05, accuracy: int = 10000) -> DataFrame:
    """Sketch-based low quantile of raw consumption per meter (rank error about n/accuracy)."""
    return readings.groupBy("meter_id").agg(
        F.percentile_approx(C, q, accuracy).alias("approx_base_load")
    )
