"""Meter-day statistics and their roll-up to one row per household.

Daily statistics read raw values only (never gap-filled). The roll-up is an
unweighted mean over days, so a partial day counts as much as a full one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.calendar import EPS, epsilon_ratio

C = "consumption_kwh"
I = "injection_kwh"

DAILY_MEASURES = [
    "daily_avg_consumption",
    "daily_max_consumption",
    "daily_std_consumption",
    "daily_avg_injection",
    "daily_max_injection",
    "daily_std_injection",
    "daily_consumption_injection_ratio",
    "daily_net_consumption",
    "daily_skew_consumption",
    "daily_kurt_consumption",
]


def daily_meter_stats(readings: DataFrame, eps: float = EPS) -> DataFrame:
    """One row per meter and date with any reading.

    avg / max / sample deviation of each channel over non-NULL values; ratio
    and net from channel sums (an all-NULL sum counts as 0); population
    skewness and excess kurtosis of consumption, NULL when the day has any NULL
    consumption or is constant; ``daily_peak_hour`` is the hour of the largest
    consumption, the earliest ``ts`` winning a tie.
    """
    c, i = F.col(C), F.col(I)
    sc = F.coalesce(F.sum(c), F.lit(0.0))
    si = F.coalesce(F.sum(i), F.lit(0.0))
    shaped = (F.count(c) == F.count(F.lit(1))) & (F.max(c) > F.min(c))
    peak = F.min(F.when(c.isNotNull(), F.struct((-c).alias("neg"), F.col("ts").alias("ts"))))
    return readings.groupBy("meter_id", F.to_date("ts").alias("date")).agg(
        F.avg(c).alias("daily_avg_consumption"),
        F.max(c).alias("daily_max_consumption"),
        F.stddev_samp(c).alias("daily_std_consumption"),
        F.avg(i).alias("daily_avg_injection"),
        F.max(i).alias("daily_max_injection"),
        F.stddev_samp(i).alias("daily_std_injection"),
        epsilon_ratio(sc, si, eps).alias("daily_consumption_injection_ratio"),
        (sc - si).alias("daily_net_consumption"),
        F.when(shaped, F.skewness(c)).alias("daily_skew_consumption"),
        F.when(shaped, F.kurtosis(c)).alias("daily_kurt_consumption"),
        F.hour(peak.getField("ts")).alias("daily_peak_hour"),
    )


def household_daily_means(daily: DataFrame) -> DataFrame:
    """Mean over a meter's days of each daily measure, plus its usual peak hour.

    ``most_frequent_peak_hour`` is the mode of the non-NULL daily peak hours,
    the smallest hour winning a tie, and -1 when the meter has none.
    """
    return daily.groupBy("meter_id").agg(
        *[F.avg(m).alias(m) for m in DAILY_MEASURES],
        F.coalesce(F.mode("daily_peak_hour", deterministic=True), F.lit(-1)).alias(
            "most_frequent_peak_hour"
        ),
    )


def peak_hour_flags(hour_col: str = "most_frequent_peak_hour"):
    """24-element INT array: element h is 1 where the usual peak hour equals h."""
    h = F.col(hour_col)
    return F.transform(F.sequence(F.lit(0), F.lit(23)), lambda x: (x == h).cast("int"))


def peak_hour_one_hot(household: DataFrame) -> DataFrame:
    """Usual peak hour as 24 indicator columns ``peak_hour_mode_00`` .. ``_23``."""
    h = F.col("most_frequent_peak_hour")
    return household.select(
        "meter_id",
        "most_frequent_peak_hour",
        *[(h == k).cast("int").alias(f"peak_hour_mode_{k:02d}") for k in range(24)],
    )
