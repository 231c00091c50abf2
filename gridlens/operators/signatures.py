"""Behavioural load signatures of each meter, read from its gap-filled series.

All aggregates are computed per meter and day first (sums and counts), then
combined per meter, so a very large meter is spread over many tasks. The two
run-length signatures use :func:`gridlens.operators.series.with_true_runs`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.calendar import EPS, MICROS_PER_HOUR, epsilon_ratio, time_of_day_micros
from gridlens.operators.series import (
    CHUNK_KEYS,
    DAY_KEYS,
    carried_values,
    dealt_by_chunk,
    filled_days,
    gap_filled,
    with_true_runs,
)

# Clock-time bands of the signatures, in hours; both ends are included.
BANDS = {
    "midday": (12, 14),
    "afternoon": (15, 18),
    "evening": (18, 21),
    "night": (0, 6),
    "day": (6, 18),
}

SIGNATURE_COLUMNS = [
    "midday_dip",
    "evening_ramp",
    "night_day_ratio",
    "weekend_load_factor",
    "peak_to_avg",
    "longest_above_mean",
    "longest_increase_streak",
]


def _partials(bands: dict) -> list[Column]:
    """Extremes of the filled consumption, and its sums, values and unfilled rows in all, on weekends, on weekdays and by band.

    They are arrays, so that every use of them reads the same columns.
    """
    f, weekend = F.col("filled_consumption"), F.weekday("ts") >= 5
    parts = [F.lit(True), weekend, ~weekend]
    parts += [F.col("clock").between(*(int(round(h * MICROS_PER_HOUR)) for h in band)) for band in bands.values()]
    return [
        F.array(F.min(f), F.max(f)).alias("extremes"),
        F.array(*(F.sum(F.when(p, f)) for p in parts)).alias("sums"),
        F.array(*(F.count(F.when(p, f)) for p in parts)).alias("counts"),
        F.array(*(F.count_if(p & f.isNull()) for p in parts)).alias("unfilled"),
    ]


def _total(k: int) -> Column:
    """Sum of part ``k`` with ``fill`` in its unfilled rows."""
    n = F.col("unfilled")[k]
    return F.coalesce(F.col("sums")[k], F.lit(0.0)) + F.when((n > 0) & F.col("fill").isNotNull(), n * F.col("fill")).otherwise(0.0)


def _values(k: int) -> Column:
    return F.col("counts")[k] + F.when(F.col("fill").isNotNull(), F.col("unfilled")[k]).otherwise(0)


def _mean(k: int) -> Column:
    return F.try_divide(F.sum(_total(k)), F.sum(_values(k)))


def time_of_day_band_means(readings: DataFrame, bands: dict | None = None) -> DataFrame:
    """Per meter and band: mean non-NULL filled consumption and the band's row count.

    Every band appears for every meter, with a NULL mean when it has no value.
    """
    bands = bands or BANDS
    filled = gap_filled(readings).withColumn("clock", time_of_day_micros("ts"))
    partials = filled.groupBy(*CHUNK_KEYS).agg(*_partials(bands)).withColumn("fill", F.lit(None).cast("double"))
    per_meter = partials.groupBy("meter_id").agg(
        *[_mean(k).alias(f"{b}_mean") for k, b in enumerate(bands, 3)],
        *[F.sum(F.col("counts")[k] + F.col("unfilled")[k]).alias(f"{b}_rows") for k, b in enumerate(bands, 3)],
    )
    stacked = F.array(
        *[
            F.struct(F.lit(b).alias("band"), F.col(f"{b}_mean").alias("mean_filled"),
                     F.col(f"{b}_rows").cast("bigint").alias("n_rows"))
            for b in bands
        ]
    )
    return per_meter.select("meter_id", F.inline(stacked))


def load_signatures(readings: DataFrame, eps: float = EPS, bands: dict | None = None) -> DataFrame:
    """Seven signatures per meter; NULL propagates when a band or day type is missing.

    midday_dip = midday mean - overall mean; evening_ramp = evening - afternoon;
    night_day_ratio = night / (day + eps); weekend_load_factor = weekend mean /
    (weekday mean + eps); peak_to_avg = max / (mean + eps);
    longest_above_mean = most consecutive rows strictly above the meter mean
    (0 for a constant series); longest_increase_streak = most consecutive strict
    increases, counted in steps.
    """
    bands = bands or BANDS
    rows = readings if "_day" in readings.columns else dealt_by_chunk(readings)
    days = filled_days(rows, _partials(bands))

    # The meter mean travels to the series through the days, so that a large
    # meter's series needn't meet in one task.
    whole = Window.partitionBy("meter_id")
    least, most = (F.col("extremes")[k] for k in (0, 1))
    level = carried_values(days).select(
        *DAY_KEYS,
        "fill",
        F.try_divide(F.sum(_total(0)).over(whole), F.sum(_values(0)).over(whole)).alias("mean_f"),
        (F.max(most).over(whole) > F.min(least).over(whole)).alias("_varies"),
    )
    runs = with_true_runs(
        days.join(level, DAY_KEYS),
        {
            "longest_above_mean": lambda value, before: F.col("_varies") & (value > F.col("mean_f")),
            "longest_increase_streak": lambda value, before: value > before,
        },
    )
    meter = runs.groupBy("meter_id").agg(
        F.max(most).alias("max_f"),
        *[_mean(k).alias(f"{p}_mean") for k, p in enumerate(["all", "weekend", "weekday", *bands])],
        *[F.max(n).alias(n) for n in SIGNATURE_COLUMNS[5:]],
    )

    m = F.col
    return meter.select(
        "meter_id",
        (m("midday_mean") - m("all_mean")).alias("midday_dip"),
        (m("evening_mean") - m("afternoon_mean")).alias("evening_ramp"),
        epsilon_ratio(m("night_mean"), m("day_mean"), eps).alias("night_day_ratio"),
        epsilon_ratio(m("weekend_mean"), m("weekday_mean"), eps).alias("weekend_load_factor"),
        epsilon_ratio(m("max_f"), m("all_mean"), eps).alias("peak_to_avg"),
        *SIGNATURE_COLUMNS[5:],
    )
