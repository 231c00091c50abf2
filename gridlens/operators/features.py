"""The per-meter feature matrix: daily means, usual peak hour, profiles, signatures.

The readings are scanned and shuffled once, by meter and day. One summary per
hour gives both the daily statistics and the profiles; the load signatures walk
through the same shuffled rows once, in order. NULL features become 0 only
after all aggregation, so zero-filling never biases a mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.operators.daily import (
    DAILY_MEASURES,
    daily_meter_stats,
    household_daily_means,
    peak_hour_flags,
)
from gridlens.operators.profiles import hour_array, hourly_profile_arrays
from gridlens.operators.series import DAY_KEYS, dealt_by_chunk
from gridlens.operators.signatures import SIGNATURE_COLUMNS, load_signatures
from gridlens.operators.summaries import centred, daily_measures, measures, totals

ARRAY_FEATURES = ["peak_hour_mode", "avg_cons_hour", "avg_inj_hour"]
FEATURE_COLUMNS = DAILY_MEASURES + ARRAY_FEATURES + SIGNATURE_COLUMNS


def flat_feature_names() -> list[str]:
    """The 89 feature names in matrix order, arrays expanded to ``<name>_HH``."""
    names = list(DAILY_MEASURES)
    for a in ARRAY_FEATURES:
        names += [f"{a}_{h:02d}" for h in range(24)]
    return names + SIGNATURE_COLUMNS


def aggregate_features(readings: DataFrame) -> DataFrame:
    """Daily-statistic means, one-hot usual peak hour and both profiles; NULLs kept."""
    household = household_daily_means(daily_meter_stats(readings))
    profiles = hourly_profile_arrays(readings)
    return household.join(profiles, "meter_id", "left").select(
        "meter_id",
        *DAILY_MEASURES,
        peak_hour_flags().alias("peak_hour_mode"),
        "avg_cons_hour",
        "avg_inj_hour",
    )


def _filled_with(zero):
    return lambda x: F.coalesce(x, zero)


def zero_fill(matrix: DataFrame) -> DataFrame:
    """Every NULL feature becomes 0, array elements included."""
    out = []
    for c in matrix.columns:
        if c in ARRAY_FEATURES:
            zero = F.lit(0) if c == "peak_hour_mode" else F.lit(0.0)
            out.append(F.transform(F.col(c), _filled_with(zero)).alias(c))
        elif c in DAILY_MEASURES or c in SIGNATURE_COLUMNS:
            zero = F.lit(0).cast("bigint") if c.startswith("longest") else F.lit(0.0)
            out.append(F.coalesce(F.col(c), zero).alias(c))
        else:
            out.append(F.col(c))
    return matrix.select(*out)


def summarise_hours(rows: DataFrame) -> DataFrame:
    """The measures of each meter and hour, and its last reading's time (``_last``), from :func:`dealt_by_chunk` rows."""
    return rows.groupBy(*DAY_KEYS, F.hour("ts").alias("hour")).agg(*measures(), F.max("ts").alias("_last"))


def aggregates_from_hours(hours: DataFrame) -> DataFrame:
    """The features of :func:`aggregate_features` from the rows of :func:`summarise_hours`.

    Days and hours of the day are two groupings of the same summaries, worked
    out together, so that the summaries are needed once.
    """
    parts = centred(hours, DAY_KEYS)
    # A day's peak hour is the first with the day's largest reading.
    largest = F.max("max_c").over(Window.partitionBy(*DAY_KEYS))
    parts = parts.withColumn("_peak", F.when(F.col("max_c") == largest, F.col("_last")))
    peak = F.struct(F.min("_peak").alias("ts")).alias("peak")
    meter, date, hour = F.col("meter_id"), F.col("_day"), F.col("hour")
    groups = parts.groupingSets([[meter, date], [meter, hour]], meter, date, hour).agg(*totals(), peak)
    day = F.col("_day").isNotNull()
    daily = {name: F.when(day, c) for name, c in daily_measures().items()}
    groups = groups.select("meter_id", "hour", "sum_c", "n_c", "sum_i", "n_i", *(c.alias(n) for n, c in daily.items()))

    def profile(v: str):
        mean = F.struct("hour", F.try_divide(F.col(f"sum_{v}"), F.col(f"n_{v}")).alias("mean"))
        return F.map_from_entries(F.collect_list(F.when(F.col("hour").isNotNull(), mean)))

    return groups.groupBy("meter_id").agg(
        *[F.avg(m).alias(m) for m in DAILY_MEASURES],
        F.coalesce(F.mode("daily_peak_hour", deterministic=True), F.lit(-1)).alias("most_frequent_peak_hour"),
        profile("c").alias("_c"),
        profile("i").alias("_i"),
    ).select(
        "meter_id",
        *DAILY_MEASURES,
        peak_hour_flags().alias("peak_hour_mode"),
        hour_array("_c").alias("avg_cons_hour"),
        hour_array("_i").alias("avg_inj_hour"),
    )


def build_feature_matrix(readings: DataFrame) -> DataFrame:
    """One row of 89 features per meter in ``readings`` (three 24-element arrays)."""
    rows = dealt_by_chunk(readings)
    aggregates = aggregates_from_hours(summarise_hours(rows))
    signatures = load_signatures(rows)
    return zero_fill(
        aggregates.join(signatures, "meter_id", "left").select("meter_id", *FEATURE_COLUMNS)
    )


def build_feature_matrix_by(readings: DataFrame, keys: list[str]) -> DataFrame:
    """The feature matrix per meter and ``keys``, as if each group's readings were its meter's only ones."""
    # Meter and keys together take the meter's place in every grouping, window and join.
    grouped = readings.withColumn("meter_id", F.struct("meter_id", *keys))
    return build_feature_matrix(grouped).select("meter_id.*", *FEATURE_COLUMNS)


def feature_matrix_by_month(readings: DataFrame) -> DataFrame:
    """The feature matrix per meter and calendar month (its first day)."""
    return build_feature_matrix_by(readings.withColumn("month", F.trunc("ts", "month")), ["month"])


def flatten_features(matrix: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Expand the three hourly arrays into 72 scalar columns named ``<array>_HH``."""
    keep = keep or ["meter_id"]
    cols = [F.col(k) for k in keep]
    for c in FEATURE_COLUMNS:
        if c in ARRAY_FEATURES:
            cols += [F.col(c)[h].alias(f"{c}_{h:02d}") for h in range(24)]
        else:
            cols.append(F.col(c))
    return matrix.select(*cols)


def changed_meter_rows(readings: DataFrame, since) -> DataFrame:
    """All rows (old and new) of meters that received any row after ``since``."""
    changed = readings.where(F.col("received_at") > F.lit(since)).select("meter_id").distinct()
    return readings.join(changed, "meter_id", "left_semi")


def refresh_features(readings: DataFrame, since) -> DataFrame:
    """Feature rows of the meters that received readings after ``since``, over their whole history."""
    return build_feature_matrix(changed_meter_rows(readings, since))
