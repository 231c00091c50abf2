"""Average 24-hour load profiles per meter.

Readings are first reduced to (meter, hour) partial means by a map-side
combined aggregation; only those at most 24 rows per meter are then gathered
into fixed 24-element arrays, so no unbounded group is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

C = "consumption_kwh"
I = "injection_kwh"
HOURS = list(range(24))


def hour_array(map_col: str):
    """A map from clock hour to mean as 24 values, 0 where an hour has none."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(23)),
        lambda h: F.coalesce(F.element_at(F.col(map_col), h), F.lit(0.0)),
    )


def hourly_means(readings: DataFrame) -> DataFrame:
    """Per (meter, clock hour): mean consumption ``c`` and injection ``i`` of non-NULL values."""
    return readings.groupBy("meter_id", F.hour("ts").alias("hour")).agg(
        F.avg(C).alias("c"), F.avg(I).alias("i")
    )


def profile_arrays(per_hour: DataFrame) -> DataFrame:
    """Gather (meter, hour, c, i) rows, at most 24 per meter, into two 24-element arrays."""
    maps = per_hour.groupBy("meter_id").agg(
        F.map_from_entries(F.collect_list(F.struct("hour", "c"))).alias("_mc"),
        F.map_from_entries(F.collect_list(F.struct("hour", "i"))).alias("_mi"),
    )
    return maps.select(
        "meter_id",
        hour_array("_mc").alias("avg_cons_hour"),
        hour_array("_mi").alias("avg_inj_hour"),
    )


def hourly_profile_arrays(readings: DataFrame) -> DataFrame:
    """Per meter: ``avg_cons_hour`` and ``avg_inj_hour``, 24 means each, 0 where an hour has no value."""
    return profile_arrays(hourly_means(readings))


def flat_profiles(arrays: DataFrame) -> DataFrame:
    """Profile arrays as 48 flat columns ``avg_cons_hour_HH`` and ``avg_inj_hour_HH``."""
    return arrays.select(
        "meter_id",
        *[F.col("avg_cons_hour")[h].alias(f"avg_cons_hour_{h:02d}") for h in HOURS],
        *[F.col("avg_inj_hour")[h].alias(f"avg_inj_hour_{h:02d}") for h in HOURS],
    )


def hourly_load_profiles(readings: DataFrame) -> DataFrame:
    """The same profiles as 48 flat columns ``avg_cons_hour_HH`` and ``avg_inj_hour_HH``."""
    return flat_profiles(hourly_profile_arrays(readings))
