"""Operational reports over raw, clean and corrected readings and the registry.

After cleaning, a meter has at most one row per quarter hour, so any window
over one meter's clean rows is bounded by the length of the period, not by the
data volume. Reports over raw rows use map-side combined aggregates only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.calendar import (
    QUARTER_HOUR_MICROS,
    hour_start,
    in_spring_gap,
    is_weekend,
    micros_between,
    quarter_hour_number,
    quarter_hours_on_date,
)

C = "consumption_kwh"
I = "injection_kwh"


def delay_hours() -> Column:
    """received_at minus the end of the interval (ts + 15 minutes), in hours."""
    end = F.timestamp_add("MINUTE", F.lit(15), F.col("ts"))
    return micros_between(end, F.col("received_at")) / F.lit(3.6e9)


def meter_inventory(raw: DataFrame) -> DataFrame:
    """Per meter: rows, first and last interval, days covered, NULL counts, distinct intervals."""
    # Interval, day, meter: nested groups count distinct values without copies of the rows.
    intervals = raw.groupBy("meter_id", "ts").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(C).isNull()).alias("c"), F.count_if(F.col(I).isNull()).alias("i")
    )
    days = intervals.groupBy("meter_id", F.to_date("ts").alias("day")).agg(
        F.sum("n").alias("n"), F.sum("c").alias("c"), F.sum("i").alias("i"),
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("k"),
    )
    return days.groupBy("meter_id").agg(
        F.sum("n").alias("n_rows"),
        F.min("first").alias("first_ts"),
        F.max("last").alias("last_ts"),
        F.count(F.lit(1)).alias("n_days"),
        F.sum("c").alias("n_null_consumption"),
        F.sum("i").alias("n_null_injection"),
        F.sum("k").alias("n_distinct_ts"),
    )


def readings_without_registry(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Meters that send readings but have no registry row, with their row counts."""
    counts = raw.groupBy("meter_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.join(registry.select("meter_id"), "meter_id", "left_anti")


def registry_without_readings(registry: DataFrame, clean_registry: DataFrame, raw: DataFrame) -> DataFrame:
    """Registered meters with no readings, with their cleaned label (NULL if rejected)."""
    meters = registry.select("meter_id").distinct().join(raw.select("meter_id").distinct(), "meter_id", "left_anti")
    return meters.join(clean_registry.select("meter_id", "category_label"), "meter_id", "left")


def _dst_gap_slots(lo: Column, hi: Column) -> Column:
    """Quarter hours strictly between ``lo`` and ``hi`` that do not exist on the wall clock.

    The spring daylight-saving change skips 02:00-02:45 on the last Sunday of March.
    """
    def holes_in_year(y):
        day = F.next_day(F.make_date(y, F.lit(3), F.lit(24)), "Sun").cast("timestamp_ntz")
        slots = F.transform(
            F.sequence(F.lit(0), F.lit(3)),
            lambda k: F.timestamp_add("MINUTE", F.lit(120) + k * 15, day),
        )
        return F.size(F.filter(slots, lambda s: (s > lo) & (s < hi)))

    return F.aggregate(
        F.sequence(F.year(lo), F.year(hi)), F.lit(0), lambda acc, y: acc + holes_in_year(y)
    )


def _skip_dst(t: Column, forward: bool) -> Column:
    """Move a quarter hour that falls in the spring gap to the nearest existing one."""
    day = F.next_day(F.make_date(F.year(t), F.lit(3), F.lit(24)), "Sun").cast("timestamp_ntz")
    start = F.timestamp_add("HOUR", F.lit(2), day)
    end = F.timestamp_add("MINUTE", F.lit(45), start)
    target = F.timestamp_add("HOUR", F.lit(3), day) if forward else F.timestamp_add("MINUTE", F.lit(105), day)
    return F.when((t >= start) & (t <= end), target).otherwise(t)


def reading_gaps(clean: DataFrame) -> DataFrame:
    """Maximal runs of missing quarter hours between a meter's first and last clean row.

    The previous row's time comes from a lag inside each meter-day, or, for a
    day's first row, from the latest time of the meter's previous day with
    rows; that carry runs over a table of one row per meter-day, so a meter
    with a very large history is still spread over many tasks. Rows inside the
    hour that the clock skips in spring stand for no interval and are left out.
    """
    rows = clean.where(~in_spring_gap("ts")).select("meter_id", "ts", F.to_date("ts").alias("_day"))
    in_day = rows.withColumn("_lag", F.lag("ts").over(Window.partitionBy("meter_id", "_day").orderBy("ts")))
    days = rows.groupBy("meter_id", "_day").agg(F.max("ts").alias("_last"))
    carry = days.select(
        "meter_id", "_day", F.lag("_last").over(Window.partitionBy("meter_id").orderBy("_day")).alias("_carry")
    )
    step = micros_between(F.col("prev_ts"), F.col("ts")) / F.lit(QUARTER_HOUR_MICROS)
    pairs = in_day.join(carry, ["meter_id", "_day"]).select(
        "meter_id", "ts", F.coalesce("_lag", "_carry").alias("prev_ts")
    ).where(F.col("prev_ts").isNotNull())
    gaps = pairs.select(
        "meter_id",
        _skip_dst(F.timestamp_add("MINUTE", F.lit(15), F.col("prev_ts")), True).alias("gap_start"),
        _skip_dst(F.timestamp_add("MINUTE", F.lit(-15), F.col("ts")), False).alias("gap_end"),
        (step.cast("bigint") - 1 - _dst_gap_slots(F.col("prev_ts"), F.col("ts"))).alias("n_missing"),
    )
    return gaps.where(F.col("n_missing") > 0)


def duplicate_readings_report(raw: DataFrame) -> DataFrame:
    """Per meter: repeated intervals, exact resends and intervals with conflicting values.

    One shuffle on (meter, interval); the three nested groupings reuse it.
    """
    cols = ["meter_id", "ts", C, I, "quality", "received_at"]
    by_row = raw.repartition("meter_id", "ts").groupBy(*cols).agg(F.count(F.lit(1)).alias("k"))
    by_version = by_row.groupBy("meter_id", "ts", C, I).agg(
        F.sum("k").alias("n"), F.sum(F.col("k") - 1).alias("extra")
    )
    by_interval = by_version.groupBy("meter_id", "ts").agg(
        F.sum("n").alias("n"), F.sum("extra").alias("extra"), F.count(F.lit(1)).alias("versions")
    )
    per_meter = by_interval.where(F.col("n") >= 2).groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("n_intervals_repeated"),
        F.sum("extra").cast("bigint").alias("n_exact_extra"),
        F.count_if(F.col("versions") >= 2).alias("n_conflicting_intervals"),
    )
    return per_meter


def late_arrival_summary(raw: DataFrame) -> DataFrame:
    """Per interval date: rows, rows over 1 and 7 days late, maximum and mean delay in hours."""
    d = delay_hours()
    return raw.groupBy(F.to_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(d > 24).alias("n_late_1d"),
        F.count_if(d > 168).alias("n_late_7d"),
        F.max(d).alias("max_delay_hours"),
        F.avg(d).alias("mean_delay_hours"),
    )


def late_readings(raw: DataFrame, threshold_hours: float = 24.0) -> DataFrame:
    """Readings received more than ``threshold_hours`` after their interval ended."""
    return raw.select("meter_id", "ts", "received_at", delay_hours().alias("delay_hours")).where(
        F.col("delay_hours") > threshold_hours
    )


def daily_energy_totals(clean: DataFrame) -> DataFrame:
    """Per meter and date: energy drawn and fed in, interval counts and completeness."""
    per_day = clean.groupBy("meter_id", F.to_date("ts").alias("date")).agg(
        F.sum(C).alias(C),
        F.sum(I).alias(I),
        F.count(F.lit(1)).alias("n_intervals"),
        F.count_if(F.col(C).isNull()).alias("n_missing"),
    )
    expected = quarter_hours_on_date(F.col("date"))
    return per_day.select(
        "meter_id", "date", C, I, "n_intervals", "n_missing",
        expected.alias("expected_intervals"),
        ((F.col("n_intervals") - F.col("n_missing")) == expected).alias("complete"),
    )


def readings_completeness_by_day(clean: DataFrame, registry: DataFrame) -> DataFrame:
    """Per date from the first to the last clean reading: registered meters, and how many sent some or all intervals.

    Intervals without a consumption value, and those that the clock skips in
    spring, don't count as sent. Dates without readings are listed with zeros.
    """
    meters = registry.select("meter_id").distinct()
    n_registered = meters.count()
    sent = F.col(C).isNotNull() & ~in_spring_gap("ts")
    per_meter = clean.groupBy("meter_id", F.to_date("ts").alias("date")).agg(F.count_if(sent).alias("n_sent"))
    known = per_meter.join(meters.withColumn("known", F.lit(True)), "meter_id", "left")
    per_day = known.groupBy("date").agg(
        F.count_if(F.col("known") & (F.col("n_sent") > 0)).alias("some"),
        F.count_if(F.col("known") & (F.col("n_sent") == quarter_hours_on_date("date"))).alias("all"),
    )
    # One row per date: each one also stands for the empty dates up to the next.
    following = F.lead("date").over(Window.orderBy("date"))
    spans = per_day.withColumn("until", F.coalesce(F.date_sub(following, 1), "date"))
    days = spans.select(F.explode(F.sequence("date", "until")).alias("day"), "date", "some", "all")
    own = F.col("day") == F.col("date")
    return days.select(
        F.col("day").alias("date"),
        F.lit(n_registered).cast("bigint").alias("n_registered"),
        F.when(own, F.col("some")).otherwise(0).alias("n_reporting"),
        F.when(own, F.col("all")).otherwise(0).alias("n_complete"),
        F.try_divide(F.when(own, F.col("all")).otherwise(0), F.lit(n_registered)).alias("share_complete"),
    )


def high_load_sessions(clean: DataFrame, spike_kwh: float = 1.0) -> DataFrame:
    """Unbroken runs of quarter hours in which a meter draws at least ``spike_kwh``, with length and energy.

    ``clean`` has one row per meter and interval at most, so a meter's window
    is bounded by the period covered.
    """
    high = clean.where((F.col(C) >= spike_kwh) & ~in_spring_gap("ts"))
    # Within a run, interval numbers and row numbers grow together.
    position = F.row_number().over(Window.partitionBy("meter_id").orderBy("ts"))
    runs = high.select("meter_id", "ts", C, (quarter_hour_number("ts") - position).alias("run"))
    return runs.groupBy("meter_id", "run").agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n_intervals"),
        F.sum(C).alias("energy_kwh"),
        F.max(C).alias("max_kwh"),
    ).drop("run")


def monthly_energy_by_class(corrected: DataFrame, clean_registry: DataFrame) -> DataFrame:
    """Per surveyed class and month: energy drawn and fed in, meters, energy per meter.

    Readings are reduced to (meter, month) first, so the registry join runs at
    meter-month grain.
    """
    per_meter = corrected.groupBy("meter_id", F.month("ts").alias("month")).agg(
        F.sum(C).alias("c"), F.sum(I).alias("i")
    )
    labelled = clean_registry.where(F.col("category_label").isNotNull()).select(
        "meter_id", F.col("category_label").alias("label")
    )
    per_class = per_meter.join(labelled, "meter_id").groupBy("label", "month").agg(
        F.coalesce(F.sum("c"), F.lit(0.0)).alias(C),
        F.coalesce(F.sum("i"), F.lit(0.0)).alias(I),
        F.count(F.lit(1)).alias("n_meters"),
    )
    return per_class.withColumn("kwh_per_meter", F.col(C) / F.col("n_meters"))


def labelled_counts_by_postcode(clean_registry: DataFrame, asset_classes: DataFrame) -> DataFrame:
    """Per postcode: surveyed meters and how many have each asset; share with solar."""
    # The class table is tiny; Spark's size-checked join planning broadcasts it.
    classes = asset_classes.select(F.col("label").alias("category_label"), "has_ev", "has_pv", "has_hp")
    joined = clean_registry.where(F.col("category_label").isNotNull()).join(classes, "category_label")
    return joined.groupBy("postcode").agg(
        F.count(F.lit(1)).alias("n_meters"),
        F.count_if("has_ev").alias("n_ev"),
        F.count_if("has_pv").alias("n_pv"),
        F.count_if("has_hp").alias("n_hp"),
    ).withColumn("share_pv", F.col("n_pv") / F.col("n_meters"))


def approx_daily_active_meters(raw: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per date: approximate distinct meters (HyperLogLog++) and the exact row count."""
    return raw.groupBy(F.to_date("ts").alias("date")).agg(
        F.approx_count_distinct("meter_id", rsd).alias("approx_meters"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def approx_hourly_consumption_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per clock hour: sketch-based median and 95th percentile of interval consumption."""
    q = F.percentile_approx(C, [0.5, 0.95], accuracy)
    return (
        clean.where(F.col(C).isNotNull())
        .groupBy(F.hour("ts").alias("hour"))
        .agg(q.alias("_q"), F.count(F.lit(1)).alias("n_values"))
        .select("hour", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), "n_values")
    )


def net_load_by_hour_of_day(clean: DataFrame) -> DataFrame:
    """Fleet mean net load (NULL side as 0) per clock hour and weekday/weekend."""
    net = F.coalesce(F.col(C), F.lit(0.0)) - F.coalesce(F.col(I), F.lit(0.0))
    used = clean.where(F.col(C).isNotNull() | F.col(I).isNotNull())
    return used.groupBy(F.hour("ts").alias("hour"), is_weekend("ts").alias("is_weekend")).agg(
        F.avg(net).alias("avg_net"), F.count(F.lit(1)).alias("n_rows")
    )


def top_k_per_group(df: DataFrame, group: str, order: list[Column], k: int, buckets: int = 64,
                    spread: str = "meter_id", rank_name: str = "rank") -> DataFrame:
    """Exact top ``k`` rows per ``group`` by ``order``, safe for very large groups.

    Rows are first ranked inside (group, hash bucket of ``spread``); only the
    best ``k`` of each bucket go on to the final per-group ranking, so no task
    ever sorts a whole large group.
    """
    bucket = F.pmod(F.hash(F.col(spread)), F.lit(buckets))
    first = Window.partitionBy(group, "_bucket").orderBy(*order)
    candidates = (
        df.withColumn("_bucket", bucket)
        .withColumn("_r", F.row_number().over(first))
        .where(F.col("_r") <= k)
        .drop("_bucket", "_r")
    )
    final = Window.partitionBy(group).orderBy(*order)
    return candidates.withColumn(rank_name, F.row_number().over(final)).where(F.col(rank_name) <= k)


def top_meters_by_consumption(corrected: DataFrame, clean_registry: DataFrame, k: int = 10) -> DataFrame:
    """Per postcode, the ``k`` meters with the largest total consumption (ties: smaller id)."""
    totals = corrected.groupBy("meter_id").agg(F.sum(C).alias("total_consumption_kwh")).where(
        F.col("total_consumption_kwh").isNotNull()
    )
    placed = totals.join(clean_registry.select("meter_id", "postcode"), "meter_id")
    top = top_k_per_group(
        placed, "postcode", [F.col("total_consumption_kwh").desc(), F.col("meter_id").asc()], k
    )
    return top.select("postcode", F.col("rank").cast("int").alias("rank"), "meter_id", "total_consumption_kwh")


def postcode_hourly_net_load(corrected: DataFrame, clean_registry: DataFrame) -> DataFrame:
    """Per postcode and clock hour: energy drawn, fed in and net, meters and rows.

    Readings are reduced to (meter, hour) before the registry join, and each
    such row is one meter, so meters are counted without a distinct.
    """
    per_meter_hour = corrected.groupBy("meter_id", hour_start("ts").alias("hour_start")).agg(
        F.sum(C).alias("c"), F.sum(I).alias("i"), F.count(F.lit(1)).alias("n")
    )
    joined = per_meter_hour.join(clean_registry.select("meter_id", "postcode"), "meter_id")
    agg = joined.groupBy("postcode", "hour_start").agg(
        F.coalesce(F.sum("c"), F.lit(0.0)).alias(C),
        F.coalesce(F.sum("i"), F.lit(0.0)).alias(I),
        F.count(F.lit(1)).alias("n_meters"),
        F.sum("n").alias("n_rows"),
    )
    return agg.select(
        "postcode", "hour_start", C, I, (F.col(C) - F.col(I)).alias("net_kwh"), "n_meters", "n_rows"
    )


def reading_quality_by_meter(corrected: DataFrame) -> DataFrame:
    """Per meter: final intervals by quality (actual, estimated, missing, corrected)."""
    q = F.col("quality")
    return corrected.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("n_intervals"),
        F.count_if(q == "A").alias("n_actual"),
        F.count_if(q == "E").alias("n_estimated"),
        F.count_if(q == "M").alias("n_missing"),
        F.count_if(q == "C").alias("n_corrected"),
        F.count_if(F.col(C).isNull()).alias("n_null_consumption"),
    ).withColumn("estimated_share", F.col("n_estimated") / F.col("n_intervals"))


def label_distribution(clean_registry: DataFrame, raw: DataFrame) -> DataFrame:
    """Per surveyed class: registered meters, those with readings, and their share."""
    with_readings = raw.select("meter_id").distinct().withColumn("_has", F.lit(1))
    labelled = clean_registry.where(F.col("category_label").isNotNull())
    per_class = labelled.join(with_readings, "meter_id", "left").groupBy(
        F.col("category_label").alias("label")
    ).agg(
        F.count(F.lit(1)).alias("n_registered"),
        F.count("_has").alias("n_with_readings"),
    )
    total = F.sum("n_with_readings").over(Window.partitionBy())
    return per_class.withColumn("share", F.try_divide(F.col("n_with_readings"), total))


def class_average_profiles(labelled_matrix: DataFrame) -> DataFrame:
    """Per class and hour: mean over the class's meters of their hourly profile."""
    hours = labelled_matrix.select(
        "label",
        F.posexplode(F.arrays_zip("avg_cons_hour", "avg_inj_hour")).alias("hour", "v"),
    )
    return hours.groupBy("label", F.col("hour").cast("int").alias("hour")).agg(
        F.avg("v.avg_cons_hour").alias("avg_consumption"),
        F.avg("v.avg_inj_hour").alias("avg_injection"),
        F.count(F.lit(1)).alias("n_meters"),
    )
