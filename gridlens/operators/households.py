"""Which household lived at a meter when, and what surveys say about it.

An occupancy row covers the dates from ``move_in`` up to but not including
``move_out`` (NULL: still there; a NULL ``move_in`` covers nothing). Where rows
overlap, the latest ``move_in`` has the date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.operators.features import FEATURE_COLUMNS, build_feature_matrix_by


def with_household(dates: DataFrame, occupancy: DataFrame) -> DataFrame:
    """``dates`` (meter_id, date), distinct, with the household's ``move_in``; dates without household are left out."""
    periods = occupancy.where("move_in IS NOT NULL").select("meter_id", "move_in", "move_out").distinct()
    covered = F.col("date").between(F.col("move_in"), F.coalesce(F.date_sub("move_out", 1), "date"))
    return dates.distinct().join(periods, "meter_id").where(covered).groupBy("meter_id", "date").agg(
        F.max("move_in").alias("move_in")
    )


def surveyed_households(surveys: DataFrame, occupancy: DataFrame) -> DataFrame:
    """Per household its latest survey (meter_id, move_in, surveyed_on, label).

    Households whose latest survey day has different labels are left out.
    """
    answered = surveys.where("surveyed_on IS NOT NULL AND category_label IS NOT NULL").select(
        "meter_id", F.col("surveyed_on").alias("date"), F.col("category_label").alias("label")
    )
    households = with_household(answered.select("meter_id", "date"), occupancy)
    days = answered.join(households, ["meter_id", "date"]).groupBy("meter_id", "move_in", "date").agg(
        F.min("label").alias("label"), F.max("label").alias("other")
    )
    latest = days.groupBy("meter_id", "move_in").agg(F.max(F.struct("date", "label", "other")).alias("s"))
    return latest.where("s.label = s.other").select(
        "meter_id", "move_in", F.col("s.date").alias("surveyed_on"), F.col("s.label").alias("label")
    )


def survey_matched_feature_matrix(readings: DataFrame, surveys: DataFrame, occupancy: DataFrame) -> DataFrame:
    """The feature matrix of each surveyed household over the readings of its own time, with its label."""
    dated = readings.withColumn("date", F.to_date("ts"))
    known = surveyed_households(surveys, occupancy)
    # Meter-days find their household first; readings then join on meter and day, which spreads large meters.
    days = with_household(dated.select("meter_id", "date"), occupancy).join(known, ["meter_id", "move_in"])
    keys = ["move_in", "surveyed_on", "label"]
    matrix = build_feature_matrix_by(dated.join(days, ["meter_id", "date"]), keys)
    return matrix.select("meter_id", *keys, *FEATURE_COLUMNS)


def adoption_change_by_month(predictions: DataFrame, registry: DataFrame, occupancy: DataFrame) -> DataFrame:
    """Per postcode and month: meters whose predicted class differs from the month before.

    ``predictions`` has one row per meter and month (meter_id, month,
    predicted_label). Settled meters kept one household through both months.
    """
    by_month = Window.partitionBy("meter_id").orderBy("month")
    compared = (
        predictions.withColumns({"before": F.lag("month").over(by_month), "old": F.lag("predicted_label").over(by_month)})
        .where(F.col("before") == F.add_months("month", -1))
        .select("meter_id", "month", "before", (F.col("old") != F.col("predicted_label")).alias("switched"))
        .join(registry.select("meter_id", "postcode"), "meter_id")
    )
    periods = occupancy.where("move_in IS NOT NULL").select(F.col("meter_id").alias("at"), "move_in", "move_out").distinct()
    whole = (F.col("move_in") <= F.col("before")) & (
        F.col("move_out").isNull() | (F.col("move_out") >= F.add_months("month", 1))
    )
    per_meter = compared.join(periods, (F.col("meter_id") == F.col("at")) & whole, "left").groupBy(
        "postcode", "month", "meter_id", "switched"
    ).agg((F.count("at") > 0).alias("settled"))
    return per_meter.groupBy("postcode", "month").agg(
        F.count(F.lit(1)).alias("n_compared"),
        F.count_if("switched").alias("n_switched"),
        F.count_if("settled").alias("n_settled"),
        F.count_if(F.col("settled") & F.col("switched")).alias("n_settled_switched"),
    )
