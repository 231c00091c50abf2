"""Streaming versions of the ingest, correction, statistics and scoring jobs.

Every job reads a folder of arriving Parquet files (``readStream`` with an
explicit schema), keeps its progress in a checkpoint folder, and stores one
part for each micro-batch. The ``stored_*`` functions combine the parts; after
all files have arrived their result equals the batch job over the whole input,
whatever the batch boundaries, and a stop and restart from the checkpoint
neither loses nor repeats rows. No reading is dropped for arriving late.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridlens.functions.calendar import hour_start
from gridlens.operators import features, profiles, reports, summaries
from gridlens.plans import ingest
from gridlens.plans.ensemble import Ensemble
from gridlens.sources.tables import CORRECTIONS_SCHEMA, READING_COLUMNS, READINGS_SCHEMA, clean_values
from gridlens.streaming.tables import latest_rows, merge_batches, read_batches, write_batch

C = "consumption_kwh"
I = "injection_kwh"


def read_reading_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Arriving reading files as a stream, oldest file first, NaN read as NULL."""
    r = spark.readStream.schema(READINGS_SCHEMA)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return clean_values(r.parquet(source))


def read_correction_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    r = spark.readStream.schema(CORRECTIONS_SCHEMA)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(source)


def _start(df_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = df_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


# ---------------------------------------------------------------- ingest and corrections

def ingest_stream(spark: SparkSession, source: str, clean_path: str, quarantine_path: str,
                  checkpoint: str, files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Validate each micro-batch: quarantine rejects, store the latest version per interval."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(ingest.quarantine_readings(batch), quarantine_path, batch_id)
        write_batch(ingest.clean_readings(batch), clean_path, batch_id)

    stream = read_reading_stream(spark, source, files_per_batch)
    return _start(stream.writeStream.foreachBatch(per_batch), checkpoint, available_now)


def stored_readings(spark: SparkSession, clean_path: str) -> DataFrame:
    """The clean readings of :func:`ingest_stream`, the latest version per interval."""
    rows = read_batches(spark, clean_path).drop("batch")
    return ingest.latest_version(rows, ["meter_id", "ts"], ["received_at", C, I], ["quality"]).select(*READING_COLUMNS)


def corrections_stream(spark: SparkSession, source: str, corrections_path: str, quarantine_path: str, checkpoint: str,
                       files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Validate arriving corrections: quarantine those that can't be applied, store the rest."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(ingest.quarantine_corrections(batch), quarantine_path, batch_id)
        write_batch(ingest.winning_corrections(batch), corrections_path, batch_id)

    stream = read_correction_stream(spark, source, files_per_batch)
    return _start(stream.writeStream.foreachBatch(per_batch), checkpoint, available_now)


def stored_corrected_readings(spark: SparkSession, clean_path: str, corrections_path: str) -> DataFrame:
    """All clean readings stored so far, with the corrections stored so far.

    A correction beats any reading, whichever came first; among corrections the
    latest ``issued_at`` wins, then the larger values.
    """
    fixes = read_batches(spark, corrections_path).drop("batch")
    rows = stored_readings(spark, clean_path).unionByName(fixes.select(*READING_COLUMNS))
    rows = rows.withColumn("_is_fix", F.col("quality") == "C")
    best = ingest.latest_version(rows, ["meter_id", "ts"], ["_is_fix", "received_at", C, I], ["quality"])
    return best.select(*READING_COLUMNS)


# ---------------------------------------------------------------- running statistics

def daily_stats_stream(spark: SparkSession, source: str, daily_path: str, checkpoint: str,
                       files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Summaries per meter and day of each micro-batch's readings.

    Summaries add up, so the stream keeps no state, however long it runs, and a
    late reading counts for its day whenever it arrives.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        days = batch.withColumn("date", F.to_date("ts"))
        write_batch(summaries.summarise(days, ["meter_id", "date"]), daily_path, batch_id)

    stream = read_reading_stream(spark, source, files_per_batch)
    return _start(stream.writeStream.foreachBatch(per_batch), checkpoint, available_now)


def stored_daily_stats(spark: SparkSession, daily_path: str) -> DataFrame:
    """The statistics of all days that :func:`daily_stats_stream` has stored readings of."""
    return summaries.daily_stats(read_batches(spark, daily_path).drop("batch"))


def merge_daily_batches(spark: SparkSession, daily_path: str, keep_latest: int = 10) -> int:
    """Combine all but the latest batches of daily summaries into one; returns how many it took in."""
    return merge_batches(spark, daily_path, lambda parts: summaries.combine(parts, ["meter_id", "date"]), keep_latest)


def hourly_profile_stream(spark: SparkSession, source: str, hourly_path: str, checkpoint: str,
                          files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Sums and counts per meter and clock hour of each micro-batch; at most 24 rows per meter and batch."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy("meter_id", F.hour("ts").alias("hour")).agg(
            F.sum(C).alias("sum_c"), F.count(C).alias("n_c"), F.sum(I).alias("sum_i"), F.count(I).alias("n_i")
        )
        write_batch(sums, hourly_path, batch_id)

    stream = read_reading_stream(spark, source, files_per_batch)
    return _start(stream.writeStream.foreachBatch(per_batch), checkpoint, available_now)


def stored_profiles(spark: SparkSession, hourly_path: str) -> DataFrame:
    """The profiles of all readings that :func:`hourly_profile_stream` has taken in, 48 columns per meter."""
    means = read_batches(spark, hourly_path).groupBy("meter_id", "hour").agg(
        F.try_divide(F.sum("sum_c"), F.sum("n_c")).alias("c"), F.try_divide(F.sum("sum_i"), F.sum("n_i")).alias("i")
    )
    return profiles.flat_profiles(profiles.profile_arrays(means))


def merge_hourly_batches(spark: SparkSession, hourly_path: str, keep_latest: int = 10) -> int:
    """Add up all but the latest batches of hourly sums into one; returns how many it took in."""

    def added(parts: DataFrame) -> DataFrame:
        return parts.groupBy("meter_id", "hour").agg(*[F.sum(c).alias(c) for c in ("sum_c", "n_c", "sum_i", "n_i")])

    return merge_batches(spark, hourly_path, added, keep_latest)


def late_readings_stream(spark: SparkSession, source: str, late_path: str, checkpoint: str,
                         threshold_hours: float = 24.0, files_per_batch: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Append readings received more than a day after their interval ended (file sink, exactly once)."""
    late = reports.late_readings(read_reading_stream(spark, source, files_per_batch), threshold_hours)
    return _start(late.writeStream.format("parquet").option("path", late_path), checkpoint, available_now)


def arrival_volume_stream(spark: SparkSession, source: str, volume_path: str, checkpoint: str,
                          files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Rows and late rows per arrival hour and meter, counted for each micro-batch.

    The counts of the batches add up, so files may arrive in any order.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        counted = batch.groupBy(hour_start("received_at").alias("window_start"), "meter_id").agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_if(reports.delay_hours() > 24.0).alias("n_late")
        )
        write_batch(counted, volume_path, batch_id)

    stream = read_reading_stream(spark, source, files_per_batch)
    return _start(stream.writeStream.foreachBatch(per_batch), checkpoint, available_now)


def stored_arrival_volume(spark: SparkSession, volume_path: str, complete_before: dt.datetime | None = None) -> DataFrame:
    """Per arrival hour: rows, distinct meters and late rows.

    While the feed runs, ``complete_before`` (the arrival time up to which every
    file is in) leaves out hours that may still grow.
    """
    counts = read_batches(spark, volume_path)
    if complete_before is not None:
        counts = counts.where(F.timestamp_add("HOUR", F.lit(1), F.col("window_start")) <= F.lit(complete_before))
    per_meter = counts.groupBy("window_start", "meter_id").agg(F.sum("n_rows").alias("n_rows"), F.sum("n_late").alias("n_late"))
    return per_meter.groupBy("window_start").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_meters"),
        F.sum("n_late").cast("bigint").alias("n_late"),
    )


# ---------------------------------------------------------------- scoring

def predict_stream(spark: SparkSession, source: str, model_path: str, raw_path: str, predictions_path: str,
                   checkpoint: str, files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Re-score every meter that receives rows, over its whole stored history.

    The ensemble is loaded once. Each micro-batch is added to the raw history,
    then the affected meters' features are rebuilt from their full history and
    their new predictions stored.
    """
    model = Ensemble.load(spark, model_path)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*READING_COLUMNS), raw_path, batch_id)
        meters = batch.select("meter_id").distinct()
        history = read_batches(spark, raw_path).join(meters, "meter_id", "left_semi").select(*READING_COLUMNS)
        preds = model.predict(features.build_feature_matrix(history)).select(
            "meter_id", "predicted_label", "probability"
        )
        write_batch(preds, predictions_path, batch_id)

    stream = read_reading_stream(spark, source, files_per_batch)
    return _start(stream.writeStream.foreachBatch(per_batch), checkpoint, available_now)


def stored_predictions(spark: SparkSession, predictions_path: str) -> DataFrame:
    """The latest prediction of every meter."""
    return latest_rows(spark, predictions_path, ["meter_id"])


def stream_paths(root: str) -> dict[str, str]:
    """Conventional layout of a streaming deployment under ``root``."""
    names = [
        "clean", "quarantine", "corrections", "correction_quarantine", "daily", "hourly", "late", "volume",
        "raw_history", "predictions", "checkpoints",
    ]
    return {n: os.path.join(root, n) for n in names}
