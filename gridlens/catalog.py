"""Named jobs over a folder of meter-data tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``<data_dir>/<table>.parquet`` and returns a lazy DataFrame. Jobs with a
"write" step also store their result under the session's shared folder
(``spark.checkpoint.dir``), replacing the previous run's output.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.functions.calendar import with_time_features
from gridlens.operators import (
    clusters,
    daily,
    diagnostics,
    evaluation,
    features,
    households,
    peers,
    profiles,
    reports,
    series,
    settlement,
    shift,
    signatures,
)
from gridlens.plans import ensemble, ingest, training, trust
from gridlens.sources.tables import (
    READING_COLUMNS,
    READINGS_SCHEMA,
    UNMAPPED_METER_ID,
    read_asset_classes,
    read_corrections,
    read_readings,
    read_registry,
    table_path,
)
from gridlens.sources.workspace import input_fingerprint, materialize, output_path, read_table, table_exists, write_table


# ---------------------------------------------------------------- tables

def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_readings(spark, table_path(data_dir, "meter_readings"))


def corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corrections(spark, table_path(data_dir, "reading_corrections"))


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_registry(spark, table_path(data_dir, "meter_registry"))


def occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "meter_occupancy"))


def asset_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_asset_classes(spark, table_path(data_dir, "asset_classes"))


# ---------------------------------------------------------------- row-level series

def time_features(spark, data_dir):
    """Every reading with its seven calendar fields."""
    return with_time_features(readings(spark, data_dir))


def lag_interval(spark, data_dir):
    """Previous-row consumption and injection beside each reading."""
    return series.lag_rows(readings(spark, data_dir), 1)


def lag_day(spark, data_dir):
    """Consumption and injection 96 rows earlier beside each reading."""
    return series.lag_rows(readings(spark, data_dir), 96)


def gap_filled_consumption(spark, data_dir):
    """Consumption filled forward then backward per meter, with its first difference."""
    return series.gap_filled(readings(spark, data_dir)).select(
        "meter_id", "ts", "consumption_kwh", "filled_consumption", "interval_delta"
    )


def single_meter_series(spark, data_dir, meter: int | None = None):
    """One meter's series in order; by default the meter with the smallest id."""
    r = readings(spark, data_dir)
    if meter is None:
        meter = r.agg(F.min("meter_id")).first()[0]
    return (
        r.where(F.col("meter_id") == F.lit(meter))
        .select("ts", "consumption_kwh", "injection_kwh", "received_at")
        .orderBy(
            F.col("ts").asc_nulls_first(),
            F.col("consumption_kwh").asc_nulls_first(),
            F.col("injection_kwh").asc_nulls_first(),
        )
    )


# ---------------------------------------------------------------- features

def daily_meter_stats(spark, data_dir):
    """Per meter and date: channel statistics, consumption shape and peak hour."""
    return daily.daily_meter_stats(readings(spark, data_dir))


def household_daily_means(spark, data_dir):
    """Per meter: mean over days of each daily statistic and the usual peak hour."""
    return daily.household_daily_means(daily.daily_meter_stats(readings(spark, data_dir)))


def peak_hour_one_hot(spark, data_dir):
    """Per meter: usual peak hour as 24 indicator columns."""
    return daily.peak_hour_one_hot(household_daily_means(spark, data_dir))


def hourly_load_profiles(spark, data_dir):
    """Per meter: 24-hour consumption and injection profile as 48 columns."""
    return profiles.hourly_load_profiles(readings(spark, data_dir))


def time_of_day_band_means(spark, data_dir):
    """Per meter and clock band: mean gap-filled consumption and row count."""
    return signatures.time_of_day_band_means(readings(spark, data_dir))


def load_signatures(spark, data_dir):
    """Per meter: the seven behavioural load signatures."""
    return signatures.load_signatures(readings(spark, data_dir))


def aggregate_features(spark, data_dir):
    """Per meter: daily means, one-hot usual peak hour and both profiles, NULLs kept."""
    return features.aggregate_features(readings(spark, data_dir))


def build_feature_matrix(spark, data_dir):
    """Per meter: the 89-feature matrix over all raw readings."""
    return features.build_feature_matrix(readings(spark, data_dir))


def feature_matrix_by_month(spark, data_dir):
    """Per meter and calendar month: the 89 features over that month's readings alone."""
    return features.feature_matrix_by_month(readings(spark, data_dir))


def base_load(spark, data_dir, q: float = 0.05):
    """Per meter: low quantile of gap-filled consumption."""
    return diagnostics.base_load(readings(spark, data_dir), q)


def load_std(spark, data_dir):
    """Per meter: sample deviation of gap-filled consumption."""
    return diagnostics.load_std(readings(spark, data_dir))


def injection_dayparts(spark, data_dir):
    """Per meter: mean morning and afternoon injection."""
    return diagnostics.injection_dayparts(readings(spark, data_dir))


def load_autocorrelation(spark, data_dir):
    """Per meter: hourly persistence at 1 and 24 hours."""
    return diagnostics.load_autocorrelation(readings(spark, data_dir))


def approx_base_load(spark, data_dir, q: float = 0.05):
    """Per meter: sketch-based low quantile of raw consumption."""
    return diagnostics.approx_base_load(readings(spark, data_dir), q)


# ---------------------------------------------------------------- ingest and cleaning

def _tag(data_dir: str) -> str:
    """Short stable name for a data folder, used to keep outputs of different inputs apart."""
    import hashlib

    base = os.path.basename(os.path.normpath(data_dir)) or "data"
    # A path with a scheme is the same from every working directory.
    whole = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    return f"{base}-{hashlib.sha1(whole.encode()).hexdigest()[:8]}"


def store(spark, data_dir: str, name: str) -> str:
    """Location of a job's stored table for this input folder under the shared folder."""
    return output_path(spark, _tag(data_dir), name)


def clean_readings_df(spark, data_dir):
    return ingest.clean_readings(readings(spark, data_dir))


def corrected_readings_df(spark, data_dir):
    return ingest.apply_corrections(clean_readings_df(spark, data_dir), corrections(spark, data_dir))


def clean_registry_df(spark, data_dir):
    return ingest.clean_registry(registry(spark, data_dir))


def ingest_meter_readings(spark, data_dir):
    """Validate raw readings, quarantine rejects, keep the latest version per interval.

    Writes the clean table partitioned by interval date and the quarantine
    table, replacing earlier runs, and returns the stored clean table.
    """
    raw = readings(spark, data_dir)
    write_table(ingest.quarantine_readings(raw), store(spark, data_dir, "quarantine_readings"))
    clean = ingest.clean_readings(raw).withColumn("date", F.to_date("ts"))
    return write_table(clean, store(spark, data_dir, "clean_readings"), ["date"]).select(*READING_COLUMNS)


def quarantine_meter_readings(spark, data_dir):
    """Raw readings the ingest rejects, with the first reason that applies; stored."""
    return write_table(ingest.quarantine_readings(readings(spark, data_dir)), store(spark, data_dir, "quarantine_readings"))


def parse_correction_timestamps(spark, data_dir):
    """The corrections' interval text parsed into local timestamps (NULL when unreadable)."""
    return ingest.parse_correction_timestamps(corrections(spark, data_dir))


def quarantine_reading_corrections(spark, data_dir):
    """Corrections that cannot be applied, with the first reason that applies; stored."""
    rejected = ingest.quarantine_corrections(corrections(spark, data_dir))
    return write_table(rejected, store(spark, data_dir, "quarantine_corrections"))


def apply_reading_corrections(spark, data_dir):
    """Clean readings with the latest valid correction per interval merged in.

    Stores the corrected table (partitioned by date) and the corrections
    quarantine; rerunning replaces both with the same content.
    """
    corr = corrections(spark, data_dir)
    write_table(ingest.quarantine_corrections(corr), store(spark, data_dir, "quarantine_corrections"))
    merged = ingest.apply_corrections(clean_readings_df(spark, data_dir), corr)
    merged = merged.withColumn("date", F.to_date("ts"))
    return write_table(merged, store(spark, data_dir, "corrected_readings"), ["date"]).select(*READING_COLUMNS)


def clean_feature_matrix(spark, data_dir):
    """Per meter: the 89-feature matrix over validated, deduplicated and corrected readings.

    Runs the correction job first and reads its stored table back, so the
    feature branches (daily statistics, profiles, signatures) scan one
    written copy instead of each redoing validation, deduplication and the
    correction merge.
    """
    return features.build_feature_matrix(apply_reading_corrections(spark, data_dir))


def ingest_meter_registry(spark, data_dir):
    """One registry row per meter; meters with conflicting labels go to quarantine."""
    reg = registry(spark, data_dir)
    write_table(ingest.quarantine_registry(reg), store(spark, data_dir, "quarantine_registry"))
    return write_table(ingest.clean_registry(reg), store(spark, data_dir, "registry")).select(*ingest.REGISTRY_COLUMNS)


def quarantine_meter_registry(spark, data_dir):
    """Registry meters rejected for conflicting asset labels; stored."""
    return write_table(ingest.quarantine_registry(registry(spark, data_dir)), store(spark, data_dir, "quarantine_registry"))


# ---------------------------------------------------------------- reports

def meter_inventory(spark, data_dir):
    """Per meter with readings: rows, span, days, missing values, distinct intervals."""
    return reports.meter_inventory(readings(spark, data_dir))


def readings_without_registry(spark, data_dir):
    """Meters sending readings that the registry does not know."""
    return reports.readings_without_registry(readings(spark, data_dir), registry(spark, data_dir))


def registry_without_readings(spark, data_dir):
    """Registered meters that have sent no readings."""
    return reports.registry_without_readings(
        registry(spark, data_dir), clean_registry_df(spark, data_dir), readings(spark, data_dir)
    )


def reading_gaps(spark, data_dir):
    """Stretches of missing quarter hours inside each meter's covered period."""
    return reports.reading_gaps(clean_readings_df(spark, data_dir))


def duplicate_readings_report(spark, data_dir):
    """Per meter: repeated intervals, exact resends and conflicting versions."""
    return reports.duplicate_readings_report(readings(spark, data_dir))


def late_arrival_summary(spark, data_dir):
    """Per interval date: late-arriving rows and delays."""
    return reports.late_arrival_summary(readings(spark, data_dir))


def daily_energy_totals(spark, data_dir):
    """Per meter and day: energy drawn and fed in from clean readings, with completeness."""
    return reports.daily_energy_totals(clean_readings_df(spark, data_dir))


def energy_total_revisions(spark, data_dir, days: int = 7):
    """Per date: how far the energy totals known a week later still moved."""
    return settlement.energy_total_revisions(readings(spark, data_dir), corrections(spark, data_dir), days)


def estimate_missing_intervals(spark, data_dir):
    """Every meter's series with one value per quarter hour, estimated where none was given; stored."""
    accepted = ingest.valid_readings(readings(spark, data_dir))
    periods = accepted.groupBy("meter_id").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    # The corrected table is read three times, so it is stored first.
    complete = settlement.complete_series(apply_reading_corrections(spark, data_dir), periods)
    return write_table(complete, store(spark, data_dir, "complete_readings"))


def meter_readings_completeness_by_day(spark, data_dir):
    """Per date: how many registered meters sent some or all of the day's intervals."""
    return reports.readings_completeness_by_day(clean_readings_df(spark, data_dir), registry(spark, data_dir))


def high_load_sessions(spark, data_dir, spike_kwh: float = 1.0):
    """Unbroken stretches of high consumption per meter, from the corrected readings."""
    return reports.high_load_sessions(corrected_readings_df(spark, data_dir), spike_kwh)


def load_profile_clusters(spark, data_dir, k: int = 5, seed: int = 42):
    """All meters grouped by the shape of their average day."""
    return clusters.load_profile_clusters(corrected_readings_df(spark, data_dir), k, seed)


def nearest_surveyed_meters(spark, data_dir, k: int = 5):
    """For every meter, the surveyed meters whose average day is most like its own."""
    labels = clean_registry_df(spark, data_dir).select("meter_id", F.col("category_label").alias("label"))
    return peers.nearest_surveyed_meters(profiles.hourly_profile_arrays(apply_reading_corrections(spark, data_dir)), labels, k)


def monthly_energy_by_class(spark, data_dir):
    """Monthly energy per surveyed class from corrected readings."""
    return reports.monthly_energy_by_class(
        corrected_readings_df(spark, data_dir), clean_registry_df(spark, data_dir)
    )


def labelled_counts_by_postcode(spark, data_dir):
    """Surveyed asset adoption per postcode."""
    return reports.labelled_counts_by_postcode(clean_registry_df(spark, data_dir), asset_classes(spark, data_dir))


def approx_daily_active_meters(spark, data_dir):
    """Approximate distinct reporting meters per day."""
    return reports.approx_daily_active_meters(readings(spark, data_dir))


def approx_hourly_consumption_quantiles(spark, data_dir):
    """Approximate median and 95th percentile of clean consumption per clock hour."""
    return reports.approx_hourly_consumption_quantiles(clean_readings_df(spark, data_dir))


def net_load_by_hour_of_day(spark, data_dir):
    """Fleet mean net load per clock hour, weekday against weekend."""
    return reports.net_load_by_hour_of_day(clean_readings_df(spark, data_dir))


def top_meters_by_consumption(spark, data_dir):
    """Per postcode, the ten meters with the largest total consumption."""
    return reports.top_meters_by_consumption(
        corrected_readings_df(spark, data_dir), clean_registry_df(spark, data_dir)
    )


def postcode_hourly_net_load(spark, data_dir):
    """Hourly energy drawn, fed in and net per postcode."""
    return reports.postcode_hourly_net_load(
        corrected_readings_df(spark, data_dir), clean_registry_df(spark, data_dir)
    )


def reading_quality_by_meter(spark, data_dir):
    """Per meter: final intervals by quality class."""
    return reports.reading_quality_by_meter(corrected_readings_df(spark, data_dir))


def label_distribution(spark, data_dir):
    """Surveyed meters per class, overall and with readings."""
    return reports.label_distribution(clean_registry_df(spark, data_dir), readings(spark, data_dir))


# ---------------------------------------------------------------- labelled meters and evaluation

def labelled_meters_df(spark, data_dir):
    """Meters with readings and a surveyed label: (meter_id, label)."""
    reg = clean_registry_df(spark, data_dir).where(F.col("category_label").isNotNull())
    with_readings = readings(spark, data_dir).select("meter_id").distinct()
    return with_readings.join(reg.select("meter_id", F.col("category_label").alias("label")), "meter_id")


def labelled_feature_matrix(spark, data_dir):
    """Training set: the feature matrix of meters with a surveyed label."""
    labelled = labelled_meters_df(spark, data_dir)
    # A meter's features depend on its own rows alone, so the others are left out before any work on them.
    wanted = readings(spark, data_dir).join(labelled.select("meter_id"), "meter_id", "left_semi")
    return labelled.join(features.build_feature_matrix(wanted), "meter_id").select(
        "meter_id", "label", *features.FEATURE_COLUMNS
    )


def survey_matched_feature_matrix(spark, data_dir):
    """Training set in which each survey meets only the readings of the household surveyed."""
    surveys = spark.read.parquet(table_path(data_dir, "asset_surveys"))
    return households.survey_matched_feature_matrix(readings(spark, data_dir), surveys, occupancy(spark, data_dir))


def feature_shift_report(spark, data_dir):
    """Per feature: how far meters without a label differ from those the classifier learns from."""
    mapped = readings(spark, data_dir).where(F.col("meter_id") != UNMAPPED_METER_ID)
    labelled = labelled_meters_df(spark, data_dir).select("meter_id", F.lit(True).alias("labelled"))
    matrix = features.build_feature_matrix(mapped).join(labelled, "meter_id", "left")
    return shift.feature_shift(matrix.withColumn("labelled", F.coalesce("labelled", F.lit(False))))


def meter_feature_lookup(spark, data_dir, meter: int | None = None):
    """One meter's feature row and surveyed label; by default the meter with the smallest id.

    The meter filter reaches the Parquet scans of readings and registry, and a
    meter's features depend on its own rows only, so the cost is one filtered
    scan plus the work on that meter's rows. No rows for a meter without readings.
    """
    r = readings(spark, data_dir)
    if meter is None:
        meter = r.agg(F.min("meter_id")).first()[0]
    one = r.where(F.col("meter_id") == F.lit(meter))
    reg = ingest.clean_registry(registry(spark, data_dir).where(F.col("meter_id") == F.lit(meter)))
    return (
        features.build_feature_matrix(one)
        .join(reg.select("meter_id", F.col("category_label").alias("label")), "meter_id", "left")
        .select("meter_id", "label", *features.FEATURE_COLUMNS)
    )


def meters_to_score(spark, data_dir):
    """Meters with readings but no usable label, with the reason."""
    raw_meters = readings(spark, data_dir).select("meter_id").distinct()
    reg = registry(spark, data_dir)
    registered = reg.select("meter_id").distinct().withColumn("_reg", F.lit(True))
    conflicting = ingest.quarantine_registry(reg).select("meter_id").withColumn("_conf", F.lit(True))
    labelled = labelled_meters_df(spark, data_dir).select("meter_id")
    rest = raw_meters.join(labelled, "meter_id", "left_anti")
    reason = (
        F.when(F.col("_reg").isNull(), "not_registered")
        .when(F.col("_conf").isNotNull(), "conflicting_label")
        .otherwise("unlabelled")
    )
    return rest.join(registered, "meter_id", "left").join(conflicting, "meter_id", "left").select(
        "meter_id", reason.alias("reason")
    )


def class_average_profiles(spark, data_dir):
    """Average 24-hour profile of each surveyed class."""
    return reports.class_average_profiles(labelled_feature_matrix(spark, data_dir))


def rule_asset_predictions(spark, data_dir):
    """Threshold stand-in predictions for every labelled meter."""
    return evaluation.rule_predictions(readings(spark, data_dir), labelled_meters_df(spark, data_dir))


def prediction_accuracy(spark, data_dir):
    return evaluation.accuracy(rule_asset_predictions(spark, data_dir))


def macro_f1_score(spark, data_dir):
    return evaluation.macro_f1(rule_asset_predictions(spark, data_dir))


def confusion_matrix(spark, data_dir):
    return evaluation.confusion_matrix(rule_asset_predictions(spark, data_dir))


def classification_report(spark, data_dir):
    return evaluation.classification_report(rule_asset_predictions(spark, data_dir))


def misclassified_meters(spark, data_dir):
    return evaluation.misclassified(rule_asset_predictions(spark, data_dir))


def error_profile(spark, data_dir, spike_kwh: float = 1.0):
    return evaluation.error_profile(readings(spark, data_dir), rule_asset_predictions(spark, data_dir), spike_kwh)


# ---------------------------------------------------------------- training and scoring

def model_dir(spark, data_dir):
    """Folder of the asset classifier trained on these very files; other files get another one."""
    tables = [table_path(data_dir, t) for t in ("meter_readings", "meter_registry")]
    return store(spark, data_dir, f"asset_classifier-{input_fingerprint(spark, tables)}")


def _labelled_split(spark, data_dir):
    return training.stratified_split(labelled_meters_df(spark, data_dir))


def write_feature_schema(spark, data_dir):
    """Ordered features the classifier uses; stored next to the model."""
    names = training.feature_schema(labelled_feature_matrix(spark, data_dir))
    path = os.path.join(model_dir(spark, data_dir), "feature_schema_csv")
    frame = training.schema_frame(spark, names)
    frame.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    return frame


def stratified_split(spark, data_dir):
    """Seeded 80/20 split of labelled meters, class shares kept."""
    return _labelled_split(spark, data_dir)


def index_labels(spark, data_dir):
    """Class labels numbered in ascending order."""
    return training.index_labels(labelled_meters_df(spark, data_dir))


def balanced_class_weights(spark, data_dir):
    """Per class: training meters and balanced row weight."""
    return training.balanced_class_weights(_labelled_split(spark, data_dir))


def _scaled_labelled(spark, data_dir):
    # Read for the schema, the statistics and the scaled rows.
    labelled = materialize(labelled_feature_matrix(spark, data_dir))
    names = training.feature_schema(labelled)
    split = _labelled_split(spark, data_dir)
    flat = training.align_features(labelled, names, ["meter_id", "label"]).join(
        split.select("meter_id", "split"), "meter_id"
    )
    scaler = training.fit_scaler(flat.where(F.col("split") == "train"), names)
    return flat, scaler


def fit_feature_scaler(spark, data_dir):
    """Per-feature mean and population deviation over training meters; stored with the model."""
    _, scaler = _scaled_labelled(spark, data_dir)
    frame = scaler.frame(spark)
    write_table(frame, os.path.join(model_dir(spark, data_dir), "scaler_statistics"))
    return frame


def apply_feature_scaler(spark, data_dir):
    """Every labelled meter's features standardised with the training statistics."""
    flat, scaler = _scaled_labelled(spark, data_dir)
    return flat.select("meter_id", "label", "split", scaler.array().alias("features"))


def train_asset_classifier(spark, data_dir):
    """Train, evaluate and save the voting ensemble; one row of test scores per model."""
    return ensemble.train_and_save(labelled_feature_matrix(spark, data_dir), model_dir(spark, data_dir))


def cross_validated_predictions(spark, data_dir):
    """Every surveyed meter predicted by an ensemble that never saw it, to find doubtful survey answers."""
    return ensemble.cross_validated_predictions(labelled_feature_matrix(spark, data_dir))


def trained_ensemble(spark, data_dir) -> "ensemble.Ensemble":
    """The saved ensemble for these very tables, trained first if there is none."""
    path = model_dir(spark, data_dir)
    if not ensemble.is_published(spark, path):
        train_asset_classifier(spark, data_dir)
    return ensemble.Ensemble.load(spark, path)


def _ensemble_and_features(spark, data_dir) -> tuple["ensemble.Ensemble", DataFrame]:
    """The saved ensemble and the feature matrix of every meter.

    If the ensemble has yet to be trained, it learns from the same matrix, which is worked out once.
    """
    matrix = build_feature_matrix(spark, data_dir)
    path = model_dir(spark, data_dir)
    if not ensemble.is_published(spark, path):
        matrix = materialize(matrix)
        labelled = labelled_meters_df(spark, data_dir).join(matrix, "meter_id")
        ensemble.train_and_save(labelled.select("meter_id", "label", *features.FEATURE_COLUMNS), path)
    return ensemble.Ensemble.load(spark, path), matrix


def _ensemble_and_labelled(spark, data_dir) -> tuple["ensemble.Ensemble", DataFrame]:
    """The saved ensemble and the labelled meters' scaled features, which its training run has stored."""
    ens = trained_ensemble(spark, data_dir)
    stored = os.path.join(ensemble.published_run(spark, model_dir(spark, data_dir)), "scaled")
    if table_exists(spark, stored):
        return ens, read_table(spark, stored)
    return ens, ens.scaled(labelled_feature_matrix(spark, data_dir), ["meter_id", "label"])


def train_and_evaluate_models(spark, data_dir):
    """Test accuracy and macro F1 of the three members and the vote."""
    trained_ensemble(spark, data_dir)
    return read_table(spark, os.path.join(ensemble.published_run(spark, model_dir(spark, data_dir)), "metrics")).select("model", "accuracy", "macro_f1")


def _test_predictions(spark, data_dir, name):
    ens, scaled = _ensemble_and_labelled(spark, data_dir)
    split = read_table(spark, os.path.join(ensemble.published_run(spark, model_dir(spark, data_dir)), "split"))
    test_meters = split.where(F.col("split") == "test").select("meter_id")
    test = scaled.select("meter_id", "label", "features").join(test_meters, "meter_id")
    return ens.member_predictions(test, ["meter_id", "label"])[name]


def logistic_regression_model(spark, data_dir):
    """Weighted multinomial logistic regression: test meters with label, prediction, probabilities."""
    return _test_predictions(spark, data_dir, "logistic_regression")


def random_forest_model(spark, data_dir):
    """Weighted random forest: test meters with label, prediction, probabilities."""
    return _test_predictions(spark, data_dir, "random_forest")


def boosted_trees_model(spark, data_dir):
    """Per-class boosted trees, normalised: test meters with label, prediction, probabilities."""
    return _test_predictions(spark, data_dir, "boosted_trees")


def soft_vote_ensemble(spark, data_dir):
    """Mean of the three members' probabilities on test meters."""
    return _test_predictions(spark, data_dir, "soft_vote")


def feature_importance(spark, data_dir):
    """Features ranked by mean absolute logistic-regression coefficient."""
    ens = trained_ensemble(spark, data_dir)
    coef = ens.models["logistic_regression"].coefficientMatrix.toArray()
    rows = []
    for j, name in enumerate(ens.features):
        rows.append((name, float(sum(abs(coef[i][j]) for i in range(coef.shape[0])) / coef.shape[0]), j))
    df = spark.createDataFrame(rows, "feature STRING, importance DOUBLE, position INT")
    w = Window.orderBy(F.col("importance").desc(), F.col("position"))
    return df.select("feature", "importance", F.row_number().over(w).cast("int").alias("rank"))


def align_to_feature_schema(spark, data_dir):
    """Every meter's feature row shaped to the saved training schema."""
    ens, matrix = _ensemble_and_features(spark, data_dir)
    return training.align_features(matrix, ens.features, ["meter_id"])


def predict_meter_assets(spark, data_dir):
    """Label every meter in the readings with the saved ensemble; stores the predictions."""
    ens, matrix = _ensemble_and_features(spark, data_dir)
    preds = ens.predict(matrix).select("meter_id", "predicted_label", "probability")
    return write_table(preds, store(spark, data_dir, "predictions"))


def _labelled_predictions(spark, data_dir):
    ens, scaled = _ensemble_and_labelled(spark, data_dir)
    return ens.predict_scaled(scaled, ["meter_id", "label"])


def evaluate_saved_model(spark, data_dir):
    """Confusion counts of the saved ensemble on labelled meters, with accuracy and macro F1."""
    preds = materialize(_labelled_predictions(spark, data_dir).select("meter_id", "label", "predicted_label"))
    acc = evaluation.accuracy(preds).select("accuracy").first()["accuracy"]
    f1_row = evaluation.macro_f1(preds).first()
    return evaluation.confusion_matrix(preds).select(
        "label", "predicted_label", "n",
        F.lit(acc).cast("double").alias("accuracy"),
        F.lit(f1_row["macro_f1"] if f1_row else None).cast("double").alias("macro_f1"),
    )


def label_disagreements(spark, data_dir):
    """Labelled meters whose registry label the saved ensemble contradicts; stored."""
    # A filter on lazy predictions would work out each model's scores several times over.
    preds = materialize(_labelled_predictions(spark, data_dir).drop("probabilities"))
    out = preds.where(F.col("predicted_label") != F.col("label")).select(
        "meter_id", "label", "predicted_label", "probability"
    )
    return write_table(out, store(spark, data_dir, "label_disagreements"))


def predicted_adoption_by_postcode(spark, data_dir):
    """Estimated asset adoption per postcode from predictions for all meters."""
    preds = predict_meter_assets(spark, data_dir)
    classes = asset_classes(spark, data_dir).select(
        F.col("label").alias("predicted_label"), "has_ev", "has_pv", "has_hp")
    joined = preds.join(clean_registry_df(spark, data_dir).select("meter_id", "postcode"), "meter_id").join(
        classes, "predicted_label", "left"
    )
    return joined.groupBy("postcode").agg(
        F.count(F.lit(1)).alias("n_meters"),
        F.count_if(F.coalesce("has_ev", F.lit(False))).alias("n_ev"),
        F.count_if(F.coalesce("has_pv", F.lit(False))).alias("n_pv"),
        F.count_if(F.coalesce("has_hp", F.lit(False))).alias("n_hp"),
    )


def postcode_peak_load_by_asset(spark, data_dir):
    """Each postcode's heaviest draw and feed-in, and the part of homes with vehicles, solar panels or heat pumps."""
    assets = asset_classes(spark, data_dir).select(F.col("label").alias("predicted_label"), "has_ev", "has_pv", "has_hp")
    predicted = predict_meter_assets(spark, data_dir).join(assets, "predicted_label").drop("predicted_label", "probability")
    meters = clean_registry_df(spark, data_dir).select("meter_id", "postcode").join(predicted, "meter_id", "left")
    return settlement.postcode_peaks(corrected_readings_df(spark, data_dir), meters)


def explain_predictions(spark, data_dir):
    """Per meter, which groups of features speak for or against its predicted class."""
    return trust.explain_predictions(*_ensemble_and_features(spark, data_dir))


def score_by_history_length(spark, data_dir, days: tuple[int, ...] = (7, 14, 28, 56)):
    """How well the saved ensemble does on test meters with only their first days of readings."""
    ens = trained_ensemble(spark, data_dir)
    test = _labelled_split(spark, data_dir).where(F.col("split") == "test").select("meter_id", "label")
    return trust.score_by_history_length(ens, readings(spark, data_dir), test, days)


def adoption_change_by_month(spark, data_dir):
    """Per postcode and month: meters whose predicted class changed, apart from changes of occupant."""
    ens = trained_ensemble(spark, data_dir)
    predictions = ens.predict(feature_matrix_by_month(spark, data_dir), keep=["meter_id", "month"])
    return households.adoption_change_by_month(
        predictions, clean_registry_df(spark, data_dir), occupancy(spark, data_dir)
    )


def default_refresh_mark(spark, data_dir):
    """The latest arrival that the previous refresh read, or a week before the latest one at the first run."""
    marks = store(spark, data_dir, "feature_matrix_mark")
    if table_exists(spark, marks):
        return read_table(spark, marks).first()["high_water_mark"]
    latest = readings(spark, data_dir).agg(F.max("received_at")).first()[0]
    return latest - datetime.timedelta(days=7)


def refresh_changed_meter_features(spark, data_dir, since=None):
    """Recompute and upsert the feature rows of meters with readings received after ``since``.

    ``since`` defaults to the mark that the previous run recorded. The stored
    matrix (built from rows received up to ``since`` when absent) gets the
    refreshed rows by meter_id, then the new mark, the latest ``received_at``
    read, is recorded. Returns the refreshed rows.
    """
    r = readings(spark, data_dir)
    since = since if since is not None else default_refresh_mark(spark, data_dir)
    mark = r.agg(F.max("received_at").alias("high_water_mark")).first()
    path = store(spark, data_dir, "feature_matrix")
    if table_exists(spark, path):
        stored = read_table(spark, path)
    else:
        stored = write_table(features.build_feature_matrix(r.where(F.col("received_at") <= F.lit(since))), path)
    refreshed = write_table(features.refresh_features(r, since), store(spark, data_dir, "refreshed_features"))
    write_table(stored.join(refreshed.select("meter_id"), "meter_id", "left_anti").unionByName(refreshed), path)
    write_table(spark.createDataFrame([mark], "high_water_mark timestamp_ntz"), store(spark, data_dir, "feature_matrix_mark"))
    return refreshed
