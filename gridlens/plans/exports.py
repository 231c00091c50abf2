"""Training from exported files: readings saved by pandas and a CSV file of labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators.features import FEATURE_COLUMNS, build_feature_matrix
from gridlens.plans.ensemble import train_and_save
from gridlens.sources.tables import read_metadata_csv, read_pandas_readings


def import_exported_files(spark: SparkSession, readings_path: str, labels_path: str) -> DataFrame:
    """Every reading of the meters in the label file, with the meter's label (NULL if not surveyed)."""
    labels = read_metadata_csv(spark, labels_path).distinct()
    return read_pandas_readings(spark, readings_path).join(labels, "meter_id")


def train_from_exported_files(spark: SparkSession, readings_path: str, labels_path: str, model_path: str) -> DataFrame:
    """Train on the labelled meters of the files and store the model under ``model_path``; returns the test scores."""
    rows = import_exported_files(spark, readings_path, labels_path).where("label IS NOT NULL")
    labels = read_metadata_csv(spark, labels_path).where("label IS NOT NULL").distinct()
    return train_and_save(labels.join(build_feature_matrix(rows), "meter_id").select("meter_id", "label", *FEATURE_COLUMNS), model_path)
