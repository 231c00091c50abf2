"""Readers for the meter-data tables, always with an explicit schema.

Values arrive as doubles in which NaN sometimes stands for "missing"; Spark
treats NaN as a number (it poisons averages and compares above everything),
so every reader turns NaN into NULL on entry.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Head-end catch-all code for reads that could not be mapped to a meter.
UNMAPPED_METER_ID = 541448819999999999

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("meter_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("consumption_kwh", T.DoubleType()),
        T.StructField("injection_kwh", T.DoubleType()),
        T.StructField("quality", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

CORRECTIONS_SCHEMA = T.StructType(
    [
        T.StructField("meter_id", T.LongType()),
        T.StructField("interval_start", T.StringType()),
        T.StructField("consumption_kwh", T.DoubleType()),
        T.StructField("injection_kwh", T.DoubleType()),
        T.StructField("issued_at", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
    ]
)

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("meter_id", T.LongType()),
        T.StructField("category_label", T.StringType()),
        T.StructField("postcode", T.StringType()),
        T.StructField("tariff", T.StringType()),
        T.StructField("install_date", T.DateType()),
        T.StructField("contract_kva", T.DoubleType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

ASSET_CLASSES_SCHEMA = T.StructType(
    [
        T.StructField("label", T.StringType()),
        T.StructField("has_ev", T.BooleanType()),
        T.StructField("has_pv", T.BooleanType()),
        T.StructField("has_hp", T.BooleanType()),
        T.StructField("description", T.StringType()),
    ]
)

READING_COLUMNS = [f.name for f in READINGS_SCHEMA.fields]


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; every other value, NULL included, passes through."""
    return F.nanvl(c, F.lit(None).cast("double"))


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def clean_values(df: DataFrame, columns=("consumption_kwh", "injection_kwh")) -> DataFrame:
    """Replace NaN by NULL in the energy columns, keeping column order."""
    return df.withColumns({c: nan_to_null(F.col(c)) for c in columns})


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """Raw interval readings, NaN read as NULL, all rows kept (repeats too)."""
    return clean_values(_read(spark, path, READINGS_SCHEMA))


def read_corrections(spark: SparkSession, path: str) -> DataFrame:
    """Correction feed exactly as issued; consumers treat NaN values as NULL."""
    return _read(spark, path, CORRECTIONS_SCHEMA)


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Meter registry rows as delivered (repeats and conflicts included)."""
    return clean_values(_read(spark, path, REGISTRY_SCHEMA), columns=("contract_kva",))


def read_asset_classes(spark: SparkSession, path: str) -> DataFrame:
    """The fixed class list: which assets each class label stands for."""
    return _read(spark, path, ASSET_CLASSES_SCHEMA)


def read_metadata_csv(spark: SparkSession, path: str, key_type: str = "bigint") -> DataFrame:
    """Meter labels from a CSV with a header (``Meter_ID``, ``Category_Label``).

    Only the key and the label are kept, found by name; the key is cast to the
    readings' key type. Labels stay as written, line breaks and doubled quotes
    included; an empty one is NULL.
    """
    raw = spark.read.csv(path, header=True, multiLine=True, escape='"')
    return raw.select(
        F.col("Meter_ID").cast(key_type).alias("meter_id"),
        F.nullif(F.col("Category_Label"), F.lit("")).alias("label"),
    )


def read_pandas_readings(spark: SparkSession, path: str) -> DataFrame:
    """Readings written by pandas: capitalised columns, nanosecond timestamps.

    Spark reads nanosecond Parquet timestamps as numbers only, and only if the
    session says so, so this sets ``spark.sql.legacy.parquet.nanosAsLong`` for
    the session. The nanoseconds since the epoch become a local wall-clock
    ``TIMESTAMP_NTZ``. A meter key stored as the pandas index is a plain column
    in the file, so it needs no special handling.
    """
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    raw = spark.read.parquet(path)
    ts = F.col("Timestamp")
    if isinstance(raw.schema["Timestamp"].dataType, T.LongType):
        ts = F.timestamp_add(
            "MICROSECOND", F.expr("`Timestamp` div 1000"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        )
    else:
        ts = ts.cast("timestamp_ntz")
    return raw.select(
        F.col("Meter_ID").cast("bigint").alias("meter_id"),
        ts.alias("ts"),
        nan_to_null(F.col("Consumption_kWh").cast("double")).alias("consumption_kwh"),
        nan_to_null(F.col("Injection_kWh").cast("double")).alias("injection_kwh"),
    )
