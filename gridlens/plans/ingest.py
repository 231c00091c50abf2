"""Validation, deduplication and correction of the meter-data feeds.

Readings: a row is rejected, with the first reason that applies, when it
carries the unmapped catch-all meter code, lies off the quarter-hour grid, or
has a negative or implausible (> 100 kWh) value; NULL values are allowed. Of
the rest, the latest version of each (meter, interval) wins.

Corrections: parsed from text, validated, and the latest one per interval
replaces the clean reading (or inserts it when there is none).

Registry: one row per meter; meters whose rows disagree on the asset label are
rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions.calendar import on_quarter_hour
from gridlens.sources.tables import READING_COLUMNS, UNMAPPED_METER_ID, nan_to_null

C = "consumption_kwh"
I = "injection_kwh"
MAX_PLAUSIBLE_KWH = 100.0

# Accepted text forms of a correction's interval start, after trimming.
INTERVAL_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"


def _negative(c: Column, i: Column) -> Column:
    return (c < 0) | (i < 0)


def _implausible(c: Column, i: Column) -> Column:
    return (c > MAX_PLAUSIBLE_KWH) | (i > MAX_PLAUSIBLE_KWH)


def reading_reject_reason(df: DataFrame) -> Column:
    """First rejection reason of a raw reading, NULL when it passes."""
    c, i = F.col(C), F.col(I)
    return (
        F.when(F.col("meter_id") == F.lit(UNMAPPED_METER_ID), F.lit("unmapped_meter"))
        .when(~on_quarter_hour("ts"), F.lit("off_grid_ts"))
        .when(_negative(c, i), F.lit("negative_value"))
        .when(_implausible(c, i), F.lit("implausible_value"))
    )


def quarantine_readings(raw: DataFrame) -> DataFrame:
    """Every rejected raw reading with its reason; repeated rows stay repeated."""
    return raw.withColumn("reason", reading_reject_reason(raw)).where(F.col("reason").isNotNull())


def valid_readings(raw: DataFrame) -> DataFrame:
    return raw.where(reading_reject_reason(raw).isNull())


def latest_version(df: DataFrame, keys: list[str], order: list[str], payload: list[str]) -> DataFrame:
    """Per key, the row with the largest ``order`` tuple (NULLs lowest).

    A map-side combined ``max`` over a struct; identical repeats collapse.
    """
    best = F.max(F.struct(*[F.col(c) for c in order + [p for p in payload if p not in order]]))
    return df.groupBy(*keys).agg(best.alias("_best")).select(
        *keys, *[F.col("_best").getField(c).alias(c) for c in order + [p for p in payload if p not in order]]
    )


def clean_readings(raw: DataFrame) -> DataFrame:
    """One row per (meter, interval): the valid version received last.

    Ties on ``received_at`` go to the larger consumption, then the larger
    injection. A rejected revision never removes an older valid row, because
    rejection happens before versions are compared.
    """
    best = latest_version(
        valid_readings(raw), ["meter_id", "ts"], ["received_at", C, I], ["quality"]
    )
    return best.select(*READING_COLUMNS)


# ---------------------------------------------------------------- corrections

def trim_space(text: Column) -> Column:
    """Text without leading or trailing white space of any kind."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def parse_interval_start(text: Column) -> Column:
    """Local timestamp from 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-ddTHH:mm:ss' text.

    White space around the text is ignored. Anything else (NULL, empty, other
    forms, impossible dates or times) gives NULL; parsing never fails the job.
    """
    t = trim_space(text)
    return F.when(
        t.rlike(INTERVAL_TEXT_PATTERN),
        F.regexp_replace(t, "T", " ").try_cast("timestamp_ntz"),
    )


def parse_correction_timestamps(corrections: DataFrame) -> DataFrame:
    """meter_id, the text as given and its parsed timestamp, one row per correction."""
    return corrections.select("meter_id", "interval_start", parse_interval_start(F.col("interval_start")).alias("ts"))


def correction_reject_reason() -> Column:
    """First reason a correction cannot be applied, NULL when it is valid."""
    ts = parse_interval_start(F.col("interval_start"))
    c, i = nan_to_null(F.col(C)), nan_to_null(F.col(I))
    return (
        F.when(ts.isNull(), F.lit("bad_timestamp"))
        .when(~on_quarter_hour(ts), F.lit("off_grid_ts"))
        .when(F.col("meter_id") == F.lit(UNMAPPED_METER_ID), F.lit("unmapped_meter"))
        .when(_negative(c, i), F.lit("negative_value"))
        .when(_implausible(c, i), F.lit("implausible_value"))
    )


def quarantine_corrections(corrections: DataFrame) -> DataFrame:
    """Every correction that cannot be applied, with ``reject_reason``."""
    return corrections.withColumn("reject_reason", correction_reject_reason()).where(
        F.col("reject_reason").isNotNull()
    )


def valid_corrections(corrections: DataFrame) -> DataFrame:
    """Corrections that can be applied, with their interval as ``ts`` and NaN as NULL."""
    return corrections.where(correction_reject_reason().isNull()).withColumns(
        {
            "ts": parse_interval_start(F.col("interval_start")),
            C: nan_to_null(F.col(C)),
            I: nan_to_null(F.col(I)),
        }
    )


def winning_corrections(corrections: DataFrame) -> DataFrame:
    """Per (meter, interval) the valid correction issued last, shaped as a reading.

    Ties on ``issued_at`` go to the larger consumption, then the larger
    injection. The row gets quality 'C' and ``received_at`` = ``issued_at``.
    """
    best = latest_version(valid_corrections(corrections), ["meter_id", "ts"], ["issued_at", C, I], [])
    return best.select(
        "meter_id", "ts", C, I, F.lit("C").alias("quality"), F.col("issued_at").alias("received_at")
    )


def apply_corrections(clean: DataFrame, corrections: DataFrame) -> DataFrame:
    """Clean readings with the winning corrections merged in (replace or insert).

    Both sides are grouped by (meter, interval), so the anti-join that drops
    replaced readings needs no further shuffle of the readings. Applying the
    same corrections twice gives the same table.
    """
    fixes = winning_corrections(corrections)
    kept = clean.join(fixes.select("meter_id", "ts"), ["meter_id", "ts"], "left_anti")
    return kept.unionByName(fixes.select(*READING_COLUMNS))


# ---------------------------------------------------------------- registry

REGISTRY_COLUMNS = [
    "meter_id", "category_label", "postcode", "tariff", "install_date", "contract_kva", "updated_at",
]


def _registry_labels(registry: DataFrame) -> DataFrame:
    return registry.groupBy("meter_id").agg(
        F.array_sort(F.collect_set("category_label")).alias("labels"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def quarantine_registry(registry: DataFrame) -> DataFrame:
    """Meters whose rows carry two or more different non-NULL labels (case-sensitive).

    The distinct-label set per meter is bounded by the small class list, so
    gathering it is safe.
    """
    return _registry_labels(registry).where(F.size("labels") >= 2).select("meter_id", "labels", "n_rows")


def clean_registry(registry: DataFrame) -> DataFrame:
    """One row per meter with its latest registry values and its single label.

    Identical repeated rows count once; meters with conflicting labels are
    left out; postcode is trimmed and tariff trimmed and lower-cased.
    """
    distinct = registry.dropDuplicates()
    payload = ["postcode", "tariff", "install_date", "contract_kva"]
    per_meter = distinct.groupBy("meter_id").agg(
        F.max(F.struct("updated_at", *payload)).alias("_latest"),
        F.count_distinct("category_label").alias("_n_labels"),
        F.max("category_label").alias("category_label"),
    )
    return per_meter.where(F.col("_n_labels") <= 1).select(
        "meter_id",
        "category_label",
        trim_space(F.col("_latest.postcode")).alias("postcode"),
        F.lower(trim_space(F.col("_latest.tariff"))).alias("tariff"),
        F.col("_latest.install_date").alias("install_date"),
        F.col("_latest.contract_kva").alias("contract_kva"),
        F.col("_latest.updated_at").alias("updated_at"),
    )
