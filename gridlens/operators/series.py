"""Ordered per-meter series operations: gap filling, row lags and run lengths.

A meter's rows are ordered by ``ts``, then ``consumption_kwh``, then
``injection_kwh`` (ascending, NULLs first). The obvious plan, a window
partitioned by ``meter_id`` alone, puts a meter's whole history in one task; a
meter that holds a large share of all rows (the head-end catch-all code does)
would then stall the job. Instead every series is cut into *chunks*, one per
meter and clock hour:

1. a window partitioned by ``(meter_id, hour)`` does the in-chunk scan;
2. a ``groupBy(meter_id, hour)`` on the same partitioning summarises each chunk;
3. a window over the chunk table (one row per meter-hour, so its size per meter
   is bounded by the period covered) carries state from earlier chunks;
4. the carried state is joined back on ``(meter_id, hour)``, the key both sides
   are already partitioned by.

The results are exactly those of a single scan over each meter's ordered rows.

The load signatures need no row-level result. They gather each meter's day into
one array (:func:`filled_days`) and go on with a row per day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.calendar import hour_start, time_of_day_micros

C = "consumption_kwh"
I = "injection_kwh"
CHUNK_KEYS = ["meter_id", "_hour"]
DAY_KEYS = ["meter_id", "_day"]
_UNB = Window.unboundedPreceding
_UNF = Window.unboundedFollowing


def _order_cols() -> list[Column]:
    return [F.col("ts").asc_nulls_first(), F.col(C).asc_nulls_first(), F.col(I).asc_nulls_first()]


def chunk_window() -> Window:
    return Window.partitionBy(*CHUNK_KEYS).orderBy(*_order_cols())


def _meter_chunks() -> Window:
    return Window.partitionBy("meter_id").orderBy("_hour")


def dealt_by_chunk(readings: DataFrame) -> DataFrame:
    """The readings' series columns and day, shuffled by meter and day once for all that is built on them.

    Rows without a meter or a time belong to no day and are left out. Every
    use must read all the columns: Spark repeats the shuffle for a use that
    reads fewer.
    """
    rows = readings.select("meter_id", "ts", C, I, F.to_date("ts").alias("_day"))
    return rows.where("meter_id is not null and _day is not null").repartition(*DAY_KEYS)


def with_chunks(readings: DataFrame) -> DataFrame:
    """Add the chunk key ``_hour`` and the row's position ``_rn`` inside its chunk."""
    return readings.withColumn("_hour", hour_start("ts")).withColumn("_rn", F.row_number().over(chunk_window()))


def chunk_offsets(chunked: DataFrame) -> DataFrame:
    """Per chunk: row count ``_n``, rows before it ``_offset`` and the previous
    chunk's last row values ``_prev_last_c`` / ``_prev_last_i``."""
    last_row = F.max(F.struct(F.col("ts"), F.col(C), F.col(I)))
    chunks = chunked.groupBy(*CHUNK_KEYS).agg(F.count(F.lit(1)).alias("_n"), last_row.alias("_last"))
    wm = _meter_chunks()
    return chunks.select(
        *CHUNK_KEYS,
        "_n",
        F.coalesce(F.sum("_n").over(wm.rowsBetween(_UNB, -1)), F.lit(0)).alias("_offset"),
        F.lag(F.col("_last").getField(C)).over(wm).alias("_prev_last_c"),
        F.lag(F.col("_last").getField(I)).over(wm).alias("_prev_last_i"),
    )


def indexed_rows(readings: DataFrame) -> DataFrame:
    """Rows with ``_idx``, their 1-based position in the meter's whole ordered series."""
    chunked = with_chunks(readings)
    offsets = chunk_offsets(chunked)
    return chunked.join(offsets, CHUNK_KEYS).withColumn("_idx", F.col("_offset") + F.col("_rn"))


def lag_rows(readings: DataFrame, k: int, suffix: str | None = None) -> DataFrame:
    """Values of the row ``k`` positions earlier in the meter's order, 0 if absent or NULL.

    Positions count rows, not time. ``k = 1`` is served from each chunk's
    in-chunk lag plus the previous chunk's last row; other offsets look the row
    up by its global position with an equi-join on ``(meter_id, position)``,
    which spreads even a very large meter evenly over tasks.
    """
    suffix = suffix or f"lag_{k}"
    out_c, out_i = f"consumption_{suffix}", f"injection_{suffix}"
    base = readings.select("meter_id", "ts", C, I)
    if k == 1:
        chunked = with_chunks(base)
        w = chunk_window()
        chunked = chunked.withColumns({"_lc": F.lag(C).over(w), "_li": F.lag(I).over(w)})
        rows = chunked.join(chunk_offsets(chunked), CHUNK_KEYS)
        first = F.col("_rn") == 1
        lag_c = F.when(first, F.col("_prev_last_c")).otherwise(F.col("_lc"))
        lag_i = F.when(first, F.col("_prev_last_i")).otherwise(F.col("_li"))
    else:
        rows = indexed_rows(base)
        earlier = rows.select(
            "meter_id",
            (F.col("_idx") + F.lit(k)).alias("_idx"),
            F.col(C).alias("_kc"),
            F.col(I).alias("_ki"),
        )
        rows = rows.join(earlier, ["meter_id", "_idx"], "left")
        lag_c, lag_i = F.col("_kc"), F.col("_ki")
    return rows.select(
        "meter_id",
        "ts",
        C,
        I,
        F.coalesce(lag_c, F.lit(0.0)).alias(out_c),
        F.coalesce(lag_i, F.lit(0.0)).alias(out_i),
    )


def gap_filled(readings: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Forward-then-backward filled consumption per meter, plus its first difference.

    ``filled_consumption`` is the latest non-NULL consumption at or before the
    row in the meter's order, else the meter's first non-NULL consumption; it
    is NULL only for a meter without any value. No rows are added.
    ``interval_delta`` is the change from the meter's previous row (NULL on its
    first row). The chunk columns ``_hour`` and ``_rn`` are kept for run-length
    work on the same partitioning.
    """
    keep = keep or []
    cols = ["meter_id", "ts", C, I] + [c for c in keep if c not in ("meter_id", "ts", C, I)]
    chunked = with_chunks(readings.select(*cols))
    w = chunk_window()
    chunked = chunked.withColumn("_ff", F.last(C, ignorenulls=True).over(w.rowsBetween(_UNB, 0)))
    chunked = chunked.withColumn("_ff_prev", F.lag("_ff").over(w))

    valued = F.when(F.col(C).isNotNull(), F.struct(F.col("ts"), F.col(C), F.col(I)))
    chunks = chunked.groupBy(*CHUNK_KEYS).agg(
        F.max(valued).getField(C).alias("_last_c"),
        F.min(valued).getField(C).alias("_first_c"),
    )
    wm = _meter_chunks()
    carried = chunks.select(
        *CHUNK_KEYS,
        F.last("_last_c", ignorenulls=True).over(wm.rowsBetween(_UNB, -1)).alias("_carry"),
        F.first("_first_c", ignorenulls=True).over(wm.rowsBetween(_UNB, _UNF)).alias("_meter_first"),
        F.lag("_hour").over(wm).isNotNull().alias("_has_prev"),
    )
    rows = chunked.join(carried, CHUNK_KEYS)
    fill = F.coalesce(F.col("_carry"), F.col("_meter_first"))
    filled = F.coalesce(F.col("_ff"), fill)
    prev_filled = F.when(
        F.col("_rn") == 1, F.when(F.col("_has_prev"), fill)
    ).otherwise(F.coalesce(F.col("_ff_prev"), fill))
    return rows.select(
        *cols,
        "_hour",
        "_rn",
        filled.alias("filled_consumption"),
        (filled - prev_filled).alias("interval_delta"),
    )


def filled_days(rows: DataFrame, aggregates: list[Column]) -> DataFrame:
    """One row per meter and day of :func:`dealt_by_chunk` rows, with its gap-filled consumption in order as ``series``.

    A day is filled forward from its own values. Before its first value the
    series is NULL; :func:`carried_values` tells what belongs there.
    ``aggregates`` are worked out over the columns ``filled_consumption`` (NULL
    likewise), ``ts`` and ``clock``, its microseconds since midnight.
    """
    w = Window.partitionBy(*DAY_KEYS).orderBy(*_order_cols())
    filled = F.last(C, ignorenulls=True).over(w.rowsBetween(_UNB, 0))
    ordered = rows.withColumns({"_rn": F.row_number().over(w), "filled_consumption": filled})
    by_place = F.sort_array(F.collect_list(F.struct("_rn", "filled_consumption")))
    ordered = ordered.withColumn("clock", time_of_day_micros("ts"))
    days = ordered.groupBy(*DAY_KEYS).agg(by_place.getField("filled_consumption").alias("series"), *aggregates)
    # Days are read more than once. Shuffled again, they are made once; Spark leaves out a shuffle by the same keys in the same order.
    return days.repartition(*reversed(DAY_KEYS))


def carried_values(days: DataFrame) -> DataFrame:
    """``days`` without their ``series``, but with ``fill``, the value for readings before the day's first value.

    It is the latest value of an earlier day, else the meter's first, and NULL
    only for a meter without any value. ``_n`` is the day's number of readings.
    """
    # Forward filling leaves no NULL after the first value.
    first = F.get("series", F.size(F.filter("series", lambda x: x.isNull())))
    ends = days.withColumns({"_n": F.size("series"), "_first": first, "_last": F.element_at("series", -1)}).drop("series")
    by_day = Window.partitionBy("meter_id").orderBy("_day")
    earlier = F.last("_last", ignorenulls=True).over(by_day.rowsBetween(_UNB, -1))
    start = F.first("_first", ignorenulls=True).over(by_day.rowsBetween(_UNB, _UNF))
    return ends.withColumn("fill", F.coalesce(earlier, start)).drop("_first", "_last")


def with_true_runs(days: DataFrame, flags: dict[str, Callable[[Column, Column], Column]]) -> DataFrame:
    """``days`` with, per flag, the most consecutive readings (in series order) where it holds, of runs that end or go on in the day.

    ``days`` has the ``series`` of :func:`filled_days`, which is left out of the
    result, and the ``fill`` of :func:`carried_values`. ``flags`` maps output
    names to conditions on a value and the one before it (NULL counts as false);
    a meter's first value has itself before it. Each day reports its leading,
    trailing and longest run, and a window over the days joins runs that go on
    past midnight. A run counts on each of its days with its length so far, so
    a meter's largest number is its longest run.
    """
    names = list(flags)
    none = F.lit(0).cast("bigint")
    # ``lead`` is NULL until the flag has failed once.
    start = F.struct(none.alias("run"), none.alias("best"), F.lit(None).cast("bigint").alias("lead"))

    def step(seen: Column, x: Column) -> Column:
        value = F.coalesce(x, F.col("fill"))
        out = [value.alias("value")]
        for n in names:
            holds = F.coalesce(flags[n](value, seen["value"]), F.lit(False))
            run = F.when(holds, seen[n]["run"] + 1).otherwise(none)
            lead = F.when(holds, seen[n]["lead"]).otherwise(F.coalesce(seen[n]["lead"], seen[n]["run"]))
            out.append(F.struct(run.alias("run"), F.greatest(seen[n]["best"], run).alias("best"), lead.alias("lead")).alias(n))
        return F.struct(*out)

    def ends_of(seen: Column) -> Column:
        # An array, because Spark would walk once for each field of a struct.
        return F.array(*(seen[n][x] for n in names for x in ("run", "best", "lead")))

    walked = F.aggregate("series", F.struct(F.col("fill").alias("value"), *[start.alias(n) for n in names]), step, ends_of)
    ends = days.withColumns({"_n": F.size("series").cast("bigint"), "_runs": walked}).drop("series")
    before = Window.partitionBy("meter_id").orderBy("_day").rowsBetween(_UNB, -1)
    ends = ends.withColumn("_before", F.coalesce(F.sum("_n").over(before), none))
    longest = {}
    for k, n in enumerate(names):
        run, best, lead = (F.col("_runs")[3 * k + x] for x in range(3))
        # The run that reaches into a day began right after the last failure on an earlier one.
        began = F.last(F.when(lead.isNotNull(), F.col("_before") + F.col("_n") - run), ignorenulls=True).over(before)
        longest[n] = F.greatest(best, F.col("_before") - F.coalesce(began, none) + F.coalesce(lead, F.col("_n")))
    return ends.withColumns(longest).drop("_n", "_runs", "_before")
