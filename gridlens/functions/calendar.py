"""Calendar and clock-time expressions on local wall-clock ``TIMESTAMP_NTZ`` values.

No time-zone conversion ever happens: a reading's ``ts`` is the wall clock the
meter reported. All expressions are built-in Spark functions, so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Division guard used by every feature ratio: x / (y + EPS), always added.
EPS = 1e-6

MICROS_PER_MINUTE = 60 * 1_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
QUARTER_HOUR_MICROS = 15 * MICROS_PER_MINUTE


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_of_day(ts) -> Column:
    return F.hour(_c(ts))


def day_of_week(ts) -> Column:
    """Monday = 0 ... Sunday = 6."""
    return F.weekday(_c(ts))


def is_weekend(ts) -> Column:
    """1 on Saturday and Sunday, else 0."""
    return (F.weekday(_c(ts)) >= 5).cast("int")


def time_of_day_micros(ts) -> Column:
    """Microseconds since local midnight, computed from the wall-clock fields.

    Built from hour, minute and fractional second so that no session time
    zone is ever involved (differences of ``TIMESTAMP_NTZ`` values can go
    through the session zone and shift by an hour on daylight-saving days).
    """
    t = _c(ts)
    whole = (F.hour(t) * 3600 + F.minute(t) * 60).cast("bigint") * F.lit(1_000_000)
    return whole + (F.extract(F.lit("SECOND"), t) * F.lit(1_000_000)).cast("bigint")


def epoch_micros(ts) -> Column:
    """Wall-clock microseconds since 1970-01-01 00:00, independent of any time zone."""
    t = _c(ts)
    return F.unix_date(F.to_date(t)).cast("bigint") * F.lit(86_400_000_000) + time_of_day_micros(t)


def micros_between(start, end) -> Column:
    """end - start in microseconds of wall-clock time."""
    return epoch_micros(end) - epoch_micros(start)


def as_instant(ts) -> Column:
    """The wall-clock value read as if it were UTC, as a ``TIMESTAMP`` (for watermarks)."""
    return F.timestamp_micros(epoch_micros(ts))


def from_instant(ts) -> Column:
    """Inverse of :func:`as_instant`: a UTC ``TIMESTAMP`` back to a wall-clock ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_c(ts)), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def clock_micros(hour: int, minute: int = 0) -> int:
    return hour * MICROS_PER_HOUR + minute * MICROS_PER_MINUTE


def on_quarter_hour(ts) -> Column:
    """True when ts is exactly on :00, :15, :30 or :45 with zero seconds and fraction."""
    return (time_of_day_micros(ts) % QUARTER_HOUR_MICROS) == 0


def epsilon_ratio(x: Column, y: Column, eps: float = EPS) -> Column:
    """x / (y + eps), NULL when either side is NULL; never raises under ANSI mode."""
    return F.try_divide(x, y + F.lit(eps))


def hour_start(ts) -> Column:
    """ts truncated to the start of its clock hour, still ``TIMESTAMP_NTZ``."""
    t = _c(ts)
    return F.timestamp_add("HOUR", F.hour(t), F.to_date(t).cast("timestamp_ntz"))


def spring_change_date(d) -> Column:
    """The day of ``d``'s year on which the clock jumps from 02:00 to 03:00: the last Sunday of March."""
    return F.next_day(F.make_date(F.year(_c(d)), F.lit(3), F.lit(24)), "Sun")


def in_spring_gap(ts) -> Column:
    """Whether ts lies in the hour that the clock skips in spring."""
    t = _c(ts)
    return (F.to_date(t) == spring_change_date(t)) & (F.hour(t) == 2)


def quarter_hour_number(ts) -> Column:
    """Running number of ts's quarter hour; those that the clock skips in spring have none."""
    t = _c(ts)
    changed = F.to_date(t) >= spring_change_date(t)
    changed = changed & ~((F.to_date(t) == spring_change_date(t)) & (F.hour(t) < 3))
    skipped = 4 * (F.year(t) + changed.cast("int"))
    return F.floor(epoch_micros(t) / F.lit(QUARTER_HOUR_MICROS)) - skipped


def quarter_hours_on_date(d) -> Column:
    """Number of quarter hours a local calendar date has on the wall clock.

    96 on an ordinary day; the spring daylight-saving day loses the hour from
    02:00 to 03:00 (last Sunday of March) and has 92. The autumn day repeats an
    hour that the wall clock doesn't tell apart, so it has 96 too.
    """
    d = _c(d)
    return F.when(d == spring_change_date(d), F.lit(92)).otherwise(F.lit(96))


def with_time_features(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Add the seven calendar fields to every row; keeps all rows and columns."""
    t = F.col(ts)
    return df.withColumns(
        {
            "hour_of_day": F.hour(t),
            "day_of_week": F.weekday(t),
            "month": F.month(t),
            "is_weekend": is_weekend(t),
            "date": F.to_date(t),
            "day_of_year": F.dayofyear(t),
            "week_of_year": F.weekofyear(t),
        }
    )
