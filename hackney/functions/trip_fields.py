"""Column expressions derived from a trip record.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.  Times are wall-clock readings
(``timestamp_ntz``): nothing here depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hackney import schema as S


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pickup_date(ts: str | Column = S.PICKUP) -> Column:
    """Calendar date of a time."""
    return F.to_date(col(ts))


def pickup_hour(ts: str | Column = S.PICKUP) -> Column:
    """Hour of day of a time, 0 to 23."""
    return F.hour(col(ts))


def iso_weekday(ts: str | Column = S.PICKUP) -> Column:
    """Day of week numbered 1 = Monday through 7 = Sunday."""
    return F.weekday(col(ts)) + F.lit(1)


def month_text(ts: str | Column = S.PICKUP) -> Column:
    """Year and month of a time as ``yyyy-MM`` text."""
    return F.date_format(col(ts), "yyyy-MM")


def month_number(ts: str | Column = S.PICKUP) -> Column:
    """Months since year 0 (year * 12 + month - 1); orders months as integers."""
    c = col(ts)
    return F.year(c) * F.lit(12) + F.month(c) - F.lit(1)


def file_month_number(name: str | Column = S.SOURCE_FILE) -> Column:
    """Month encoded in a monthly file name (its ``yyyy-MM``), as in ``month_number``."""
    c = col(name)
    year = F.regexp_extract(c, r"(\d{4})-(\d{2})", 1)
    month = F.regexp_extract(c, r"(\d{4})-(\d{2})", 2)
    return F.when(year != "", year.cast("int") * F.lit(12) + month.cast("int") - F.lit(1))


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a wall-clock time, computed without a time zone."""
    since_epoch = col(ts) - _epoch()
    return (since_epoch.cast("interval second").cast("decimal(24,6)") * F.lit(1_000_000)).cast("bigint")


def as_instant(ts: str | Column) -> Column:
    """A wall-clock reading as the ``timestamp`` instant with the same UTC reading.

    Event-time features (watermarks) need ``timestamp``; this mapping is the
    same in every session zone and keeps wall-clock order and distances.
    """
    return F.timestamp_micros(epoch_micros(ts))


def as_wall_clock(instant: str | Column) -> Column:
    """Inverse of ``as_instant``: the instant's UTC reading as ``timestamp_ntz``."""
    micros = F.unix_micros(col(instant))
    day = F.lit(86_400_000_000)
    days = F.floor(micros / day)
    rest = ((micros - days * day).cast("decimal(24,6)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return _epoch() + F.make_dt_interval(days.cast("int"), F.lit(0), F.lit(0), rest)


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a wall-clock time, cut down (floored) to the second.

    ``timestamp_ntz - timestamp_ntz`` is a day-time interval computed without any
    time zone, so the result is the same in every session zone, also for times
    inside a daylight-saving gap; flooring the exact decimal seconds also cuts
    times before 1970 down rather than toward zero.
    """
    since_epoch = col(ts) - _epoch()
    return F.floor(since_epoch.cast("interval second").cast("decimal(24,6)")).cast("bigint")


def clock_hour_number(ts: str | Column) -> Column:
    """Whole clock hours from 1970-01-01 00:00 to a time: one number per date and hour."""
    return F.floor(epoch_seconds(ts) / F.lit(3600)).cast("bigint")


def clock_hour_start(number: str | Column) -> Column:
    """Inverse of ``clock_hour_number``: the ``timestamp_ntz`` at which the hour starts."""
    days = F.floor(col(number) / F.lit(24)).cast("int")
    return _epoch() + F.make_dt_interval(days, F.pmod(col(number), F.lit(24)).cast("int"))


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """Seconds from ``start`` to ``end``, each end first cut down to the whole second."""
    return epoch_seconds(end) - epoch_seconds(start)


def duration_minutes(start: str | Column = S.PICKUP, end: str | Column = S.DROPOFF) -> Column:
    """Trip duration in minutes from whole-second ends; NULL when either end is NULL."""
    return whole_seconds_between(start, end).cast("double") / F.lit(60.0)


def ratio(num: str | Column, den: str | Column) -> Column:
    """Per-row ratio; NULL instead of an error when the denominator is zero."""
    return F.try_divide(col(num), col(den))


def scale_and_round(x: str | Column, scale: float = 1.0, digits: int = 2) -> Column:
    """Optionally scale, then round half away from zero."""
    c = col(x)
    if scale != 1.0:
        c = c * F.lit(scale)
    return F.round(c, digits)


def share_percent(part: str | Column, whole: str | Column, digits: int = 2) -> Column:
    """``100 * part / whole`` rounded half away from zero; NULL for an empty whole.

    Multiplying first keeps midpoints such as 29 of 800 (3.625) exact, so they round up.
    """
    return F.round(F.try_divide(col(part) * F.lit(100.0), col(whole)), digits)


def speed_mph(distance: str | Column = S.DISTANCE, minutes: str | Column = "duration_minutes") -> Column:
    """Miles per hour from a distance and a duration in minutes."""
    return F.try_divide(col(distance), col(minutes) / F.lit(60.0))


def parts_sum() -> Column:
    """Fare plus surcharges, tax, tip and tolls: what the total should be."""
    return (
        F.col("fare_amount")
        + F.col("extra")
        + F.col("mta_tax")
        + F.col("tip_amount")
        + F.col("tolls_amount")
        + F.col("improvement_surcharge")
    )
