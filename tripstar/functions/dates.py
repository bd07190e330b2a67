"""Date and time expressions over wall-clock (TIMESTAMP_NTZ) values.

They are built from field arithmetic rather than time-zone-aware
formatting, so a session in a zone with clock changes cannot shift them.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_between(start, end) -> Column:
    """Signed microseconds from start to end by wall clock; NULL if either is NULL."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def duration_minutes(start, end) -> Column:
    """Signed, fractional minutes between two timestamps, as a double."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_MINUTE))


def duration_minutes_exact(start, end) -> Column:
    """Minutes between two timestamps as a decimal rounded half-up to 6 places.

    Computed from whole microseconds, of which 60 are a millionth of a minute,
    so the rounding is exact rather than that of a binary double. Whole numbers
    are divided much faster than decimals.
    """
    micros = micros_between(start, end)
    half = F.when(micros < 0, -30).otherwise(30)
    millionths = F.call_function("div", micros + half, F.lit(60))
    return (millionths.cast("decimal(18,0)") * F.lit(Decimal("0.000001"))).cast("decimal(18,6)")


def calendar_date(ts) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return _col(ts).cast("date")


def time_of_day(ts) -> Column:
    """Clock time as text 'HH:mm:ss.SSSSSS'; NULL for a NULL timestamp."""
    clock = F.substring_index(_col(ts).cast("string"), " ", -1)  # without the zeros at the end of a fraction
    return F.rpad(F.concat(clock, F.when(F.length(clock) == 8, ".").otherwise("")), 15, "0").alias("time_of_day")


def date_text(d) -> Column:
    """The date of a date or wall-clock timestamp as 'yyyy-MM-dd'."""
    return F.substring_index(_col(d).cast("string"), " ", 1)


def first_of_month(year, month) -> Column:
    """First day of a (year, month) pair; NULL when either is NULL or invalid."""
    y, m = _col(year), _col(month)
    return F.when(m.between(1, 12) & y.between(1, 9999),
                  F.make_date(y, m, F.lit(1)))


# A clock time: HH:MM, HH:MM:SS or HH:MM:SS.f with 1-6 fraction digits.
CLOCK_TIME_PATTERN = r"^([01][0-9]|2[0-3]):([0-5][0-9])(:[0-5][0-9](\.[0-9]{1,6})?)?\z"


def hours_since_midnight(text) -> Column:
    """hour + minute / 60 of a clock-time text; seconds and fractions ignored.

    NULL for NULL, empty or malformed text (anything but HH:MM, HH:MM:SS or
    HH:MM:SS.ffffff with valid fields).
    """
    t = _col(text)
    ok = t.rlike(CLOCK_TIME_PATTERN)
    hour = F.substring(t, 1, 2).cast("int")
    minute = F.substring(t, 4, 2).cast("int")
    return F.when(ok, hour + minute / F.lit(60.0))
