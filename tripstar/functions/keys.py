"""Text keys of the star schema and code conformance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripstar.codes import UNKNOWN_CODE
from tripstar.functions.dates import _col, date_text

MISSING_DATE_TEXT = "NaT"


def datetime_key(pickup_date, dropoff_date) -> Column:
    """'yyyy-MM-dd-yyyy-MM-dd' of the pickup and drop-off dates.

    A missing drop-off date is written as NaT, as the warehouse has always
    keyed such trips.
    """
    return F.concat(date_text(pickup_date), F.lit("-"),
                    F.coalesce(date_text(dropoff_date), F.lit(MISSING_DATE_TEXT)))


def route_key(pickup_id, dropoff_id) -> Column:
    """'<pickup>-<dropoff>' of two integer zone ids."""
    return F.concat(_col(pickup_id).cast("int").cast("string"), F.lit("-"),
                    _col(dropoff_id).cast("int").cast("string"))


def route_ends(location_id) -> tuple[Column, Column]:
    """The two integer zone ids of a route key."""
    parts = F.split(_col(location_id), "-", 2)
    return F.get(parts, 0).try_cast("int"), F.get(parts, 1).try_cast("int")


def conform_code(c, valid: list[int]) -> Column:
    """An integer code if the value is one of `valid`, else the catch-all 99.

    Membership is tested on the raw value before any cast, so 1.0 counts as
    1 while 1.5, NaN, NULL and out-of-range values all become 99.
    """
    c = _col(c)
    return F.when(c.isin(*valid), c.cast("int")).otherwise(F.lit(UNKNOWN_CODE))


def nan_to_null(c) -> Column:
    """NaN becomes NULL; other values pass."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def to_money(c, scale: int = 4, precision: int = 18) -> Column:
    """A double as a fixed-scale decimal, rounded half-up; NaN and overflow give NULL."""
    return _col(c).try_cast(f"decimal({precision},{scale})")
