"""Column -> Column helpers: dates, keys, codes, text and planar geometry."""

from tripstar.functions.dates import (calendar_date, duration_minutes,
                                      duration_minutes_exact, first_of_month,
                                      hours_since_midnight, time_of_day)
from tripstar.functions.keys import (conform_code, datetime_key, nan_to_null,
                                     route_ends, route_key, to_money)
from tripstar.functions.text import normalize_address, null_if_token

__all__ = [
    "calendar_date", "duration_minutes", "duration_minutes_exact", "first_of_month",
    "hours_since_midnight", "time_of_day",
    "conform_code", "datetime_key", "nan_to_null", "route_ends",
    "route_key", "to_money", "normalize_address", "null_if_token",
]
