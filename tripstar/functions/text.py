"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripstar.functions.dates import _col

# Text values that the zone lookup's CSV reader has always treated as missing.
MISSING_VALUE_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN",
                        "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
                        "NULL", "NaN", "None", "n/a", "nan", "null"]


def null_if_token(c) -> Column:
    """NULL when the whole value is a missing-value token (case-sensitive, untrimmed)."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_VALUE_TOKENS), c)


def normalize_address(c) -> Column:
    """Geocoder query text: every space becomes '+' and commas are removed.

    No trimming and no case folding, so doubled spaces and case are kept.
    """
    return F.replace(F.replace(_col(c), F.lit(" "), F.lit("+")), F.lit(","), F.lit(""))
