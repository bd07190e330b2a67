"""The four code dimensions: the labels of each valid code.

Code 99 is the catch-all member for missing or invalid codes; its label is
NULL. It differs from payment code 5, which the source labels "Unknown".
"""

from __future__ import annotations

UNKNOWN_CODE = 99

# Meter vendor codes and names.
VENDORS = [(1, "Creative Mobile Technologies"), (2, "VeriFone Inc."), (99, None)]

# Rate codes and their names.
RATECODES = [(1, "Standard rate"), (2, "JFK"), (3, "Newark"),
             (4, "Nassau/Westchester"), (5, "Negotiated fare"),
             (6, "Group ride"), (99, None)]

# Payment type codes and their names.
PAYMENT_TYPES = [(1, "Credit card"), (2, "Cash"), (3, "No charge"),
                 (4, "Dispute"), (5, "Unknown"), (6, "Voided trip"), (99, None)]

# Trip type codes and their names.
TRIP_TYPES = [(1, "Street-hail"), (2, "Dispatch"), (99, None)]

# (table, key column, label column, rows) for each code dimension.
CODE_DIMENSIONS = [
    ("vendor_dim", "vendor_id", "vendor_name", VENDORS),
    ("ratecode_dim", "ratecode_id", "ratecode", RATECODES),
    ("payment_dim", "payment_type", "payment_type_name", PAYMENT_TYPES),
    ("trip_dim", "trip_type", "trip_type_name", TRIP_TYPES),
]


def valid_codes(rows) -> list[int]:
    """The real codes of a dimension, without the catch-all."""
    return [code for code, _ in rows if code != UNKNOWN_CODE]
