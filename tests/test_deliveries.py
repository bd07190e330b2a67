"""Changed records between two small deliveries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripstar.operators.deliveries import changed_records

MARCH, APRIL = dt.date(2020, 3, 1), dt.date(2020, 4, 1)
SCHEMA = "row_key long, fee double, flag string, source_month date"


def test_added_removed_and_changed_records(spark):
    same = [(i, float(i), "N", APRIL) for i in range(50)] + [(90, float("nan"), None, MARCH), (91, 1.0, "Y", None)]
    old = [(100, 1.0, "N", MARCH), (101, None, "N", MARCH), (102, 1.0, "N", MARCH), (102, 1.0, "N", MARCH), (103, 2.0, "N", None)]
    new = [(101, 1.0, None, MARCH), (102, 1.0, "N", MARCH), (103, 3.0, "N", None), (104, None, None, APRIL)]
    table = lambda rows: spark.createDataFrame(rows, SCHEMA)
    got = changed_records(spark, table(same + old), table(new + same[::-1]).repartition(3))
    assert sorted(map(tuple, got.collect())) == [
        (100, MARCH, 1, 0, []), (101, MARCH, 1, 1, ["fee", "flag"]), (102, MARCH, 2, 1, []),
        (103, None, 1, 1, ["fee"]), (104, APRIL, 0, 1, [])]
    assert changed_records(spark, table(same), table(same[::-1]).repartition(5)).isEmpty()
    assert changed_records(spark, table([]), table(same)).count() == len(same)


def test_records_are_read_again_only_in_months_that_differ(spark):
    table = lambda fee: spark.createDataFrame([(1, fee, "N", MARCH), (2, 1.0, "N", APRIL)], SCHEMA)
    asked = []

    def in_months(months):
        asked.append(months)
        return F.col("source_month").isin(*months)

    assert [r["row_key"] for r in changed_records(spark, table(1.0), table(2.0), in_months=in_months).collect()] == [1]
    assert asked and all(months == [MARCH] for months in asked)
