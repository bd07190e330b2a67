"""Loads run as compiled code: Java only interprets a method of more than 8,000 bytes, which is many times slower."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tests.helpers import trip, write_trips
from tripstar.functions.dates import duration_minutes_exact
from tripstar.plans.star_build import StarFromFiles

LARGEST_COMPILED = 8000


def test_fact_rows_are_made_by_methods_that_java_compiles(spark, tmp_path):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    months = [dt.date(2015 + i // 12, i % 12 + 1, 1) for i in range(40)]
    path = write_trips(spark, [trip(i, "2015-02") for i in range(4)] + [trip(9, "2016-03")], str(tmp_path / "trips"))
    for listed in (None, months[:5], months):
        fact = StarFromFiles(spark, path, None, months[0], months[-1], months=listed).fact
        spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan has no code before it runs
        try:
            stages = fact._jdf.queryExecution().debug().codegenToSeq()
        finally:
            spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        assert max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.length())) <= LARGEST_COMPILED
        assert fact.count() == (2 if listed == months[:5] else 3)


def test_durations_are_rounded_half_up_without_dividing_decimals(spark):
    start = dt.datetime(2019, 3, 1, 8)
    micros = [0, 29, 30, 90, -29, -30, -90, 61_000_000, None]
    ends = [(start, None if m is None else start + dt.timedelta(microseconds=m)) for m in micros]
    rows = spark.createDataFrame(ends, "start timestamp_ntz, end timestamp_ntz").select(
        duration_minutes_exact("start", "end").alias("minutes"))
    expected = ["0", "0", "0.000001", "0.000002", "0", "-0.000001", "-0.000002", "1.016667", None]
    assert [r["minutes"] for r in rows.collect()] == [None if e is None else Decimal(e) for e in expected]
    assert " / " not in rows._jdf.queryExecution().optimizedPlan().toString()  # such a division is many times slower
