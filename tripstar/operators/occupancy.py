"""How many intervals are open at once, day by day.

Each interval adds one when it begins and takes one away when it ends. These
steps are summed per moment, then per day. Running sums over the days, one row
each, tell how many are open at every midnight, so days are worked through
apart from each other, and an interval of any length counts on each day it spans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_peaks(intervals: DataFrame, begin: str, end: str) -> DataFrame:
    """(date, started, peak, peak_at) for every date on which an interval begins.

    An interval holds from begin up to, but not including, end. peak_at is the
    first moment of the date with the most open intervals, midnight if it starts
    with them. Intervals without an end, or that end no later than they begin,
    are left out.
    """
    real = intervals.where(F.col(begin) < F.col(end))
    date = F.to_date("at")
    steps = real.select(F.explode(F.array(
        F.struct(F.col(begin).alias("at"), F.lit(1).alias("step"), F.lit(1).alias("started")),
        F.struct(F.col(end).alias("at"), F.lit(-1).alias("step"), F.lit(0).alias("started")),
        # Nothing changes at midnight, but the day may start with its peak.
        F.struct(F.to_date(begin).cast("timestamp_ntz").alias("at"), F.lit(0).alias("step"), F.lit(0).alias("started")))).alias("s"))
    moments = steps.groupBy("s.at").agg(F.sum("s.step").alias("step"), F.sum("s.started").alias("started")).withColumn("date", date)
    earlier = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)  # one row per day
    days = moments.groupBy("date").agg(F.sum("step").alias("step"), F.sum("started").alias("started")) \
        .select("date", "started", F.coalesce(F.sum("step").over(earlier), F.lit(0)).alias("at_midnight"))
    so_far = F.sum("step").over(Window.partitionBy("date").orderBy("at"))
    peaks = moments.select("date", F.struct((-so_far).alias("less"), "at").alias("m")) \
        .groupBy("date").agg(F.min("m").alias("m"))
    return days.where("started > 0").join(peaks, "date") \
        .select("date", "started", (F.col("at_midnight") - F.col("m.less")).alias("peak"), F.col("m.at").alias("peak_at"))
