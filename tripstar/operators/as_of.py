"""As-of join: for each event, the latest fact of its key that was known by then.

Events and facts of a key are put in one order of time and the last fact is
carried along, so no event is paired with facts that it doesn't get. A key may
hold a large part of all events. Therefore time is cut into hours: an hour of a
key is sorted by itself, and only the last fact of each hour is carried on to
the later ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_known(events: DataFrame, facts: DataFrame, key: str, event_time: str, fact_time: str,
                 tie_breaker: str, fact_col: str = "fact") -> DataFrame:
    """Every event with a struct of the latest fact at or before its time, NULL if there is none.

    Both have the column key; the struct holds all other columns of facts. Of
    facts with the same time, the one with the highest tie_breaker is taken.
    Events without a key or a time get NULL.
    """
    columns = [c for c in facts.columns if c != key]
    fact, event = F.struct(*columns), F.struct(*events.columns)
    hour = lambda time: F.date_trunc("hour", F.col(time).cast("timestamp_ntz"))
    told = facts.where(F.col(key).isNotNull() & F.col(fact_time).isNotNull()).select(
        F.col(key).alias("_key"), hour(fact_time).alias("_hour"), F.col(fact_time).alias("_time"),
        F.col(tie_breaker).alias("_tie"), fact.alias("_fact"))
    asked = events.where(F.col(key).isNotNull() & F.col(event_time).isNotNull()).select(
        F.col(key).alias("_key"), hour(event_time).alias("_hour"), F.col(event_time).alias("_time"), event.alias("_event"))

    so_far = Window.partitionBy("_key", "_hour").orderBy("_time", F.col("_event").isNotNull(), "_tie") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same_hour = told.unionByName(asked, allowMissingColumns=True) \
        .withColumn("_known", F.last("_fact", ignorenulls=True).over(so_far)).where("_event IS NOT NULL")

    hours = told.groupBy("_key", "_hour").agg(F.max_by("_fact", F.struct("_time", "_tie")).alias("_last")) \
        .unionByName(asked.select("_key", "_hour").distinct(), allowMissingColumns=True)
    earlier = Window.partitionBy("_key").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.groupBy("_key", "_hour").agg(F.first("_last", ignorenulls=True).alias("_last")) \
        .withColumn("_carried", F.last("_last", ignorenulls=True).over(earlier))
    found = same_hour.join(hours.select("_key", "_hour", "_carried"), ["_key", "_hour"]) \
        .select("_event.*", F.coalesce("_known", "_carried").alias(fact_col))
    without = events.where(F.col(key).isNull() | F.col(event_time).isNull())
    return found.unionByName(without.withColumn(fact_col, F.lit(None).cast(found.schema[fact_col].dataType)))
