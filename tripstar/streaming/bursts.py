"""Bursts of trip requests: runs in one zone without a longer pause, found as requests arrive.

Each batch merges its requests into the bursts that are still open. What a batch
leaves open, with the numbers of the requests counted lately, is stored under the
batch's number and read by the next one; a repeated batch starts from the same
state and replaces what it had written. Bursts too old for any late request to
join are written once and not read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstar.functions.text import normalize_address
from tripstar.plans.estimates import distinct_requests
from tripstar.schemas import TRIP_REQUEST_SCHEMA

BURSTS = "pickup_location_id int, started_at timestamp_ntz, ended_at timestamp_ntz, requests long"
COUNTED = "request_id long, submitted_at timestamp_ntz"


def merge_runs(runs: DataFrame, pause: dt.timedelta) -> DataFrame:
    """Runs (pickup_location_id, started_at, ended_at, requests) joined where at most `pause` lies between them.

    Runs that start within the same stretch of that length are joined first, in
    partial aggregates, so a zone with very many requests has few rows to put in order.
    """
    seconds = int(pause.total_seconds())
    total = [F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("requests").alias("requests")]
    stretch = F.floor(F.timestamp_diff("SECOND", F.lit(dt.datetime(2000, 1, 1)).cast("timestamp_ntz"), F.date_trunc("second", "started_at")
                                       .cast("timestamp_ntz")) / max(1, seconds))
    near = runs.groupBy("pickup_location_id", stretch.alias("stretch")).agg(*total)
    in_order = Window.partitionBy("pickup_location_id").orderBy("started_at", "stretch")
    latest = F.max("ended_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("started_at") <= latest + F.lit(pause), 0).otherwise(1)
    return near.withColumn("begins", begins).withColumn("burst", F.sum("begins").over(in_order)) \
        .groupBy("pickup_location_id", "burst").agg(*total).drop("burst")


def stream_request_bursts(spark: SparkSession, landing: str, zones_by_query: DataFrame, sink: str, checkpoint: str,
                          pause: dt.timedelta = dt.timedelta(minutes=30), latest: dt.timedelta = dt.timedelta(days=1),
                          files_per_batch: int | None = None) -> DataFrame:
    """Every burst of the requests that have arrived, those still open included.

    A request logged twice counts once. Requests up to `latest` behind the
    newest one join their burst, and may join two; later ones may start a burst
    of their own. zones_by_query is read for every batch: pass a stored table.
    It and the numbers counted lately are joined by shuffles, as they may be large.
    """
    reader = spark.readStream.schema(TRIP_REQUEST_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    zones = zones_by_query.where("zone_id IS NOT NULL").select("query", F.col("zone_id").cast("int").alias("pickup_location_id")).hint("merge")

    def left_by(epoch: int, table: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{sink}/{table}/batch={epoch}") if epoch >= 0 else spark.createDataFrame([], schema)

    def merge(batch: DataFrame, epoch: int) -> None:
        counted = left_by(epoch - 1, "counted", COUNTED)
        new = distinct_requests(batch.withColumn("query", normalize_address("pickup_address"))).join(zones, "query") \
            .join(counted.select("request_id").hint("merge"), "request_id", "left_anti").select("request_id", "submitted_at", "pickup_location_id")
        runs = new.select("pickup_location_id", F.col("submitted_at").alias("started_at"), F.col("submitted_at").alias("ended_at"),
                          F.lit(1).cast("long").alias("requests"))
        merged_path = f"{sink}/merged/batch={epoch}"
        merge_runs(left_by(epoch - 1, "open", BURSTS).unionByName(runs), pause).write.mode("overwrite").parquet(merged_path)
        merged = spark.read.schema(BURSTS).parquet(merged_path)
        newest = merged.agg(F.max("ended_at")).first()[0] or dt.datetime(1, 1, 3)
        is_open = F.col("ended_at") >= F.lit(newest - latest - pause).cast("timestamp_ntz")
        merged.where(~is_open).write.mode("overwrite").parquet(f"{sink}/closed/batch={epoch}")
        counted.unionByName(new.select("request_id", "submitted_at")) \
            .where(F.col("submitted_at") >= F.lit(newest - latest).cast("timestamp_ntz")) \
            .write.mode("overwrite").parquet(f"{sink}/counted/batch={epoch}")
        merged.where(is_open).write.mode("overwrite").parquet(f"{sink}/open/batch={epoch}")

    query = (reader.parquet(landing).writeStream.foreachBatch(merge)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    closed = spark.read.schema(f"{BURSTS}, batch int").parquet(f"{sink}/closed")
    batches = [int(f.split("/batch=")[1].split("/")[0]) for f in spark.read.schema(BURSTS).parquet(f"{sink}/open").inputFiles()]
    return closed.drop("batch").unionByName(left_by(max(batches), "open", BURSTS))
