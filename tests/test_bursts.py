"""Bursts of made-up requests, whatever the batches in which they arrive."""

from __future__ import annotations

import datetime as dt
import random

from tripstar.schemas import TRIP_REQUEST_SCHEMA
from tripstar.session import fresh_folder
from tripstar.streaming.bursts import stream_request_bursts

START, PAUSE = dt.datetime(2024, 5, 1), dt.timedelta(minutes=30)


def runs_of(requests, zones):
    """Bursts found by going through all requests in order."""
    found = []
    for zone in sorted({z for z in zones.values() if z}):
        times = sorted(t for _, t, address in set(requests) if zones.get(address) == zone)
        for t in times:
            if found and found[-1][0] == zone and t - found[-1][2] <= PAUSE:
                found[-1][2:] = [t, found[-1][3] + 1]
            else:
                found.append([zone, t, t, 1])
    return sorted(map(tuple, found))


def test_bursts_do_not_depend_on_batches_or_restarts(spark):
    rng = random.Random(8)
    zones = {"a": 1, "b": 2, "sea": None}
    requests = [(i, START + dt.timedelta(minutes=10 * rng.randint(0, 900), seconds=rng.choice([0, 0, 1])), rng.choice(["a", "a", "b", "sea", "?"]))
                for i in range(500)]
    requests += [(500, START, "a"), (501, START + PAUSE, "a"), (502, START + 2 * PAUSE + dt.timedelta(microseconds=1), "a")]
    # Arrival up to a day late, and some logged twice.
    arrived = sorted(requests + rng.sample(requests, 60), key=lambda r: r[1] + dt.timedelta(hours=rng.randint(0, 11)))
    table = spark.createDataFrame([(q, z is not None, z) for q, z in zones.items()], "query string, in_zone boolean, zone_id int")
    landing, sink, checkpoint = (fresh_folder(spark, k) for k in ("landing", "bursts", "checkpoint"))
    for half in (arrived[:300], arrived[300:]):
        for i in range(0, len(half), 100):
            rows = [(r, t, a, None, None, None) for r, t, a in half[i:i + 100]]
            spark.createDataFrame(rows, TRIP_REQUEST_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        got = stream_request_bursts(spark, landing, table, sink, checkpoint, files_per_batch=1)
    assert sorted(map(tuple, got.collect())) == runs_of(requests, zones)
    again = stream_request_bursts(spark, landing, table, sink, checkpoint)
    assert again.count() == got.count()
