"""Tables that grow with the service aren't gathered in the driver for every batch of a stream."""

from __future__ import annotations

import datetime as dt

from tripstar.schemas import TRIP_REQUEST_SCHEMA
from tripstar.session import fresh_folder, stored
from tripstar.streaming import bursts


def _planned(plans: list[str], function):
    """The function, which also notes how its result is joined."""
    def planning(*args):
        out = function(*args)
        plans.append(out._jdf.queryExecution().executedPlan().toString())
        return out
    return planning


def _landed(spark) -> str:
    landing = fresh_folder(spark, "landing")
    for i in range(2):  # made-up requests, the second of which comes twice
        rows = [(n, dt.datetime(2024, 5, 1, n), "a", "b", None, None) for n in (i, 1)]
        spark.createDataFrame(rows, TRIP_REQUEST_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    return landing


def test_bursts_join_addresses_and_counted_requests_by_shuffles(spark, monkeypatch):
    plans: list[str] = []
    monkeypatch.setattr(bursts, "merge_runs", _planned(plans, bursts.merge_runs))
    zones = stored(spark, spark.createDataFrame([("a", 1)], "query string, zone_id int"), "zones")
    got = bursts.stream_request_bursts(spark, _landed(spark), zones, fresh_folder(spark, "bursts"), fresh_folder(spark, "checkpoint"), files_per_batch=1)
    assert sorted(r["requests"] for r in got.collect()) == [1, 1]
    assert len(plans) == 2 and not any("BroadcastHashJoin" in p for p in plans)
