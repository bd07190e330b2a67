"""The trip estimator: exact counts, held-out error and complete predictions."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tests.helpers import trips_alone
from tripstar import jobs
from tripstar.plans import model
from tripstar.session import fresh_folder


def test_estimator_beats_route_mean_and_predicts_every_known_request(spark, sf001):
    path = fresh_folder(spark, "model")
    metrics = {r["target"]: r for r in jobs.learn_trip_estimator(spark, sf001, path).collect()}
    fact = jobs.build_trip_fact(spark, sf001)
    train = fact.where(F.col("source_month") < F.lit("2023-01-01").cast("date"))
    assert metrics["duration"]["train_rows"] == train.where(
        F.col("trip_duration_minutes").isNotNull()).count()
    for m in metrics.values():
        assert m["mae_model"] <= m["mae_baseline"]
    preds = jobs.predict_trip_estimates(spark, sf001, path).collect()
    known = jobs.estimate_trips(spark, sf001).where(F.col("status").isin("ok", "no_history"))
    assert len(preds) == known.count() > 0
    assert all(r["predicted_duration_minutes"] is not None
               and math.isfinite(r["predicted_duration_minutes"])
               and r["predicted_price"] is not None for r in preds)


def test_predictions_without_a_saved_estimator_learn_one_first(spark, sf0001):
    path = fresh_folder(spark, "model")
    preds = jobs.predict_trip_estimates(spark, sf0001, path).collect()
    known = jobs.estimate_trips(spark, sf0001).where(F.col("status").isin("ok", "no_history"))
    assert len(preds) == known.count() > 0
    assert all(r["predicted_duration_minutes"] is not None and r["predicted_price"] is not None for r in preds)
    assert model.is_saved(spark, path)


def test_learning_leaves_the_trips_for_the_route_averages(spark, tmp_path):
    preds = jobs.predict_trip_estimates(spark, trips_alone(spark, str(tmp_path)), fresh_folder(spark, "model"))
    assert not any("green_trips" in file for file in preds.inputFiles())  # read once, before learning
