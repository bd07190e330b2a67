"""A trip estimator learned from the fact table, to beat the route average.

The route average minimises squared error, but trip durations and prices
are skewed (meters left running, refunds) and estimates are judged by
absolute error, which the median minimises. The model is a hierarchy of
statistics tables, from the most to the least specific combination of
request-time features:

    route_hour  (pickup zone, drop-off zone, pickup hour)
    route       (pickup zone, drop-off zone)
    pair        (unordered zone pair)
    pickup      (pickup zone)
    all         (every trip)

Each table holds, per target, the median (percentile_approx, a mergeable
sketch aggregated map-side), the mean and the row count. A configuration
names the statistic, the levels tried in order and the support a level
needs (`min_rows`). The configuration of each target is chosen on the last
three years of the training rows, each scored with tables fitted on the
years before it; the tables are then refitted on all training rows. The pooled route mean is one
of the candidates, so validation falls back to it when medians do not help.
All tables are bounded by zone pairs x hours and saved as Parquet.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.functions.keys import route_ends

TARGETS = {"duration": "trip_duration_minutes", "price": "total_amount"}
LEVEL_KEYS = {
    "route_hour": ["pickup_id", "dropoff_id", "hour"],
    "route": ["pickup_id", "dropoff_id"],
    "pair": ["zone_a", "zone_b"],
    "pickup": ["pickup_id"],
    "all": [],
}
# (statistic, levels in order, min_rows) candidates; the first is the pooled route mean.
CANDIDATES = [("mean", ["pair", "all"], 1)] + [
    ("median", levels, m)
    for levels in (["route_hour", "route", "pair", "pickup", "all"],
                   ["route", "pair", "pickup", "all"],
                   ["pair", "pickup", "all"],
                   ["pickup", "all"])
    for m in (1, 3, 10, 30)]
ACCURACY = 10_000
# Calendar years, counted back from the last training month, that validate candidates.
VALIDATION_YEARS = 3


def fact_features(fact: DataFrame, kept: Sequence[str] = ()) -> DataFrame:
    """Request-time features and the two targets of fact rows, with the fact columns `kept`."""
    p, d = route_ends("location_id")
    hour = F.substring("pickup_time", 1, 2).try_cast("int")
    return fact.select(
        p.alias("pickup_id"), d.alias("dropoff_id"),
        F.least(p, d).alias("zone_a"), F.greatest(p, d).alias("zone_b"),
        hour.alias("hour"), "source_month",
        *[F.col(c).cast("double").alias(t) for t, c in TARGETS.items()], *kept)


def request_features(estimates: DataFrame) -> DataFrame:
    """Features of estimated requests whose two zones are known."""
    p, d = F.col("pickup_location_id"), F.col("dropoff_location_id")
    return estimates.select(
        "request_id", "pickup_location_id", "dropoff_location_id",
        p.alias("pickup_id"), d.alias("dropoff_id"),
        F.least(p, d).alias("zone_a"), F.greatest(p, d).alias("zone_b"),
        F.floor("pickup_hours").cast("int").alias("hour"))


def level_tables(train: DataFrame) -> dict[str, DataFrame]:
    """Median, mean and count of each target per level key."""
    aggs = []
    for t in TARGETS:
        aggs += [F.percentile_approx(t, 0.5, ACCURACY).alias(f"{t}_median"),
                 F.avg(t).alias(f"{t}_mean"), F.count(t).alias(f"{t}_n")]
    return {name: (train.groupBy(*keys).agg(*aggs) if keys else train.agg(*aggs))
            for name, keys in LEVEL_KEYS.items()}


def with_levels(rows: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Attach every level's statistics to each row (left joins on the level keys).

    Keyed tables are bounded by zone pairs x hours: adaptive execution
    broadcasts them once measured small. The overall table is one row.
    """
    out = rows
    for name, keys in LEVEL_KEYS.items():
        table = tables[name]
        renamed = table.select(*keys, *[F.col(c).alias(f"{name}__{c}")
                                        for c in table.columns if c not in keys])
        out = out.join(renamed, keys, "left") if keys else out.crossJoin(F.broadcast(renamed))
    return out


def candidate_prediction(target: str, stat: str, levels: list[str], min_rows: int) -> Column:
    """The prediction of one configuration from the attached level statistics."""
    return F.coalesce(*[F.when(F.col(f"{lv}__{target}_n") >= (min_rows if LEVEL_KEYS[lv] else 1),
                               F.col(f"{lv}__{target}_{stat}")) for lv in levels])


def choose_configuration(train: DataFrame, folds: int = VALIDATION_YEARS) -> dict[str, tuple]:
    """Per target, the candidate with the least absolute error over yearly folds.

    Fold k validates on the k-th last calendar year of the training rows
    with tables fitted on the years before it, so no row is ever scored by
    tables that saw it or later trips. Errors are summed over all folds,
    which keeps one small year from deciding alone.
    """
    last = train.agg(F.max("source_month").alias("m")).first()["m"]
    if last is None:
        return {t: CANDIDATES[1] for t in TARGETS}
    totals = {t: [0.0] * len(CANDIDATES) for t in TARGETS}
    scored_any = False
    month = F.col("source_month")
    for k in range(folds):
        start = last.replace(year=last.year - k, month=1, day=1)
        end = start.replace(year=start.year + 1)
        fit_rows = train.where(month < F.lit(start))
        valid = train.where((month >= F.lit(start)) & (month < F.lit(end)))
        if fit_rows.limit(1).count() == 0:
            break
        errors = with_levels(valid, level_tables(fit_rows)).agg(*[
            F.sum(F.abs(F.col(t) - candidate_prediction(t, *c))).alias(f"{t}__{i}")
            for t in TARGETS for i, c in enumerate(CANDIDATES)]).first()
        for t in TARGETS:
            for i in range(len(CANDIDATES)):
                totals[t][i] += errors[f"{t}__{i}"] or 0.0
        scored_any = True
    if not scored_any:
        return {t: CANDIDATES[1] for t in TARGETS}
    return {t: CANDIDATES[min(range(len(CANDIDATES)), key=lambda i: (totals[t][i], i))]
            for t in TARGETS}


def fit(train: DataFrame, model_path: str) -> None:
    """Choose each target's configuration, then save tables fitted on all training rows."""
    spark = train.sparkSession
    chosen = choose_configuration(train)
    for name, table in level_tables(train).items():
        table.write.mode("overwrite").parquet(f"{model_path}/{name}")
    spark.createDataFrame([(t, stat, ",".join(levels), m) for t, (stat, levels, m) in chosen.items()],
                          "target string, stat string, levels string, min_rows int") \
        .coalesce(1).write.mode("overwrite").parquet(f"{model_path}/configuration")


def predict(spark: SparkSession, features: DataFrame, model_path: str) -> DataFrame:
    """Add predicted_<target> columns from the saved tables and configuration."""
    config = {r["target"]: (r["stat"], r["levels"].split(","), r["min_rows"])
              for r in spark.read.parquet(f"{model_path}/configuration").collect()}
    tables = {name: spark.read.parquet(f"{model_path}/{name}") for name in LEVEL_KEYS}
    out = with_levels(features, tables)
    for t in TARGETS:
        out = out.withColumn(f"predicted_{t}", candidate_prediction(t, *config[t]))
    return out.select(*features.columns, *[f"predicted_{t}" for t in TARGETS])


def route_mean_baseline(train: DataFrame, rows: DataFrame) -> DataFrame:
    """Add baseline_<target>: the pooled route mean of training rows, else the training mean."""
    means = train.groupBy("zone_a", "zone_b").agg(
        *[F.avg(t).alias(f"{t}_route_mean") for t in TARGETS])
    overall = train.agg(*[F.avg(t).alias(f"{t}_mean") for t in TARGETS])
    out = rows.join(means, ["zone_a", "zone_b"], "left").crossJoin(F.broadcast(overall))
    for t in TARGETS:
        out = out.withColumn(f"baseline_{t}", F.coalesce(f"{t}_route_mean", f"{t}_mean"))
    return out


def is_saved(spark: SparkSession, model_path: str) -> bool:
    """Whether a whole model lies at the path; its configuration is written last."""
    try:
        return not spark.read.parquet(f"{model_path}/configuration").isEmpty()
    except AnalysisException:
        return False


def split(features: DataFrame, eval_from: str = "2023-01-01",
          eval_until: str = "2024-01-01") -> tuple[DataFrame, DataFrame]:
    """Training rows before eval_from and evaluation rows in [eval_from, eval_until)."""
    month = F.col("source_month")
    return (features.where(month < F.lit(eval_from).cast("date")),
            features.where((month >= F.lit(eval_from).cast("date"))
                        & (month < F.lit(eval_until).cast("date"))))


def learn_and_evaluate(spark: SparkSession, features: DataFrame, model_path: str) -> DataFrame:
    """Train on months before 2023, save the model, and compare MAE with the route mean on 2023.

    features come from `fact_features` and are read many times: pass a stored table.
    """
    train, held_out = split(features)
    fit(train, model_path)
    scored = route_mean_baseline(train, predict(spark, held_out, model_path))
    rows = []
    for t in TARGETS:
        y = F.col(t)
        rows.append(scored.where(y.isNotNull()).agg(
            F.lit(t).alias("target"),
            F.count(F.lit(1)).alias("eval_rows"),
            F.avg(F.abs(y - F.col(f"predicted_{t}"))).alias("mae_model"),
            F.avg(F.abs(y - F.col(f"baseline_{t}"))).alias("mae_baseline")))
    evals = reduce(lambda a, b: a.unionByName(b), rows)
    counts = reduce(lambda a, b: a.unionByName(b), [
        train.agg(F.lit(t).alias("target"), F.count(t).alias("train_rows")) for t in TARGETS])
    return counts.join(evals, "target").select("target", "train_rows", "eval_rows",
                                               "mae_model", "mae_baseline")
