"""Reports over the star schema.

Every report that joins the fact table to a dimension first aggregates the
fact table by the join key (a partial, map-side aggregate), so the join and
the cube's Expand see one row per key instead of one row per trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.functions.keys import route_ends, to_money
from tripstar.operators.cleaning import reject_reason
from tripstar.schemas import MONEY_SUM


def _mean(c: str) -> Column:
    """Mean of the non-NULL values as a double (exact decimal sum over count)."""
    return F.try_divide(F.sum(c).cast("double"), F.count(c))


def _cube_with_total(pre: DataFrame, keys: list[str], measure: str,
                     out_keys: list[str], out_measure: str) -> DataFrame:
    """SUM(measure) over the cube of `keys`; empty input still gives the total row.

    Spark's cube yields no row for empty input. One marker row with NULL
    keys and no amount is added before the cube: it guarantees the grand
    total group, and groups made of the marker alone are dropped, so the
    cube stays a single pass over its input.
    """
    spark = pre.sparkSession
    marker = spark.range(1).select(
        *[F.lit(None).cast(pre.schema[k].dataType).alias(k) for k in keys],
        F.lit(None).cast(pre.schema[measure].dataType).alias(measure),
        F.lit(0).alias("_real"))
    rows = pre.select(*keys, measure, F.lit(1).alias("_real")).unionByName(marker)
    full = (1 << len(keys)) - 1
    cube = (rows.cube(*keys)
                .agg(F.sum(measure).alias("_s"), F.max("_real").alias("_real"),
                     F.grouping_id().alias("_g"))
                .where((F.col("_real") == 1) | (F.col("_g") == full)))
    out = cube.select(*[F.col(k).alias(o) for k, o in zip(keys, out_keys)],
                      F.col("_s").cast(MONEY_SUM).alias(out_measure))
    return out.orderBy(*[F.asc_nulls_last(o) for o in out_keys])


def _with_pickup_month(per_key: DataFrame, datetime_dim: DataFrame | None) -> DataFrame:
    """Rows per datetime_id with pickup_year and pickup_month.

    Without a stored dimension the dates are read from the key, which names
    them, rather than from a dimension built by another pass over the trips.
    """
    if datetime_dim is not None:
        return per_key.join(datetime_dim.select("datetime_id", "pickup_year", "pickup_month"), "datetime_id")
    pickup = F.to_date(F.substring("datetime_id", 1, 10), "yyyy-MM-dd")
    return per_key.withColumns({"pickup_year": F.year(pickup), "pickup_month": F.month(pickup)})


def revenue_cube_by_month(fact: DataFrame, datetime_dim: DataFrame | None = None) -> DataFrame:
    """Revenue over the cube of pickup year and month, NULLs (subtotals) last."""
    joined = _with_pickup_month(fact.groupBy("datetime_id").agg(F.sum("total_amount").alias("amount")), datetime_dim)
    return _cube_with_total(joined, ["pickup_year", "pickup_month"], "amount",
                            ["trip_year", "trip_month"], "total_transaction_amount")


def revenue_cube_by_zone(fact: DataFrame, location_dim: DataFrame) -> DataFrame:
    """Revenue over the cube of pickup borough and pickup zone, NULLs last."""
    per_key = fact.groupBy("location_id").agg(F.sum("total_amount").alias("amount"))
    joined = per_key.join(location_dim.select("location_id", "pickup_borough", "pickup_zone"),
                          "location_id")
    return _cube_with_total(joined, ["pickup_borough", "pickup_zone"], "amount",
                            ["pickup_borough", "pickup_zone"], "total_transaction_amount")


def tips_by_payment_type(fact: DataFrame) -> DataFrame:
    """Trips and mean tip per payment code, busiest first."""
    return (fact.groupBy("payment_type")
                .agg(F.count(F.lit(1)).alias("num_trips"), _mean("tip_amount").alias("avg_tip_amount"))
                .orderBy(F.desc("num_trips"), F.asc("payment_type")))


def tips_by_payment_label(fact: DataFrame, payment_dim: DataFrame) -> DataFrame:
    """The tipping report for every payment code of the dimension, with labels."""
    per_code = fact.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("num_trips"), F.sum("tip_amount").alias("_tips"),
        F.count("tip_amount").alias("_tipped"))
    joined = payment_dim.join(per_code, "payment_type", "left")
    return (joined.select(
                "payment_type", "payment_type_name",
                F.coalesce("num_trips", F.lit(0)).cast("long").alias("num_trips"),
                F.try_divide(F.col("_tips").cast("double"), F.col("_tipped")).alias("avg_tip_amount"))
            .orderBy(F.desc("num_trips"), F.asc("payment_type")))


def revenue_by_borough_month(fact: DataFrame, datetime_dim: DataFrame | None,
                             location_dim: DataFrame) -> DataFrame:
    """Trips and revenue per pickup month and pickup borough."""
    per_key = fact.groupBy("datetime_id", "location_id").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("amount"))
    joined = _with_pickup_month(per_key, datetime_dim) \
        .join(location_dim.select("location_id", "pickup_borough"), "location_id")
    return (joined.groupBy("pickup_year", "pickup_month", "pickup_borough")
                  .agg(F.sum("trips").cast("long").alias("trips"),
                       F.sum("amount").cast(MONEY_SUM).alias("total_transaction_amount")))


def revenue_by_file_month_and_borough(fact: DataFrame, location_dim: DataFrame) -> DataFrame:
    """Trips and revenue per monthly file and pickup borough."""
    per_route = fact.groupBy("source_month", "location_id").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("amount"))
    return (per_route.join(location_dim.select("location_id", "pickup_borough"), "location_id")
                     .groupBy("source_month", "pickup_borough")
                     .agg(F.sum("trips").cast("long").alias("trips"),
                          F.sum("amount").cast(MONEY_SUM).alias("total_amount")))


def month_contents(months: DataFrame, fact: DataFrame, datetime_dim: DataFrame) -> DataFrame:
    """What the tables hold of each listed source_month; facts count if their date pair is there too."""
    per_pair = fact.groupBy("source_month", "datetime_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("total_amount").alias("amount"))
    dates = datetime_dim.select("source_month", "datetime_id", F.col("pickup_date").cast("date").alias("pickup"))
    held = dates.join(per_pair, ["source_month", "datetime_id"], "left").groupBy("source_month").agg(
        F.sum("rows").alias("fact_rows"), F.count(F.lit(1)).alias("datetime_rows"),
        F.min("pickup").alias("first_pickup_date"), F.max("pickup").alias("last_pickup_date"),
        F.sum("amount").cast(MONEY_SUM).alias("total_amount"))
    return months.join(held, "source_month", "left").fillna(0, ["fact_rows", "datetime_rows"])


def monthly_trip_kpis(fact: DataFrame, datetime_dim: DataFrame | None = None) -> DataFrame:
    """Trips, revenue and mean duration, distance and tip per pickup month."""
    per_key = fact.groupBy("datetime_id").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("amount"),
        F.sum("trip_duration_minutes").alias("dur_sum"), F.count("trip_duration_minutes").alias("dur_n"),
        F.sum("trip_distance").alias("dist_sum"), F.count("trip_distance").alias("dist_n"),
        F.sum("tip_amount").alias("tip_sum"), F.count("tip_amount").alias("tip_n"))
    by_month = _with_pickup_month(per_key, datetime_dim).groupBy("pickup_year", "pickup_month").agg(
        F.sum("trips").cast("long").alias("trips"),
        F.sum("amount").cast(MONEY_SUM).alias("total_transaction_amount"),
        *[F.try_divide(F.sum(f"{m}_sum").cast("double"), F.sum(f"{m}_n")).alias(name)
          for m, name in [("dur", "avg_duration_minutes"), ("dist", "avg_distance"),
                          ("tip", "avg_tip_amount")]])
    return by_month


def denormalized_trip_view(fact: DataFrame, datetime_dim: DataFrame, location_dim: DataFrame,
                           code_dims: dict[str, DataFrame]) -> DataFrame:
    """One wide row per fact trip with every dimension's attributes attached.

    The code dimensions hold a few fixed codes and are broadcast. The other two
    are joined with no hint: stored ones have a known size and are broadcast
    while that is small; others are measured after the facts have been shuffled.
    """
    out = (fact.join(datetime_dim.drop("source_month"), "datetime_id", "left")
               .join(location_dim, "location_id", "left")
               .join(F.broadcast(code_dims["vendor_dim"]), "vendor_id", "left")
               .join(F.broadcast(code_dims["ratecode_dim"]), "ratecode_id", "left")
               .join(F.broadcast(code_dims["payment_dim"]), "payment_type", "left")
               .join(F.broadcast(code_dims["trip_dim"]), "trip_type", "left"))
    cols = list(fact.columns) + [c for c in datetime_dim.columns if c not in fact.columns] \
        + [c for c in location_dim.columns if c not in fact.columns] \
        + ["vendor_name", "ratecode", "payment_type_name", "trip_type_name"]
    return out.select(*cols)


def duration_anomalies(fact: DataFrame) -> DataFrame:
    """Per month: trips and those with negative, zero or missing duration."""
    d = F.col("trip_duration_minutes")
    return fact.groupBy("source_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(d < 0, 1)).alias("negative_duration"),
        F.count(F.when(d == 0, 1)).alias("zero_duration"),
        F.count(F.when(d.isNull(), 1)).alias("missing_duration"))


def pickup_zone_demand(fact: DataFrame) -> DataFrame:
    """Trips, revenue and share of the month per pickup zone and month."""
    pickup, _ = route_ends("location_id")
    per_zone = fact.groupBy("source_month", pickup.alias("pickup_location_id")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").cast(MONEY_SUM).alias("total_amount"))
    per_month = per_zone.groupBy("source_month").agg(F.sum("trips").alias("_month_trips"))
    return (per_zone.join(per_month, "source_month")
                    .select("source_month", "pickup_location_id", "trips", "total_amount",
                            (F.col("trips") / F.col("_month_trips")).alias("share")))


def approx_distinct_routes_by_month(fact: DataFrame, rsd: float | None = None) -> DataFrame:
    """Per month: trips and the number of distinct directed routes travelled.

    Routes are ordered zone pairs, a domain bounded by the zone lookup
    (N x N), so (month, route) pairs deduplicate map-side into a small
    shuffle and the count is exact at no more cost than a sketch. Pass `rsd`
    to use a HyperLogLog++ sketch instead (for unbounded key domains).
    """
    if rsd is not None:
        return fact.groupBy("source_month").agg(
            F.count(F.lit(1)).alias("trips"),
            F.approx_count_distinct("location_id", rsd).alias("distinct_routes"))
    per_route = fact.groupBy("source_month", "location_id").agg(F.count(F.lit(1)).alias("n"))
    return per_route.groupBy("source_month").agg(
        F.sum("n").cast("long").alias("trips"),
        F.count("location_id").alias("distinct_routes"))


def pickup_hour_profile(fact: DataFrame) -> DataFrame:
    """Trips, mean duration and mean price per pickup weekday (ISO, Monday 1) and hour.

    Shows how the time of a request moves duration and price, the signal the
    trip estimator's hour level uses. At most 7 x 24 groups, each aggregated
    map-side first, so the shuffle stays tiny whatever the fact size.
    """
    pickup_date = F.to_date(F.substring("datetime_id", 1, 10), "yyyy-MM-dd")
    hour = F.substring("pickup_time", 1, 2).try_cast("int")
    return (fact.groupBy((F.weekday(pickup_date) + 1).alias("pickup_weekday"),
                         hour.alias("pickup_hour"))
                .agg(F.count(F.lit(1)).alias("trips"),
                     _mean("trip_duration_minutes").alias("avg_duration_minutes"),
                     _mean("total_amount").alias("avg_price")))


def zone_fleet_balance(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips starting and ending per zone, ISO weekday and hour; where more end than start, cabs gather.

    Every trip is a pickup, and a drop-off if its drop-off time is known, also
    when that lies in a later month. One pass over the facts counts both; the
    zone's names join the counts.
    """
    pickup, dropoff = route_ends("location_id")

    def event(zone: Column, date_start: int, time: str, is_dropoff: int) -> Column:
        day = F.try_to_date(F.substring("datetime_id", date_start, 10), "yyyy-MM-dd")
        return F.struct(zone.alias("location_id"), (F.weekday(day) + 1).alias("weekday"),
                        F.substring(time, 1, 2).try_cast("int").alias("hour"), F.lit(is_dropoff).alias("is_dropoff"))

    events = fact.select(F.explode(F.array(event(pickup, 1, "pickup_time", 0), event(dropoff, 12, "dropoff_time", 1)))
                         .alias("e")).select("e.*").where("is_dropoff = 0 OR hour IS NOT NULL")
    counts = events.groupBy("location_id", "weekday", "hour").agg(
        F.count_if(F.col("is_dropoff") == 0).alias("pickups"), F.count_if(F.col("is_dropoff") == 1).alias("dropoffs"))
    names = zones.select(F.col("LocationID").alias("location_id"), F.col("Zone").alias("zone"),
                         F.col("Borough").alias("borough"))
    return counts.join(names, "location_id", "left").select(
        "location_id", "weekday", "hour", "zone", "borough", "pickups", "dropoffs",
        (F.col("dropoffs") - F.col("pickups")).alias("net_arrivals"))


def revenue_with_margins(sampled: DataFrame, month_counts: DataFrame) -> DataFrame:
    """Full revenue per month, year and overall as the half sample suggests, with a 95% margin of error.

    month_counts holds raw_rows and rows_kept per source_month. A month's sample
    is drawn without putting records back, hence the correction by the share
    that it holds. Records that cleaning removes count as an amount of 0.
    """
    loaded = F.when(reject_reason().isNull(), to_money("total_amount").cast("double"))
    months = sampled.where("source_month IS NOT NULL").select("source_month", F.coalesce(loaded, F.lit(0.0)).alias("amount")) \
        .groupBy("source_month").agg(F.sum("amount").alias("total"), F.var_samp("amount").alias("variance")) \
        .join(month_counts, "source_month")
    raw, kept = F.col("raw_rows"), F.col("rows_kept")
    months = months.select(
        F.year("source_month").alias("trip_year"), F.month("source_month").alias("trip_month"),
        (raw / kept * F.col("total")).alias("estimated_total"),
        (raw * raw * (1 - kept / raw) * F.coalesce(F.when(kept > 1, F.col("variance")), F.lit(0.0)) / kept).alias("error_squared"))
    levels = months.rollup("trip_year", "trip_month").agg(
        F.sum("estimated_total").alias("estimated_total"), F.sqrt(F.sum("error_squared")).alias("standard_error"))
    margin = 1.96 * F.col("standard_error")
    return levels.select("*", (F.col("estimated_total") - margin).alias("low"), (F.col("estimated_total") + margin).alias("high")) \
        .orderBy(F.asc_nulls_last("trip_year"), F.asc_nulls_last("trip_month"))
