"""Whole-table jobs: each takes a session and the folder holding the input tables.

The folder holds one Parquet table per input: green_trips, zone_lookup,
zone_shapes, geocode_responses and trip_requests. Every job reads whole
tables (no row caps or subsets) and returns a lazy DataFrame; jobs that
load a warehouse write it under the session's checkpoint folder, in a new
sub-folder per run.
"""

from __future__ import annotations

from hashlib import md5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.operators import borders, cleaning, drift, nearest, occupancy, quality, routes, sampling, spatial
from tripstar.operators.address_matching import match_misspelt
from tripstar.operators.geocoding import (GeocodeCache, geocode_addresses as _geocode_addresses,
                                          merge_geocode_cache, parse_geocode_responses as _parse,
                                          request_addresses)
from tripstar.operators.simplify import simplify_boundaries
from tripstar.plans import demand, estimates, every_request, model, new_routes, reports
from tripstar.plans.route_history import RouteHistory
from tripstar.plans.star_build import StarFromFiles
from tripstar.plans.warehouse import Warehouse, load_audit, missing_months
from tripstar.session import fresh_folder, scratch_root, stored
from tripstar.sources import (read_geocode_responses, read_trip_requests, read_zone_shapes,
                              scan_trip_months as _scan_trip_months, scan_zone_lookup as _scan_zone_lookup,
                              zone_rings_from)

DEFAULT_START = "2015-01"
DEFAULT_END = "2023-12"


def table_path(data_dir: str, name: str) -> str:
    """Path of an input table in the data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def star(spark: SparkSession, data_dir: str, start=None, end=None) -> StarFromFiles:
    """The load transform over the folder's trip files and zone lookup."""
    return StarFromFiles(spark, table_path(data_dir, "green_trips"),
                         table_path(data_dir, "zone_lookup"), start, end)


def _rings(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_rings_from(read_zone_shapes(spark, table_path(data_dir, "zone_shapes")))


def _cache(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = _parse(read_geocode_responses(spark, table_path(data_dir, "geocode_responses")))
    return merge_geocode_cache(None, parsed)


# ---- sources and the load transform ----

def scan_trip_months(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                     end=DEFAULT_END) -> DataFrame:
    """Raw records of the month range with their file month."""
    return _scan_trip_months(spark, table_path(data_dir, "green_trips"), start, end)


def month_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records per monthly file and the half-sample sizes."""
    return sampling.month_row_counts(star(spark, data_dir).raw)


def sample_half_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repeatable half sample of every month."""
    return star(spark, data_dir).sampled


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips of every month."""
    return star(spark, data_dir).clean


def quarantine_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sampled records that cleaning rejects, with the reason, to a quarantine table."""
    return Warehouse(spark, fresh_folder(spark, "warehouse"), table_path(data_dir, "green_trips")).write_quarantine()


def code_conformance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw code values of the kept records and the codes they became."""
    return cleaning.code_conformance(star(spark, data_dir).sampled)


def build_trip_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact rows of every month."""
    return star(spark, data_dir).fact


def build_datetime_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date-pair dimension of every month."""
    return star(spark, data_dir).datetime_dim


def scan_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup with missing-value tokens as NULL."""
    return _scan_zone_lookup(spark, table_path(data_dir, "zone_lookup"))


def build_location_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The route dimension: every ordered pair of lookup zones."""
    return star(spark, data_dir).location_dim


def repeated_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records delivered more than once or re-sent under a new number."""
    return quality.repeated_raw_trips(star(spark, data_dir).raw)


def missing_source_months(spark: SparkSession, data_dir: str, start="2014-11",
                          end="2024-02") -> DataFrame:
    """Months of the range without any trip record."""
    return missing_months(star(spark, data_dir).raw, start, end)


def load_audit_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw record of every month accounted for through sampling and cleaning."""
    return load_audit(star(spark, data_dir))


def month_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each numeric column's values moved from one monthly file to the next."""
    return drift.month_drift(star(spark, data_dir).raw)


# ---- integrity checks ----

def _all_dims(s: StarFromFiles) -> dict[str, DataFrame]:
    return {"location_dim": s.location_dim, "datetime_dim": s.datetime_dim, **s.code_dims}


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL or repeated keys of the six dimensions."""
    return quality.key_violations(_all_dims(star(spark, data_dir)))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact keys without a dimension row."""
    s = star(spark, data_dir)
    return quality.orphan_keys(s.fact, _all_dims(s))


def length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text over 255 characters in the route dimension and the fact flags."""
    s = star(spark, data_dir)
    return quality.length_violations({"location_dim": s.location_dim, "trip_fact": s.fact})


def load_gate_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All integrity checks of a load, one row per check and table."""
    s = star(spark, data_dir)
    dims = _all_dims(s)
    return quality.load_gate_checks(
        quality.key_violations(dims), quality.orphan_keys(s.fact, dims),
        quality.length_violations({"location_dim": s.location_dim, "trip_fact": s.fact}))


# ---- reports ----

def revenue_cube_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue over the cube of pickup year and month."""
    return reports.revenue_cube_by_month(star(spark, data_dir).fact)


def revenue_cube_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue over the cube of pickup borough and zone."""
    s = star(spark, data_dir)
    return reports.revenue_cube_by_zone(s.fact, s.location_dim)


def tips_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean tip per payment code."""
    return reports.tips_by_payment_type(star(spark, data_dir).fact)


def tips_by_payment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tipping report with labels for every payment code."""
    s = star(spark, data_dir)
    return reports.tips_by_payment_label(s.fact, s.code_dims["payment_dim"])


def revenue_by_borough_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per pickup month and borough."""
    s = star(spark, data_dir)
    return reports.revenue_by_borough_month(s.fact, None, s.location_dim)


def denormalized_trip_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact row with all dimension attributes.

    The two larger dimensions are written first. Their file sizes are then known
    when the joins are planned, so small ones are broadcast and no fact is shuffled.
    """
    s = star(spark, data_dir)
    return reports.denormalized_trip_view(s.fact, stored(spark, s.datetime_dim, "datetime-dim"),
                                          stored(spark, s.location_dim, "location-dim"), s.code_dims)


def monthly_trip_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips, revenue and mean duration, distance and tip."""
    return reports.monthly_trip_kpis(star(spark, data_dir).fact)


def revenue_with_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full revenue estimated from the half sample, with a 95% margin of error."""
    s = star(spark, data_dir)
    return reports.revenue_with_margins(s.sampled, sampling.month_row_counts(s.raw))


def duration_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative, zero and missing durations per month."""
    return reports.duration_anomalies(star(spark, data_dir).fact)


def pickup_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and monthly share per pickup zone."""
    return reports.pickup_zone_demand(star(spark, data_dir).fact)


def forecast_zone_demand(spark: SparkSession, data_dir: str, start="2023-01", end=DEFAULT_END) -> DataFrame:
    """Actual and forecast pickups per zone and month, up to the month after the last file."""
    s = star(spark, data_dir)
    return demand.forecast_zone_demand(s.fact, s.zones, start, end)


def pickup_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean duration and mean price per pickup weekday and hour."""
    return reports.pickup_hour_profile(star(spark, data_dir).fact)


def zone_fleet_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips ending and starting per zone, weekday and hour."""
    s = star(spark, data_dir)
    return reports.zone_fleet_balance(s.fact, s.zones)


def peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the most trips under way at one moment, from all records rather than half of them."""
    kept = star(spark, data_dir).raw.where(cleaning.reject_reason().isNull())
    trips = kept.select("row_key", "lpep_pickup_datetime", "lpep_dropoff_datetime").distinct()
    return occupancy.daily_peaks(trips, "lpep_pickup_datetime", "lpep_dropoff_datetime").select(
        F.col("date").alias("trip_date"), F.col("started").alias("trips"), F.col("peak").alias("peak_trips"), "peak_at")


def approx_distinct_routes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct directed routes travelled per month."""
    return reports.approx_distinct_routes_by_month(star(spark, data_dir).fact)


# ---- routes ----

def route_history_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled mean duration and price of every travelled route."""
    return routes.route_history_stats(star(spark, data_dir).fact)


def route_hour_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled mean duration and price of every travelled route per pickup hour."""
    return routes.route_hour_history(star(spark, data_dir).fact)


def estimate_accuracy_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean error of the route-average estimates in each month, from earlier months' trips."""
    return routes.estimate_accuracy_by_month(star(spark, data_dir).fact)


def route_estimate(spark: SparkSession, data_dir: str, a: int = 74, b: int = 75) -> DataFrame:
    """The estimate of one zone pair."""
    return routes.route_estimate(star(spark, data_dir).fact, a, b)


def trips_on_route(spark: SparkSession, data_dir: str, a: int = 74, b: int = 75) -> DataFrame:
    """All fact rows between two zones, both directions."""
    return routes.trips_on_route(star(spark, data_dir).fact, a, b)


def route_estimate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """An estimate for every route of the route dimension."""
    s = star(spark, data_dir)
    return routes.route_estimate_matrix(routes.route_history_stats(s.fact), s.location_dim)


def top_routes_by_trips(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k busiest unordered routes."""
    return routes.top_routes_by_trips(star(spark, data_dir).fact, k)


def approx_route_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile duration per route."""
    return routes.approx_route_duration_quantiles(star(spark, data_dir).fact)


# ---- zones and geocoding ----

def scan_zone_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone shapes cut to their outer ring, in source order."""
    return _rings(spark, data_dir)


def zone_shape_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the outer-ring reading ignores, per shape."""
    return spatial.zone_shape_validation(read_zone_shapes(spark, table_path(data_dir, "zone_shapes")))


def zone_reference_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between the zone lookup and the zone shapes."""
    return spatial.zone_reference_mismatch(scan_zone_lookup(spark, data_dir), _rings(spark, data_dir))


def zone_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones that border each other, and for how long."""
    return borders.zone_neighbours(read_zone_shapes(spark, table_path(data_dir, "zone_shapes")))


def simplify_zone_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The boundary points needed to draw the zones, with the same border for neighbours."""
    return simplify_boundaries(spark, read_zone_shapes(spark, table_path(data_dir, "zone_shapes")))


def zone_ids_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone name to the id of its first shape."""
    return spatial.zone_ids_by_name(_rings(spark, data_dir))


def parse_geocode_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved geocoder answers parsed into first-candidate points."""
    return _parse(read_geocode_responses(spark, table_path(data_dir, "geocode_responses")))


def refresh_geocode_cache(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """The address cache table after merging every saved answer, in several batches."""
    parsed = parse_geocode_responses(spark, data_dir)
    cache = GeocodeCache(spark, fresh_folder(spark, "geocode-cache"))
    for batch in range(batches):
        cache.merge(parsed.where(F.pmod("response_id", F.lit(batches)) == batch))
    return cache.read()


def geocode_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request address with its cached point."""
    requests = read_trip_requests(spark, table_path(data_dir, "trip_requests"))
    return _geocode_addresses(request_addresses(requests), _cache(spark, data_dir))


def match_misspelt_addresses(spark: SparkSession, data_dir: str, max_errors: int = 2) -> DataFrame:
    """Every request address without a cached point, with the known address that was probably meant."""
    no_point = F.col("longitude").isNull() | F.col("latitude").isNull()
    unknown = geocode_addresses(spark, data_dir).where(no_point).select("address", "query")
    return match_misspelt(unknown, _cache(spark, data_dir).where(~no_point), max_errors)


def geocodes_at_request_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The geocoder answers that each request could have used when it was submitted."""
    requests = read_trip_requests(spark, table_path(data_dir, "trip_requests"))
    return estimates.answers_at_request_time(requests, parse_geocode_responses(spark, data_dir))


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parse_geocode_responses(spark, data_dir)
    return parsed.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull()) \
        .select("response_id", "longitude", "latitude")


def assign_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every geocoded point with the first zone containing it."""
    return spatial.assign_zones(_points(spark, data_dir), _rings(spark, data_dir))


def nearest_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every geocoded point outside all zones with the nearest zone and its distance."""
    outside = assign_zones(spark, data_dir).where("objectid IS NULL").select("response_id", "longitude", "latitude")
    return nearest.nearest_zones(spark, outside, read_zone_shapes(spark, table_path(data_dir, "zone_shapes")))


def points_in_several_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocoded points inside two or more zone rings."""
    return spatial.points_in_several_zones(_points(spark, data_dir), _rings(spark, data_dir))


# ---- estimates ----

# What route averages and estimates need to know of a trip.
ROUTE_TRIP_COLUMNS = ["location_id", "trip_duration_minutes", "total_amount"]


def _route_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The routes, durations and prices of all fact rows, stored for plans that read them several times."""
    return stored(spark, star(spark, data_dir).fact.select(*ROUTE_TRIP_COLUMNS), "route-trips")


def estimate_new_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration and price estimates for every pair of zones, made without the pair's own trips."""
    return new_routes.estimate_new_routes(_route_trips(spark, data_dir), star(spark, data_dir).zones, _rings(spark, data_dir))


def request_pickup_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours since midnight of each request's pickup time."""
    return estimates.request_pickup_hours(
        read_trip_requests(spark, table_path(data_dir, "trip_requests")))


def estimate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration and price estimates for every request."""
    return _estimate_trips(spark, data_dir, star(spark, data_dir).fact)


def _estimate_trips(spark: SparkSession, data_dir: str, fact: DataFrame) -> DataFrame:
    requests = read_trip_requests(spark, table_path(data_dir, "trip_requests"))
    return estimates.estimate_trips(requests, _cache(spark, data_dir), _rings(spark, data_dir), routes.route_history_stats(fact))


def answer_all_requests(spark: SparkSession, data_dir: str, most_km: float = every_request.MOST_KM) -> DataFrame:
    """An estimate for every request with two addresses that can be placed, misspelt or not, on old and new routes."""
    requests = read_trip_requests(spark, table_path(data_dir, "trip_requests"))
    trips = _route_trips(spark, data_dir)
    return every_request.answer_all_requests(
        spark, requests, _cache(spark, data_dir), read_zone_shapes(spark, table_path(data_dir, "zone_shapes")),
        new_routes.estimate_new_routes(trips, star(spark, data_dir).zones, _rings(spark, data_dir)), routes.route_history_stats(trips), most_km)


def estimate_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per estimate outcome."""
    return estimates.estimate_status_summary(estimate_trips(spark, data_dir))


# ---- warehouse loads (each run writes a new warehouse under the checkpoint folder) ----

def new_warehouse(spark: SparkSession, data_dir: str, static: bool = True) -> Warehouse:
    """A fresh warehouse with its tables declared and, by default, static dimensions loaded."""
    wh = Warehouse(spark, fresh_folder(spark, "warehouse"), table_path(data_dir, "green_trips"),
                   table_path(data_dir, "zone_lookup"))
    wh.create_star_schema()
    if static:
        wh.write_static_dimensions(star(spark, data_dir).location_dim)
    return wh


def build_static_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the route and code dimensions; rows per written table."""
    wh = new_warehouse(spark, data_dir, static=False)
    return wh.write_static_dimensions(star(spark, data_dir).location_dim)


def full_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare the schema, load static dimensions, backfill every month present."""
    wh = new_warehouse(spark, data_dir)
    present = wh.file_months()
    if present:
        wh.backfill(present[0], present[-1])
    return wh.table_counts()


def backfill_warehouse(spark: SparkSession, data_dir: str, start=DEFAULT_START,
                       end=DEFAULT_END) -> DataFrame:
    """Load a month range into a new warehouse; one summary row per month loaded."""
    return new_warehouse(spark, data_dir).backfill(start, end)


def next_load_month(spark: SparkSession, data_dir: str, loaded=("2015-01", "2019-06"),
                    start=DEFAULT_START) -> DataFrame:
    """The load position after backfilling the months `loaded` (a first and last month)."""
    wh = new_warehouse(spark, data_dir)
    wh.backfill(*loaded)
    return wh.next_load_month(start)


def load_increment(spark: SparkSession, data_dir: str, loaded_through="2019-06",
                   months: int = 1) -> DataFrame:
    """Backfill through `loaded_through`, then load the next `months` months."""
    wh = new_warehouse(spark, data_dir)
    wh.backfill(DEFAULT_START, loaded_through)
    return wh.load_increment(months)


def catch_up_increments(spark: SparkSession, data_dir: str, loaded_through="2023-06") -> DataFrame:
    """Backfill through `loaded_through`, then load every later month up to the latest file."""
    wh = new_warehouse(spark, data_dir)
    wh.backfill(DEFAULT_START, loaded_through)
    return wh.catch_up()


def reload_month(spark: SparkSession, data_dir: str, month="2019-03") -> DataFrame:
    """Backfill, then load one month again; its fact rows after the reload."""
    wh = new_warehouse(spark, data_dir)
    wh.backfill(DEFAULT_START, DEFAULT_END)
    wh.reload_month(month)
    return wh.reload_month(month)


def upsert_route_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the route totals of every month in the files, one month at a time; the final table.

    The facts are stored once by month, so each merge reads its month alone.
    """
    s = star(spark, data_dir)
    history = RouteHistory(spark, fresh_folder(spark, "route-history"))
    facts = fresh_folder(spark, "facts")
    s.fact.write.partitionBy("source_month").parquet(facts)
    stored_fact = spark.read.schema(s.fact.schema).parquet(facts)
    for month in sorted(m for m in s.month_sizes if m is not None):
        history.merge(stored_fact, [month])
    return history.current()


# ---- trip estimator ----

def estimator_path(spark: SparkSession, data_dir: str) -> str:
    """Where the estimator learned from a data folder is kept."""
    return f"{scratch_root(spark)}/estimator-{md5(data_dir.rstrip('/').encode()).hexdigest()}"


def learn_trip_estimator(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Train the median-table estimator on months before 2023 and save it; MAE against the route mean."""
    features = stored(spark, model.fact_features(star(spark, data_dir).fact), "trip-features")
    return model.learn_and_evaluate(spark, features, model_path or estimator_path(spark, data_dir))


def predict_trip_estimates(spark: SparkSession, data_dir: str,
                           model_path: str | None = None) -> DataFrame:
    """Predicted duration and price for every request whose two zones are known.

    Uses the estimator saved for the data folder, which is learned first if there is none.
    """
    path = model_path or estimator_path(spark, data_dir)
    trips = star(spark, data_dir).fact
    if not model.is_saved(spark, path):
        # With what the route averages need, so that the trip files are read once for both.
        trips = stored(spark, model.fact_features(trips, ROUTE_TRIP_COLUMNS), "trip-features")
        model.fit(model.split(trips)[0], path)
    known = _estimate_trips(spark, data_dir, trips).where(F.col("status").isin("ok", "no_history"))
    scored = model.predict(spark, model.request_features(known), path)
    return scored.select("request_id", "pickup_location_id", "dropoff_location_id",
                         F.col("predicted_duration").alias("predicted_duration_minutes"),
                         F.col("predicted_price").alias("predicted_price"))
