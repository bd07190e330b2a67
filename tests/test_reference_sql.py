"""Spark jobs against reference SQL over the same tables (DuckDB)."""

from __future__ import annotations

import os

import pytest

from tests.compare import first_difference, rows_of_spark, rows_of_sql, same_multiset
from tripstar import jobs
from tripstar.plans import star_sql

TABLES = ["green_trips", "zone_lookup", "zone_shapes", "trip_requests", "geocode_responses"]

CASES = [
    ("month_row_counts", star_sql.MONTH_ROW_COUNTS_SQL, 0),
    ("sample_half_per_month", star_sql.SAMPLE_HALF_PER_MONTH_SQL, 0),
    ("clean_trips", star_sql.CLEAN_TRIPS_SQL, 0),
    ("build_trip_fact", star_sql.BUILD_TRIP_FACT_SQL, 0),
    ("build_datetime_dim", star_sql.BUILD_DATETIME_DIM_SQL, 0),
    ("quarantine_rejected_trips", star_sql.QUARANTINE_REJECTED_TRIPS_SQL, 0),
    ("scan_zone_lookup", star_sql.SCAN_ZONE_LOOKUP_SQL, 0),
    ("build_location_dim", star_sql.BUILD_LOCATION_DIM_SQL, 0),
    ("revenue_cube_by_month", star_sql.REVENUE_CUBE_BY_MONTH_SQL, 2),
    ("revenue_cube_by_zone", star_sql.REVENUE_CUBE_BY_ZONE_SQL, 2),
    ("tips_by_payment_type", star_sql.TIPS_BY_PAYMENT_TYPE_SQL, 0),
    ("tips_by_payment_label", star_sql.TIPS_BY_PAYMENT_LABEL_SQL, 4),
    ("revenue_by_borough_month", star_sql.REVENUE_BY_BOROUGH_MONTH_SQL, 0),
    ("monthly_trip_kpis", star_sql.MONTHLY_TRIP_KPIS_SQL, 0),
    ("duration_anomalies", star_sql.DURATION_ANOMALIES_SQL, 0),
    ("pickup_zone_demand", star_sql.PICKUP_ZONE_DEMAND_SQL, 0),
    ("approx_distinct_routes_by_month", star_sql.APPROX_DISTINCT_ROUTES_BY_MONTH_SQL, 0),
    ("route_history_stats", star_sql.ROUTE_HISTORY_STATS_SQL, 0),
    ("top_routes_by_trips", star_sql.TOP_ROUTES_BY_TRIPS_SQL, 5),
    ("route_estimate_matrix", star_sql.ROUTE_ESTIMATE_MATRIX_SQL, 0),
    ("route_estimate", star_sql.ROUTE_ESTIMATE_SQL, 0),
    ("trips_on_route", star_sql.TRIPS_ON_ROUTE_SQL, 0),
    ("code_conformance_report", star_sql.CODE_CONFORMANCE_REPORT_SQL, 0),
    ("repeated_raw_trips", star_sql.REPEATED_RAW_TRIPS_SQL, 0),
    ("missing_source_months", star_sql.MISSING_SOURCE_MONTHS_SQL, 0),
    ("load_audit_by_month", star_sql.LOAD_AUDIT_BY_MONTH_SQL, 0),
    ("key_violations", star_sql.KEY_VIOLATIONS_SQL, 0),
    ("orphan_keys", star_sql.ORPHAN_KEYS_SQL, 0),
    ("length_violations", star_sql.LENGTH_VIOLATIONS_SQL, 0),
    ("load_gate_checks", star_sql.LOAD_GATE_CHECKS_SQL, 0),
    ("denormalized_trip_view", star_sql.DENORMALIZED_TRIP_VIEW_SQL, 0),
    ("zone_ids_by_name", star_sql.ZONE_IDS_BY_NAME_SQL, 0),
    ("request_pickup_hours", star_sql.REQUEST_PICKUP_HOURS_SQL, 0),
    ("pickup_hour_profile", star_sql.PICKUP_HOUR_PROFILE_SQL, 0),
    ("zone_fleet_balance", star_sql.ZONE_FLEET_BALANCE_SQL, 0),
    ("route_hour_history", star_sql.ROUTE_HOUR_HISTORY_SQL, 0),
    ("estimate_accuracy_by_month", star_sql.ESTIMATE_ACCURACY_BY_MONTH_SQL, 0),
    ("revenue_with_margins", star_sql.REVENUE_WITH_MARGINS_SQL, 2),
    ("peak_trips_in_progress", star_sql.PEAK_TRIPS_IN_PROGRESS_SQL, 0),
    ("zone_neighbours", star_sql.ZONE_NEIGHBOURS_SQL, 0),
    ("geocodes_at_request_time", star_sql.GEOCODES_AT_REQUEST_TIME_SQL, 0),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, name, sql, ordered):
    data_dir = os.path.join(data_root, folder)
    got = rows_of_spark(getattr(jobs, name)(spark, data_dir))
    want = rows_of_sql(sql, data_dir, TABLES)
    assert same_multiset(got, want), first_difference(got, want)
    if ordered:
        # Order is fixed on the sort keys; rows tied on them may come in any order.
        assert [r[:ordered] for r in got] == [r[:ordered] for r in want]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drift_is_near_the_exact_distance(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    exact = {(m, c): d for m, c, d in rows_of_sql(star_sql.MONTH_DRIFT_SQL, data_dir, TABLES)}
    found = jobs.month_drift(spark, data_dir).collect()
    months = {r["source_month"] for r in found}
    assert len(found) == len(months) * len({r["column_name"] for r in found}) == 107 * 17
    for row in found:
        assert abs(row["distance"] - exact.get((row["source_month"], row["column_name"]), 0)) <= 0.005, row
