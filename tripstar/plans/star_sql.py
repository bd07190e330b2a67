"""Reference SQL (DuckDB dialect) stating what the load transform, checks and reports return.

Each constant is a self-contained query over tables registered under their
own names (green_trips, zone_lookup, zone_shapes, trip_requests, geocode_responses). It is written the direct way (a full
window per month, joins without pre-aggregation) and serves as an
independent statement of the results in tests; the Spark jobs compute the
same rows with plans built for scale.
"""

# Missing-value tokens of the zone lookup, as an SQL list.
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"])

SAMPLED_TRIPS_CTE = """
raw AS (
  SELECT *, CASE WHEN regexp_matches(source_file, '^green_tripdata_[0-9]{4}-[0-9]{2}\\.parquet$')
                 THEN make_date(CAST(substr(source_file, 16, 4) AS INT),
                                CAST(substr(source_file, 21, 2) AS INT), 1) END AS source_month
  FROM green_trips
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_month
                               ORDER BY md5('42:' || CAST(row_key AS VARCHAR)), row_key) AS rn_,
            count(*) OVER (PARTITION BY source_month) AS n_
  FROM raw
), sampled AS (
  SELECT * EXCLUDE (rn_, n_) FROM ranked WHERE rn_ > n_ // 2
)"""

CLEAN_TRIPS_CTE = SAMPLED_TRIPS_CTE + """, flagged AS (
  SELECT *, CASE
      WHEN coalesce(least(total_amount, fare_amount, extra, mta_tax, improvement_surcharge,
                          tip_amount, tolls_amount) < 0, false) THEN 'negative_amount'
      WHEN lpep_pickup_datetime IS NULL
        OR CAST(date_trunc('month', lpep_pickup_datetime) AS DATE) <> source_month
        OR source_month IS NULL THEN 'outside_file_month' END AS reason
  FROM sampled
), clean AS (
  SELECT row_key, source_month,
    CASE WHEN VendorID IN (1, 2) THEN CAST(VendorID AS INT) ELSE 99 END AS vendor_id,
    lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
    store_and_fwd_flag,
    CASE WHEN RatecodeID IN (1, 2, 3, 4, 5, 6) THEN CAST(RatecodeID AS INT) ELSE 99 END AS ratecode_id,
    PULocationID, DOLocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax,
    tip_amount, tolls_amount, improvement_surcharge, total_amount,
    CASE WHEN payment_type IN (1, 2, 3, 4, 5, 6) THEN CAST(payment_type AS INT) ELSE 99 END AS payment_type,
    CASE WHEN trip_type IN (1, 2) THEN CAST(trip_type AS INT) ELSE 99 END AS trip_type,
    (epoch_us(lpep_dropoff_datetime) - epoch_us(lpep_pickup_datetime)) / 60000000.0 AS trip_duration_minutes,
    epoch_us(lpep_dropoff_datetime) - epoch_us(lpep_pickup_datetime) AS micros_
  FROM flagged WHERE reason IS NULL
)"""


def _money(c: str) -> str:
    return f"TRY_CAST(CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS DECIMAL(18,4)) AS {c}"


TRIP_FACT_CTE = CLEAN_TRIPS_CTE + f""", fact AS (
  SELECT
    strftime(CAST(pickup_datetime AS DATE), '%Y-%m-%d') || '-'
      || coalesce(strftime(CAST(dropoff_datetime AS DATE), '%Y-%m-%d'), 'NaT') AS datetime_id,
    CAST(PULocationID AS VARCHAR) || '-' || CAST(DOLocationID AS VARCHAR) AS location_id,
    vendor_id, payment_type, ratecode_id, trip_type, store_and_fwd_flag,
    {_money('total_amount')}, {_money('extra')}, {_money('mta_tax')},
    {_money('improvement_surcharge')}, {_money('tip_amount')}, {_money('tolls_amount')},
    {_money('fare_amount')},
    CAST(CAST(sign(micros_) * ((abs(micros_) + 30) // 60) AS DECIMAL(24,0))
         * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(18,6)) AS trip_duration_minutes,
    {_money('trip_distance')},
    TRY_CAST(round_even(CASE WHEN isnan(passenger_count) THEN NULL ELSE passenger_count END, 0)
             AS INT) AS passenger_count,
    strftime(pickup_datetime, '%H:%M:%S.%f') AS pickup_time,
    strftime(dropoff_datetime, '%H:%M:%S.%f') AS dropoff_time,
    source_month
  FROM clean
), datetime_dim AS (
  SELECT DISTINCT datetime_id,
    CAST(CAST(substr(datetime_id, 1, 10) AS DATE) AS TIMESTAMP) AS pickup_date,
    CAST(year(CAST(substr(datetime_id, 1, 10) AS DATE)) AS INT) AS pickup_year,
    CAST(month(CAST(substr(datetime_id, 1, 10) AS DATE)) AS INT) AS pickup_month,
    CAST(TRY_CAST(substr(datetime_id, 12) AS DATE) AS TIMESTAMP) AS dropoff_date,
    CAST(year(TRY_CAST(substr(datetime_id, 12) AS DATE)) AS INT) AS dropoff_year,
    CAST(month(TRY_CAST(substr(datetime_id, 12) AS DATE)) AS INT) AS dropoff_month,
    source_month
  FROM fact
)"""

LOCATION_DIM_CTE = f"""
zones AS (
  SELECT CAST(LocationID AS INT) AS LocationID,
    CASE WHEN Borough IN ({_TOKENS}) THEN NULL ELSE Borough END AS Borough,
    CASE WHEN Zone IN ({_TOKENS}) THEN NULL ELSE Zone END AS Zone,
    CASE WHEN service_zone IN ({_TOKENS}) THEN NULL ELSE service_zone END AS service_zone
  FROM zone_lookup
), location_dim AS (
  SELECT CAST(p.LocationID AS VARCHAR) || '-' || CAST(d.LocationID AS VARCHAR) AS location_id,
    p.LocationID AS pickup_location_id, d.LocationID AS dropoff_location_id,
    p.Zone AS pickup_zone, p.Borough AS pickup_borough,
    d.Zone AS dropoff_zone, d.Borough AS dropoff_borough
  FROM zones p CROSS JOIN zones d
)"""

SCAN_ZONE_LOOKUP_SQL = "WITH " + LOCATION_DIM_CTE + " SELECT * FROM zones"

BUILD_LOCATION_DIM_SQL = "WITH " + LOCATION_DIM_CTE + " SELECT * FROM location_dim"

MONTH_ROW_COUNTS_SQL = "WITH " + SAMPLED_TRIPS_CTE + """
SELECT source_month, count(*) AS raw_rows, count(*) // 2 AS rows_removed,
       count(*) - count(*) // 2 AS rows_kept
FROM raw GROUP BY source_month"""

SAMPLE_HALF_PER_MONTH_SQL = "WITH " + SAMPLED_TRIPS_CTE + " SELECT * FROM sampled"

CLEAN_TRIPS_SQL = "WITH " + CLEAN_TRIPS_CTE + " SELECT * EXCLUDE (micros_) FROM clean"

BUILD_TRIP_FACT_SQL = "WITH " + TRIP_FACT_CTE + " SELECT * FROM fact"

BUILD_DATETIME_DIM_SQL = "WITH " + TRIP_FACT_CTE + " SELECT * FROM datetime_dim"

QUARANTINE_REJECTED_TRIPS_SQL = "WITH " + CLEAN_TRIPS_CTE + """
SELECT row_key, source_month, lpep_pickup_datetime, reason FROM flagged WHERE reason IS NOT NULL"""

REVENUE_CUBE_BY_MONTH_SQL = "WITH " + TRIP_FACT_CTE + """
SELECT pickup_year AS trip_year, pickup_month AS trip_month,
       CAST(sum(total_amount) AS DECIMAL(28,4)) AS total_transaction_amount
FROM fact JOIN datetime_dim USING (datetime_id)
GROUP BY CUBE (pickup_year, pickup_month)
ORDER BY trip_year NULLS LAST, trip_month NULLS LAST"""

REVENUE_CUBE_BY_ZONE_SQL = "WITH " + TRIP_FACT_CTE + ", " + LOCATION_DIM_CTE + """
SELECT l.pickup_borough, l.pickup_zone,
       CAST(sum(f.total_amount) AS DECIMAL(28,4)) AS total_transaction_amount
FROM fact f JOIN location_dim l ON f.location_id = l.location_id
GROUP BY CUBE (l.pickup_borough, l.pickup_zone)
ORDER BY 1 NULLS LAST, 2 NULLS LAST"""

TIPS_BY_PAYMENT_TYPE_SQL = "WITH " + TRIP_FACT_CTE + """
SELECT payment_type, count(*) AS num_trips,
       CAST(sum(tip_amount) AS DOUBLE) / count(tip_amount) AS avg_tip_amount
FROM fact GROUP BY payment_type ORDER BY num_trips DESC, payment_type"""

TIPS_BY_PAYMENT_LABEL_SQL = "WITH " + TRIP_FACT_CTE + """,
payment_dim AS (
  SELECT * FROM (VALUES (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'), (4, 'Dispute'),
                        (5, 'Unknown'), (6, 'Voided trip'), (99, NULL))
         AS t(payment_type, payment_type_name)
)
SELECT p.payment_type, p.payment_type_name, count(f.payment_type) AS num_trips,
       CAST(sum(f.tip_amount) AS DOUBLE) / nullif(count(f.tip_amount), 0) AS avg_tip_amount
FROM payment_dim p LEFT JOIN fact f ON f.payment_type = p.payment_type
GROUP BY p.payment_type, p.payment_type_name ORDER BY num_trips DESC, p.payment_type"""

REVENUE_BY_BOROUGH_MONTH_SQL = "WITH " + TRIP_FACT_CTE + ", " + LOCATION_DIM_CTE + """
SELECT d.pickup_year, d.pickup_month, l.pickup_borough, count(*) AS trips,
       CAST(sum(f.total_amount) AS DECIMAL(28,4)) AS total_transaction_amount
FROM fact f JOIN datetime_dim d ON f.datetime_id = d.datetime_id
JOIN location_dim l ON f.location_id = l.location_id
GROUP BY 1, 2, 3"""

MONTHLY_TRIP_KPIS_SQL = "WITH " + TRIP_FACT_CTE + """
SELECT d.pickup_year, d.pickup_month, count(*) AS trips,
       CAST(sum(f.total_amount) AS DECIMAL(28,4)) AS total_transaction_amount,
       CAST(sum(f.trip_duration_minutes) AS DOUBLE) / nullif(count(f.trip_duration_minutes), 0) AS avg_duration_minutes,
       CAST(sum(f.trip_distance) AS DOUBLE) / nullif(count(f.trip_distance), 0) AS avg_distance,
       CAST(sum(f.tip_amount) AS DOUBLE) / nullif(count(f.tip_amount), 0) AS avg_tip_amount
FROM fact f JOIN datetime_dim d ON f.datetime_id = d.datetime_id
GROUP BY 1, 2"""

DURATION_ANOMALIES_SQL = "WITH " + TRIP_FACT_CTE + """
SELECT source_month, count(*) AS trips,
       count(*) FILTER (WHERE trip_duration_minutes < 0) AS negative_duration,
       count(*) FILTER (WHERE trip_duration_minutes = 0) AS zero_duration,
       count(*) FILTER (WHERE trip_duration_minutes IS NULL) AS missing_duration
FROM fact GROUP BY source_month"""

PICKUP_ZONE_DEMAND_SQL = "WITH " + TRIP_FACT_CTE + """
SELECT source_month, CAST(split_part(location_id, '-', 1) AS INT) AS pickup_location_id,
       count(*) AS trips, CAST(sum(total_amount) AS DECIMAL(28,4)) AS total_amount,
       count(*) / sum(count(*)) OVER (PARTITION BY source_month) AS share
FROM fact GROUP BY 1, 2"""

APPROX_DISTINCT_ROUTES_BY_MONTH_SQL = "WITH " + TRIP_FACT_CTE + """
SELECT source_month, count(*) AS trips, count(DISTINCT location_id) AS distinct_routes
FROM fact GROUP BY source_month"""

ROUTES_CTE = TRIP_FACT_CTE + """, routes AS (
  SELECT least(CAST(split_part(location_id, '-', 1) AS INT), CAST(split_part(location_id, '-', 2) AS INT)) AS zone_a,
         greatest(CAST(split_part(location_id, '-', 1) AS INT), CAST(split_part(location_id, '-', 2) AS INT)) AS zone_b,
         trip_duration_minutes, total_amount
  FROM fact
), route_stats AS (
  SELECT zone_a, zone_b, count(*) AS trips,
         CAST(sum(trip_duration_minutes) AS DOUBLE) / nullif(count(trip_duration_minutes), 0) AS avg_duration_minutes,
         CAST(sum(total_amount) AS DOUBLE) / nullif(count(total_amount), 0) AS avg_price
  FROM routes GROUP BY zone_a, zone_b
)"""

ROUTE_HISTORY_STATS_SQL = "WITH " + ROUTES_CTE + " SELECT * FROM route_stats"

TOP_ROUTES_BY_TRIPS_SQL = "WITH " + ROUTES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, zone_a, zone_b) AS INT) AS rank,
       zone_a, zone_b, count(*) AS trips, CAST(sum(total_amount) AS DECIMAL(28,4)) AS total_amount
FROM routes GROUP BY zone_a, zone_b
ORDER BY rank LIMIT 10"""

ROUTE_ESTIMATE_MATRIX_SQL = "WITH " + ROUTES_CTE + ", " + LOCATION_DIM_CTE + """
SELECT l.location_id, l.pickup_location_id, l.dropoff_location_id,
       coalesce(s.trips, 0) AS trips, s.avg_duration_minutes, s.avg_price
FROM location_dim l LEFT JOIN route_stats s
  ON s.zone_a = least(l.pickup_location_id, l.dropoff_location_id)
 AND s.zone_b = greatest(l.pickup_location_id, l.dropoff_location_id)"""


def _values(rows) -> str:
    """SQL VALUES rows of (code, label) pairs."""
    return ", ".join(f"({code}, " + ("NULL" if label is None else "'" + label.replace("'", "''") + "'")
                     + ")" for code, label in rows)


def _code_dims_cte() -> str:
    from tripstar.codes import CODE_DIMENSIONS
    return ", ".join(f"{table} AS (SELECT * FROM (VALUES {_values(rows)}) AS t({key}, {label}))"
                     for table, key, label, rows in CODE_DIMENSIONS)


STAR_CTE = TRIP_FACT_CTE + ", " + LOCATION_DIM_CTE + ", " + _code_dims_cte()

ROUTE_ESTIMATE_SQL = "WITH " + ROUTES_CTE + """
SELECT 74 AS zone_a, 75 AS zone_b, count(*) AS trips,
       CAST(sum(trip_duration_minutes) AS DOUBLE) / nullif(count(trip_duration_minutes), 0) AS avg_duration_minutes,
       CAST(sum(total_amount) AS DOUBLE) / nullif(count(total_amount), 0) AS avg_price
FROM routes WHERE zone_a = 74 AND zone_b = 75"""

TRIPS_ON_ROUTE_SQL = "WITH " + TRIP_FACT_CTE + """
SELECT * FROM fact WHERE location_id IN ('74-75', '75-74')"""

CODE_CONFORMANCE_REPORT_SQL = "WITH " + CLEAN_TRIPS_CTE + """, kept AS (
  SELECT * FROM flagged WHERE reason IS NULL
)
SELECT code_column, raw_value, conformed, count(*) AS trips FROM (
  SELECT 'VendorID' AS code_column, CAST(VendorID AS DOUBLE) AS raw_value,
         CASE WHEN VendorID IN (1, 2) THEN CAST(VendorID AS INT) ELSE 99 END AS conformed FROM kept
  UNION ALL
  SELECT 'RatecodeID', CAST(RatecodeID AS DOUBLE),
         CASE WHEN RatecodeID IN (1, 2, 3, 4, 5, 6) THEN CAST(RatecodeID AS INT) ELSE 99 END FROM kept
  UNION ALL
  SELECT 'payment_type', CAST(payment_type AS DOUBLE),
         CASE WHEN payment_type IN (1, 2, 3, 4, 5, 6) THEN CAST(payment_type AS INT) ELSE 99 END FROM kept
  UNION ALL
  SELECT 'trip_type', CAST(trip_type AS DOUBLE),
         CASE WHEN trip_type IN (1, 2) THEN CAST(trip_type AS INT) ELSE 99 END FROM kept
) GROUP BY ALL"""


def _repeated_raw_trips_sql() -> str:
    from tripstar.schemas import RAW_TRIP_COLUMNS
    content = ", ".join(c for c in RAW_TRIP_COLUMNS if c != "row_key")
    return f"""
SELECT min(row_key) AS first_row_key, source_file, count(*) AS records,
       count(DISTINCT row_key) AS row_keys
FROM green_trips GROUP BY {content} HAVING count(*) > 1"""


REPEATED_RAW_TRIPS_SQL = _repeated_raw_trips_sql()

MISSING_SOURCE_MONTHS_SQL = "WITH " + SAMPLED_TRIPS_CTE + """
SELECT CAST(m AS DATE) AS missing_month
FROM generate_series(DATE '2014-11-01', DATE '2024-02-01', INTERVAL 1 MONTH) AS g(m)
WHERE CAST(m AS DATE) NOT IN (SELECT source_month FROM raw WHERE source_month IS NOT NULL)"""

LOAD_AUDIT_BY_MONTH_SQL = "WITH " + TRIP_FACT_CTE + """, counts AS (
  SELECT source_month, count(*) AS raw_rows FROM raw GROUP BY source_month
), audit AS (
  SELECT source_month, count(*) AS sampled_rows,
         count(*) FILTER (WHERE reason = 'negative_amount') AS dropped_negative,
         count(*) FILTER (WHERE reason = 'outside_file_month') AS dropped_outside_month,
         count(*) FILTER (WHERE reason IS NULL) AS fact_rows,
         CAST(sum(TRY_CAST(CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END
                           AS DECIMAL(18,4))) FILTER (WHERE reason IS NULL) AS DECIMAL(28,4))
           AS fact_total_amount
  FROM flagged GROUP BY source_month
), dates AS (
  SELECT source_month, count(*) AS datetime_rows FROM datetime_dim GROUP BY source_month
)
SELECT c.source_month, c.raw_rows, coalesce(a.sampled_rows, 0), coalesce(a.dropped_negative, 0),
       coalesce(a.dropped_outside_month, 0), coalesce(a.fact_rows, 0),
       coalesce(d.datetime_rows, 0), a.fact_total_amount
FROM counts c LEFT JOIN audit a ON c.source_month IS NOT DISTINCT FROM a.source_month
LEFT JOIN dates d ON c.source_month IS NOT DISTINCT FROM d.source_month"""

_KEY_VIOLATIONS = """
dim_keys AS (
  SELECT 'location_dim' AS table_name, CAST(location_id AS VARCHAR) AS key_value FROM location_dim
  UNION ALL SELECT 'datetime_dim', datetime_id FROM datetime_dim
  UNION ALL SELECT 'vendor_dim', CAST(vendor_id AS VARCHAR) FROM vendor_dim
  UNION ALL SELECT 'ratecode_dim', CAST(ratecode_id AS VARCHAR) FROM ratecode_dim
  UNION ALL SELECT 'payment_dim', CAST(payment_type AS VARCHAR) FROM payment_dim
  UNION ALL SELECT 'trip_dim', CAST(trip_type AS VARCHAR) FROM trip_dim
), key_violations AS (
  SELECT table_name, key_value, count(*) AS occurrences FROM dim_keys
  GROUP BY table_name, key_value HAVING count(*) > 1 OR key_value IS NULL
)"""

_ORPHAN_KEYS = """
orphan_keys AS (
  SELECT 'datetime_id' AS key_column, datetime_id AS key_value, count(*) AS fact_rows FROM fact
  WHERE datetime_id IS NULL OR datetime_id NOT IN (SELECT datetime_id FROM datetime_dim WHERE datetime_id IS NOT NULL)
  GROUP BY 2
  UNION ALL
  SELECT 'location_id', location_id, count(*) FROM fact
  WHERE location_id IS NULL OR location_id NOT IN (SELECT location_id FROM location_dim WHERE location_id IS NOT NULL)
  GROUP BY 2
  UNION ALL
  SELECT 'vendor_id', CAST(vendor_id AS VARCHAR), count(*) FROM fact
  WHERE vendor_id IS NULL OR vendor_id NOT IN (SELECT vendor_id FROM vendor_dim WHERE vendor_id IS NOT NULL)
  GROUP BY 2
  UNION ALL
  SELECT 'payment_type', CAST(payment_type AS VARCHAR), count(*) FROM fact
  WHERE payment_type IS NULL OR payment_type NOT IN (SELECT payment_type FROM payment_dim WHERE payment_type IS NOT NULL)
  GROUP BY 2
  UNION ALL
  SELECT 'ratecode_id', CAST(ratecode_id AS VARCHAR), count(*) FROM fact
  WHERE ratecode_id IS NULL OR ratecode_id NOT IN (SELECT ratecode_id FROM ratecode_dim WHERE ratecode_id IS NOT NULL)
  GROUP BY 2
  UNION ALL
  SELECT 'trip_type', CAST(trip_type AS VARCHAR), count(*) FROM fact
  WHERE trip_type IS NULL OR trip_type NOT IN (SELECT trip_type FROM trip_dim WHERE trip_type IS NOT NULL)
  GROUP BY 2
)"""

_LENGTH_VIOLATIONS = """
length_violations AS (
  SELECT table_name, column_name, value, length(value) AS chars, count(*) AS occurrences FROM (
    SELECT 'location_dim' AS table_name, 'pickup_zone' AS column_name, pickup_zone AS value FROM location_dim
    UNION ALL SELECT 'location_dim', 'pickup_borough', pickup_borough FROM location_dim
    UNION ALL SELECT 'location_dim', 'dropoff_zone', dropoff_zone FROM location_dim
    UNION ALL SELECT 'location_dim', 'dropoff_borough', dropoff_borough FROM location_dim
    UNION ALL SELECT 'trip_fact', 'store_and_fwd_flag', store_and_fwd_flag FROM fact
  ) WHERE length(value) > 255 GROUP BY table_name, column_name, value
)"""

KEY_VIOLATIONS_SQL = "WITH " + STAR_CTE + ", " + _KEY_VIOLATIONS + " SELECT * FROM key_violations"

ORPHAN_KEYS_SQL = "WITH " + STAR_CTE + ", " + _ORPHAN_KEYS + " SELECT * FROM orphan_keys"

LENGTH_VIOLATIONS_SQL = ("WITH " + STAR_CTE + ", " + _LENGTH_VIOLATIONS
                         + " SELECT * FROM length_violations")

LOAD_GATE_CHECKS_SQL = ("WITH " + STAR_CTE + ", " + _KEY_VIOLATIONS + ", " + _ORPHAN_KEYS + ", "
                        + _LENGTH_VIOLATIONS + """, checks AS (
  SELECT * FROM (VALUES ('key', 'location_dim'), ('key', 'datetime_dim'), ('key', 'vendor_dim'),
                        ('key', 'ratecode_dim'), ('key', 'payment_dim'), ('key', 'trip_dim'),
                        ('orphan', 'trip_fact'), ('length', 'location_dim'), ('length', 'trip_fact'))
         AS t(check_name, table_name)
), found AS (
  SELECT 'key' AS check_name, table_name, sum(occurrences) AS v FROM key_violations GROUP BY 2
  UNION ALL SELECT 'orphan', 'trip_fact', sum(fact_rows) FROM orphan_keys
  UNION ALL SELECT 'length', table_name, sum(occurrences) FROM length_violations GROUP BY 2
)
SELECT c.check_name, c.table_name, CAST(coalesce(sum(f.v), 0) AS BIGINT) AS violations,
       coalesce(sum(f.v), 0) = 0 AS passed
FROM checks c LEFT JOIN found f USING (check_name, table_name) GROUP BY 1, 2""")

DENORMALIZED_TRIP_VIEW_SQL = "WITH " + STAR_CTE + """
SELECT f.*, d.* EXCLUDE (datetime_id, source_month), l.* EXCLUDE (location_id),
       v.vendor_name, r.ratecode, p.payment_type_name, t.trip_type_name
FROM fact f
LEFT JOIN datetime_dim d ON f.datetime_id = d.datetime_id
LEFT JOIN location_dim l ON f.location_id = l.location_id
LEFT JOIN vendor_dim v ON f.vendor_id = v.vendor_id
LEFT JOIN ratecode_dim r ON f.ratecode_id = r.ratecode_id
LEFT JOIN payment_dim p ON f.payment_type = p.payment_type
LEFT JOIN trip_dim t ON f.trip_type = t.trip_type"""

ZONE_IDS_BY_NAME_SQL = """
SELECT zone, TRY_CAST(arg_min(location_id, objectid) AS INTEGER) AS location_id, count(*) AS shapes
FROM zone_shapes GROUP BY zone"""

REQUEST_PICKUP_HOURS_SQL = """
SELECT DISTINCT request_id, pickup_time,
  CASE WHEN regexp_full_match(pickup_time, '([01][0-9]|2[0-3]):([0-5][0-9])(:[0-5][0-9](\\.[0-9]{1,6})?)?')
       THEN CAST(substr(pickup_time, 1, 2) AS INT) + CAST(substr(pickup_time, 4, 2) AS INT) / 60.0 END
    AS pickup_hours
FROM trip_requests"""

PICKUP_HOUR_PROFILE_SQL = "WITH " + TRIP_FACT_CTE + """
SELECT isodow(CAST(substr(datetime_id, 1, 10) AS DATE)) AS pickup_weekday,
       TRY_CAST(substr(pickup_time, 1, 2) AS INT) AS pickup_hour, count(*) AS trips,
       CAST(sum(trip_duration_minutes) AS DOUBLE) / nullif(count(trip_duration_minutes), 0) AS avg_duration_minutes,
       CAST(sum(total_amount) AS DOUBLE) / nullif(count(total_amount), 0) AS avg_price
FROM fact GROUP BY 1, 2"""

ZONE_FLEET_BALANCE_SQL = "WITH " + TRIP_FACT_CTE + ", " + LOCATION_DIM_CTE + """, events AS (
  SELECT CAST(split_part(location_id, '-', 1) AS INT) AS location_id, substr(datetime_id, 1, 10) AS day,
         CAST(pickup_time AS VARCHAR) AS at, 1 AS pickup, 0 AS dropoff FROM fact
  UNION ALL
  SELECT CAST(split_part(location_id, '-', 2) AS INT), substr(datetime_id, 12, 10),
         CAST(dropoff_time AS VARCHAR), 0, 1 FROM fact WHERE dropoff_time IS NOT NULL
)
SELECT e.location_id, isodow(CAST(e.day AS DATE)) AS weekday, CAST(substr(e.at, 1, 2) AS INT) AS hour,
       any_value(z.Zone) AS zone, any_value(z.Borough) AS borough, sum(pickup) AS pickups, sum(dropoff) AS dropoffs,
       sum(dropoff) - sum(pickup) AS net_arrivals
FROM events e LEFT JOIN zones z ON z.LocationID = e.location_id GROUP BY 1, 2, 3"""

_ROUTE_ENDS = """least(CAST(split_part(location_id, '-', 1) AS INT), CAST(split_part(location_id, '-', 2) AS INT)) AS zone_a,
         greatest(CAST(split_part(location_id, '-', 1) AS INT), CAST(split_part(location_id, '-', 2) AS INT)) AS zone_b"""

ROUTE_HOUR_HISTORY_SQL = "WITH " + TRIP_FACT_CTE + f"""
SELECT {_ROUTE_ENDS}, CAST(substr(CAST(pickup_time AS VARCHAR), 1, 2) AS INT) AS pickup_hour, count(*) AS trips,
       CAST(sum(trip_duration_minutes) AS DOUBLE) / nullif(count(trip_duration_minutes), 0) AS avg_duration_minutes,
       CAST(sum(total_amount) AS DOUBLE) / nullif(count(total_amount), 0) AS avg_price
FROM fact GROUP BY 1, 2, 3"""

ESTIMATE_ACCURACY_BY_MONTH_SQL = "WITH " + TRIP_FACT_CTE + f""", dated AS (
  SELECT {_ROUTE_ENDS}, source_month, trip_duration_minutes AS duration, total_amount AS price,
         row_number() OVER () AS trip
  FROM fact
), replayed AS (
  SELECT t.source_month, t.trip, t.duration, t.price, count(h.trip) AS earlier,
         CAST(sum(h.duration) AS DOUBLE) / nullif(count(h.duration), 0) AS duration_estimate,
         CAST(sum(h.price) AS DOUBLE) / nullif(count(h.price), 0) AS price_estimate
  FROM dated t LEFT JOIN dated h
    ON h.zone_a = t.zone_a AND h.zone_b = t.zone_b AND h.source_month < t.source_month
  GROUP BY t.source_month, t.trip, t.duration, t.price
)
SELECT source_month, count(*) AS trips, count(*) FILTER (WHERE earlier > 0) AS trips_with_history,
       avg(abs(duration_estimate - CAST(duration AS DOUBLE))) AS mae_duration_minutes,
       avg(abs(price_estimate - CAST(price AS DOUBLE))) AS mae_price
FROM replayed GROUP BY source_month"""


REVENUE_WITH_MARGINS_SQL = "WITH " + CLEAN_TRIPS_CTE + """, amounts AS (
  SELECT source_month, CASE WHEN reason IS NULL AND NOT isnan(total_amount)
                            THEN CAST(coalesce(TRY_CAST(total_amount AS DECIMAL(18,4)), 0) AS DOUBLE) ELSE 0 END AS amount
  FROM flagged
), months AS (
  SELECT source_month, any_value(r.records) AS raw, CAST(count(*) AS DOUBLE) AS kept, sum(amount) AS total,
         coalesce(var_samp(amount), 0) AS variance
  FROM amounts JOIN (SELECT source_month, CAST(count(*) AS DOUBLE) AS records FROM raw GROUP BY 1) r USING (source_month)
  GROUP BY source_month
), levels AS (
  SELECT year(source_month) AS trip_year, month(source_month) AS trip_month, sum(raw / kept * total) AS estimated_total,
         sqrt(sum(raw * raw * (1 - kept / raw) * variance / kept)) AS standard_error
  FROM months GROUP BY ROLLUP (year(source_month), month(source_month))
)
SELECT *, estimated_total - 1.96 * standard_error AS low, estimated_total + 1.96 * standard_error AS high
FROM levels ORDER BY trip_year NULLS LAST, trip_month NULLS LAST"""

ZONE_NEIGHBOURS_SQL = """
WITH rings AS (
  SELECT TRY_CAST(location_id AS INT) AS zone, unnest(flatten(the_geom.coordinates)) AS ring FROM zone_shapes
), corners AS (
  SELECT zone, ring, unnest(range(1, len(ring))) AS i FROM rings WHERE zone IS NOT NULL
), ends AS (
  SELECT zone, ring[i] AS a, ring[i + 1] AS b FROM corners
), edges AS (
  SELECT DISTINCT zone, least(a, b) AS a, greatest(a, b) AS b FROM ends
  WHERE a <> b AND a[1] + a[2] + b[1] + b[2] IS NOT NULL
)
SELECT x.zone AS zone_a, y.zone AS zone_b,
       sum(111.2 * sqrt(pow((x.a[1] - x.b[1]) * cos(radians((x.a[2] + x.b[2]) / 2)), 2) + pow(x.a[2] - x.b[2], 2))) AS border_km
FROM edges x JOIN edges y ON x.a = y.a AND x.b = y.b AND x.zone < y.zone GROUP BY 1, 2"""

MONTH_DRIFT_SQL = "WITH " + SAMPLED_TRIPS_CTE + """, numbers AS (
  UNPIVOT (SELECT source_month, COLUMNS(lambda c: c NOT IN ('row_key', 'source_file', 'source_month', 'store_and_fwd_flag',
                                                     'lpep_pickup_datetime', 'lpep_dropoff_datetime'))::DOUBLE FROM raw)
  ON COLUMNS(* EXCLUDE source_month) INTO NAME column_name VALUE x
), months AS (
  SELECT source_month, CAST(count(*) AS DOUBLE) AS records, lag(source_month) OVER (ORDER BY source_month) AS earlier,
         lag(CAST(count(*) AS DOUBLE)) OVER (ORDER BY source_month) AS earlier_records
  FROM raw WHERE source_month IS NOT NULL GROUP BY source_month
), shares AS (
  SELECT m.source_month, column_name, x, 1 / records AS share FROM months m JOIN numbers n ON n.source_month = m.source_month
  UNION ALL
  SELECT m.source_month, column_name, x, -1 / earlier_records FROM months m JOIN numbers n ON n.source_month = m.earlier
), sums AS (
  SELECT source_month, column_name, x, sum(share) AS share FROM shares WHERE NOT isnan(x) GROUP BY ALL
), apart AS (
  SELECT source_month, column_name, abs(sum(share) OVER (PARTITION BY source_month, column_name ORDER BY x)) AS d FROM sums
)
SELECT source_month, column_name, max(d) AS distance FROM apart JOIN months USING (source_month)
WHERE earlier IS NOT NULL GROUP BY ALL"""

GEOCODES_AT_REQUEST_TIME_SQL = """
WITH usable AS (
  SELECT query, response_id, fetched_at, TRY_CAST(body->>'$.addresses[0].longitude' AS DOUBLE) AS longitude,
         TRY_CAST(body->>'$.addresses[0].latitude' AS DOUBLE) AS latitude
  FROM (SELECT * FROM geocode_responses WHERE json_valid(body)) WHERE json_array_length(body, '$.addresses') >= 1
), asked AS (
  SELECT DISTINCT request_id, submitted_at, replace(replace(pickup_address, ' ', '+'), ',', '') AS pickup,
         replace(replace(dropoff_address, ' ', '+'), ',', '') AS dropoff FROM trip_requests
), known AS (
  SELECT request_id, a.query, last(u ORDER BY fetched_at, response_id) AS answer
  FROM (SELECT request_id, submitted_at, unnest([pickup, dropoff]) AS query FROM asked) a
  JOIN usable u ON u.query = a.query AND u.fetched_at <= a.submitted_at GROUP BY 1, 2
)
SELECT asked.request_id, submitted_at, p.answer.response_id, p.answer.longitude, p.answer.latitude,
       d.answer.response_id, d.answer.longitude, d.answer.latitude
FROM asked LEFT JOIN known p ON p.request_id = asked.request_id AND p.query = pickup
           LEFT JOIN known d ON d.request_id = asked.request_id AND d.query = dropoff"""


PEAK_TRIPS_IN_PROGRESS_SQL = "WITH " + CLEAN_TRIPS_CTE.replace("FROM sampled\n", "FROM raw\n") + """, trips AS (
  SELECT DISTINCT row_key, lpep_pickup_datetime AS a, lpep_dropoff_datetime AS b FROM flagged
  WHERE reason IS NULL AND lpep_pickup_datetime < lpep_dropoff_datetime
), moments AS (
  SELECT a AS moment FROM trips UNION SELECT date_trunc('day', a) FROM trips
), counted AS (
  SELECT moment, count(row_key) AS open FROM moments LEFT JOIN trips ON a <= moment AND moment < b GROUP BY moment
)
SELECT CAST(moment AS DATE), any_value(started), max(open), arg_max(moment, (open, -epoch_us(moment)))
FROM counted JOIN (SELECT CAST(a AS DATE) AS d, count(*) AS started FROM trips GROUP BY 1) ON d = CAST(moment AS DATE) GROUP BY 1"""
