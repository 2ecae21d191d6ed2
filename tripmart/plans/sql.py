"""Common table expressions that the queries' DuckDB statements share.

They restate the rules and marts from scratch, so that comparing a query with its SQL is a real test.
"""

# The rules and their reasons, in order.
CHECKS = {
    "null_pickup_datetime": "tpep_pickup_datetime IS NOT NULL",
    "null_dropoff_datetime": "tpep_dropoff_datetime IS NOT NULL",
    "dropoff_before_pickup": "tpep_dropoff_datetime > tpep_pickup_datetime",
    "zero_or_negative_distance": "trip_distance > 0",
    "negative_fare": "fare_amount >= 0",
    "negative_total_amount": "total_amount >= 0",
    "zero_or_negative_passengers": "passenger_count > 0",
}
IS_VALID = "(" + " AND ".join(CHECKS.values()) + ")"
REASON = (
    "CASE "
    + " ".join(
        f"WHEN NOT ({check}) THEN '{reason}'" for reason, check in CHECKS.items()
    )
    + " END"
)

AUDIT_COLUMNS = """
TIMESTAMP '2024-04-10 02:00:00' AS ingested_at, source_file, 'batch_20240410_020000_a1b2c3' AS batch_id"""


def trip_layer_ctes(source: str) -> str:
    """``judged`` rows, valid ``trips`` and the ``daily``, ``hourly`` and ``routes`` marts of ``source``."""
    return f"""
judged AS (
    SELECT *, {IS_VALID} AS valid, {REASON} AS reason, tpep_pickup_datetime::DATE AS pickup_date,
           hour(tpep_pickup_datetime)::INT AS pickup_hour,
           date_diff('second', date_trunc('second', tpep_pickup_datetime), date_trunc('second', tpep_dropoff_datetime))
               AS trip_seconds
    FROM {source}
),
trips AS (
    SELECT judged.*, p.zone AS pickup_zone, p.borough AS pickup_borough, p.service_zone AS pickup_service_zone,
           d.zone AS dropoff_zone, d.borough AS dropoff_borough, d.service_zone AS dropoff_service_zone
    FROM judged
    LEFT JOIN zone_lookup p ON p.locationid = pulocationid
    LEFT JOIN zone_lookup d ON d.locationid = dolocationid
    WHERE valid
),
daily AS (
    SELECT pickup_date, pickup_borough, pickup_zone, count(*) AS total_trips, sum(total_amount) AS total_revenue,
           sum(passenger_count)::BIGINT AS total_passengers, avg(fare_amount) AS avg_fare
    FROM trips WHERE pickup_zone IS NOT NULL GROUP BY ALL
),
hourly AS (
    SELECT pickup_hour, count(*) AS total_trips, avg(trip_seconds) / 60 AS avg_duration_minutes,
           avg(trip_distance) AS avg_distance_miles,
           if(sum(trip_seconds) > 0, sum(trip_distance) / (sum(trip_seconds) / 3600), 0) AS avg_speed_mph
    FROM trips GROUP BY ALL
),
routes AS (
    SELECT pickup_zone, dropoff_zone, count(*) AS total_trips, avg(trip_distance) AS avg_distance,
           avg(fare_amount) AS avg_fare
    FROM trips WHERE pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL GROUP BY ALL
)"""


LAYER_CTES = trip_layer_ctes("raw_trips")

UPDATED_ZONES_CTES = """
winners AS (
    SELECT locationid, borough, zone, service_zone FROM zone_updates
    QUALIFY row_number() OVER (PARTITION BY locationid ORDER BY published_at DESC, update_id DESC) = 1
),
updated_zones AS (FROM winners UNION ALL BY NAME SELECT * FROM zone_lookup ANTI JOIN winners USING (locationid))"""


def request_window_ctes(seconds: int, condition: str = "true") -> str:
    """``windowed``: each distinct request that meets ``condition``, once per sliding window that holds it."""
    return f"""
windowed AS (
    SELECT *, time_bucket(INTERVAL 15 SECOND, ts) + to_seconds(unnest(generate_series(15, {seconds}, 15))) AS window_end
    FROM (SELECT DISTINCT * EXCLUDE (request_path) FROM api_requests WHERE ts IS NOT NULL AND {condition})
)"""


# Over ``windowed``: the windows whose 95th percentile is over two seconds, each with the start of its run.
BREACH_CTES = """
breaching AS (
    SELECT window_end, handler, quantile_cont(duration_seconds, 0.95) AS p95,
           window_end - to_seconds(15 * row_number() OVER (PARTITION BY handler ORDER BY window_end)) AS run
    FROM windowed WHERE isfinite(duration_seconds) GROUP BY window_end, handler HAVING p95 > 2
),
breaches AS (SELECT * EXCLUDE (run), min(window_end) OVER (PARTITION BY handler, run) AS breach_start FROM breaching)"""
