"""Individual transformation steps from landing to Gold, each run over all trips to help inspect a load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tripmart.operators import marts, quality
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.trips import ROUTE_IDS, to_silver, with_silver_names
from tripmart.operators.zones import filter_known_routes, enrich_with_zones
from tripmart.plans.common import (
    bronze_trips,
    raw_trips,
    build_route_mart,
    trips,
    zones,
)
from tripmart.plans.sql import AUDIT_COLUMNS, IS_VALID, LAYER_CTES, REASON
from tripmart.sources.inputs import read_input


def audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw rows with their audit columns: ingestion time, source file and batch ID."""
    return bronze_trips(spark, data_dir)


AUDIT_COLUMNS_SQL = f"SELECT * EXCLUDE (source_file), {AUDIT_COLUMNS} FROM raw_trips"


def dq_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``is_valid`` to each raw row: true if all rules pass, false if any fails, otherwise null (missing values)."""
    return raw_trips(spark, data_dir).selectExpr(
        "*", f"{quality.meets_all_rules()} AS is_valid"
    )


DQ_PREDICATE_SQL = f"SELECT *, {IS_VALID} AS is_valid FROM raw_trips"


def filter_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that pass all data quality rules."""
    return quality.filter_valid_rows(raw_trips(spark, data_dir))


FILTER_VALID_SQL = f"FROM raw_trips WHERE {IS_VALID}"


def filter_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that fail at least one data quality rule."""
    return dq_fail_reason(spark, data_dir).drop("dq_fail_reason")


FILTER_INVALID_SQL = f"FROM raw_trips WHERE NOT {IS_VALID}"


def dq_fail_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected raw rows, each labelled with the first rule it fails."""
    return quality.rejected_rows(raw_trips(spark, data_dir))


DQ_FAIL_REASON_SQL = (
    f"SELECT *, {REASON} AS dq_fail_reason FROM raw_trips WHERE NOT {IS_VALID}"
)


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the raw columns to their Silver names."""
    return with_silver_names(raw_trips(spark, data_dir))


RENAME_COLUMNS_SQL = """
SELECT * RENAME (
    vendorid AS vendor_id, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
    ratecodeid AS rate_code_id, pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id
) FROM raw_trips
"""


def trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid trip's pickup time, dropoff time and duration in minutes."""
    return trips(spark, data_dir).select(
        "pickup_datetime", "dropoff_datetime", "trip_duration_minutes"
    )


TRIP_DURATION_SQL = f"""
WITH {LAYER_CTES}
SELECT tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       trip_seconds / 60 AS trip_duration_minutes
FROM trips
"""


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid trip's pickup time with the derived date, hour and day of week."""
    feature_columns = ("pickup_date", "pickup_hour", "day_of_week", "day_of_week_num")
    return trips(spark, data_dir).select("pickup_datetime", *feature_columns)


CALENDAR_FEATURES_SQL = f"""
WITH {LAYER_CTES}
SELECT tpep_pickup_datetime AS pickup_datetime, pickup_date, pickup_hour, dayname(pickup_date) AS day_of_week,
       dayofweek(pickup_date)::INT + 1 AS day_of_week_num
FROM trips
"""


def zone_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid trip's pickup time and location IDs, enriched with pickup and dropoff zone attributes."""
    trip_locations = trips(spark, data_dir).select("pickup_datetime", *ROUTE_IDS)
    return enrich_with_zones(trip_locations, broadcast_if_small(zones(spark, data_dir)))


ZONE_ENRICH_SQL = f"""
WITH {LAYER_CTES}
SELECT tpep_pickup_datetime AS pickup_datetime, pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
       pickup_borough, pickup_zone, pickup_service_zone, dropoff_borough, dropoff_zone, dropoff_service_zone
FROM trips
"""


def silver_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project valid trips to the 33 Silver columns without writing them."""
    return to_silver(bronze_trips(spark, data_dir), zones(spark, data_dir))


SILVER_PROJECTION_SQL = f"""
WITH {LAYER_CTES}
SELECT vendorid AS vendor_id, ratecodeid AS rate_code_id, payment_type, store_and_fwd_flag,
       tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime, pickup_date, pickup_hour,
       dayname(pickup_date) AS day_of_week, dayofweek(pickup_date)::INT + 1 AS day_of_week_num,
       trip_seconds / 60 AS trip_duration_minutes, passenger_count, trip_distance, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge, airport_fee, total_amount,
       pulocationid AS pickup_location_id, pickup_zone, pickup_borough, pickup_service_zone,
       dolocationid AS dropoff_location_id, dropoff_zone, dropoff_borough, dropoff_service_zone,
       source_file, ingested_at, batch_id
FROM (SELECT * EXCLUDE (source_file), {AUDIT_COLUMNS} FROM trips)
"""


def filter_known_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the route mart to routes with known pickup and dropoff zones."""
    return filter_known_routes(build_route_mart(spark, data_dir))


FILTER_KNOWN_ZONES_SQL = (
    f"WITH {LAYER_CTES} FROM routes WHERE 'Unknown' NOT IN (pickup_zone, dropoff_zone)"
)


def dq_valid_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid trips per pickup date, as used in the data quality mart."""
    daily_totals = marts.aggregate_totals(trips(spark, data_dir), "pickup_date")
    return daily_totals.selectExpr("pickup_date AS dq_date", "trips AS valid_records")


DQ_VALID_DAILY_SQL = f"WITH {LAYER_CTES} SELECT pickup_date AS dq_date, count(*) AS valid_records FROM trips GROUP BY ALL"


def dq_invalid_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows per landing date and failure reason, as used in the data quality mart."""
    return (
        dq_fail_reason(spark, data_dir)
        .groupBy("source_file", "dq_fail_reason")
        .count()
        .join(read_input(spark, data_dir, "trip_files"), "source_file", "left")
        .groupBy(expr("date(landed_at) AS dq_date"), "dq_fail_reason")
        .agg(expr("sum(count) AS invalid_records"))
    )


DQ_INVALID_DAILY_SQL = f"""
WITH {LAYER_CTES}
SELECT landed_at::DATE AS dq_date, reason AS dq_fail_reason, count(*) AS invalid_records
FROM judged LEFT JOIN trip_files USING (source_file) WHERE NOT valid GROUP BY ALL
"""
