"""Transformations from raw trip records to Silver. None of them shuffle trips."""

from datetime import datetime

from pyspark.sql import DataFrame

from tripmart import schemas
from tripmart.functions import clock
from tripmart.functions.text import literal
from tripmart.operators import quality
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.zones import enrich_with_zones

# Maps source column names to Silver column names.
SILVER_COLUMN_MAPPING = {
    "vendorid": "vendor_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "ratecodeid": "rate_code_id",
    "pulocationid": "pickup_location_id",
    "dolocationid": "dropoff_location_id",
}

DURATION_SECONDS = clock.seconds_between("pickup_datetime", "dropoff_datetime")
ROUTE_IDS = ("pickup_location_id", "dropoff_location_id")
HAS_ROUTE = "pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL"


def with_audit_columns(
    df: DataFrame, batch_id: str, ingested_at: datetime
) -> DataFrame:
    """Return ``df`` with ``ingested_at``, its existing ``source_file`` and ``batch_id`` as the last columns."""
    return df.selectExpr(
        "* EXCEPT (source_file)",
        f"{clock.timestamp_literal(ingested_at)} AS ingested_at",
        "source_file",
        f"{literal(batch_id)} AS batch_id",
    )


def collect_source_files(df: DataFrame) -> set[str]:
    """Collect the distinct ``source_file`` names, one per landed file. Filtering on them lets scans skip other files."""
    return {row["source_file"] for row in df.select("source_file").distinct().collect()}


def with_silver_names(df: DataFrame) -> DataFrame:
    """Rename source columns to their Silver names, matching case-insensitively."""
    return df.withColumnsRenamed(SILVER_COLUMN_MAPPING)


def with_time_features(trips: DataFrame) -> DataFrame:
    """Add the pickup date, hour and weekday, and the trip duration in minutes."""
    return trips.selectExpr(
        "*",
        "CAST(pickup_datetime AS DATE) AS pickup_date",
        "hour(pickup_datetime) AS pickup_hour",
        f"{clock.day_name('dayofweek(pickup_datetime)')} AS day_of_week",
        "dayofweek(pickup_datetime) AS day_of_week_num",
        f"{DURATION_SECONDS} / 60 AS trip_duration_minutes",
    )


def prepare_valid_trips(
    df: DataFrame, rules: quality.Rules = quality.TRIP_RULES
) -> DataFrame:
    """Return valid raw or Bronze rows with Silver column names and time features, without zone enrichment."""
    return with_time_features(with_silver_names(quality.filter_valid_rows(df, rules)))


def to_silver(
    bronze: DataFrame, zones: DataFrame, rules: quality.Rules = quality.TRIP_RULES
) -> DataFrame:
    """Transform valid Bronze rows to the 33-column Silver schema. ``zones`` must be unique on ``locationid``."""
    return enrich_with_zones(
        prepare_valid_trips(bronze, rules), broadcast_if_small(zones)
    ).to(schemas.SILVER_TRIPS)
