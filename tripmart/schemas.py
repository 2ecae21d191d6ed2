"""Schema definitions and validation for the input and lake tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
WALL_CLOCK = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a column is missing, unknown or of the wrong type."""


def _build_schema(*base_schemas: StructType, **column_types: DataType) -> StructType:
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# The 19 source file columns, lowercased and in file order.
DELIVERED_TRIPS = _build_schema(
    vendorid=BIGINT,
    tpep_pickup_datetime=WALL_CLOCK,
    tpep_dropoff_datetime=WALL_CLOCK,
    passenger_count=INT,
    trip_distance=DOUBLE,
    ratecodeid=INT,
    store_and_fwd_flag=STRING,
    pulocationid=BIGINT,
    dolocationid=BIGINT,
    payment_type=INT,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    improvement_surcharge=DOUBLE,
    total_amount=DOUBLE,
    congestion_surcharge=DOUBLE,
    airport_fee=DOUBLE,
)
RAW_TRIPS = _build_schema(DELIVERED_TRIPS, source_file=STRING)
TRIP_FILES = _build_schema(
    source_file=STRING, period_start=DATE, period_end=DATE, landed_at=WALL_CLOCK
)

ZONES = _build_schema(
    locationid=BIGINT, borough=STRING, zone=STRING, service_zone=STRING
)
ZONE_UPDATES = _build_schema(ZONES, update_id=BIGINT, published_at=WALL_CLOCK)

AUDIT = _build_schema(ingested_at=WALL_CLOCK, source_file=STRING, batch_id=STRING)
BRONZE_TRIPS = _build_schema(DELIVERED_TRIPS, AUDIT)
BRONZE_ZONES = _build_schema(ZONES, AUDIT)

# The 33 Silver columns, in the order that downstream consumers expect.
SILVER_TRIPS = _build_schema(
    vendor_id=BIGINT,
    rate_code_id=INT,
    payment_type=INT,
    store_and_fwd_flag=STRING,
    pickup_datetime=WALL_CLOCK,
    dropoff_datetime=WALL_CLOCK,
    pickup_date=DATE,
    pickup_hour=INT,
    day_of_week=STRING,
    day_of_week_num=INT,
    trip_duration_minutes=DOUBLE,
    passenger_count=INT,
    trip_distance=DOUBLE,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    improvement_surcharge=DOUBLE,
    congestion_surcharge=DOUBLE,
    airport_fee=DOUBLE,
    total_amount=DOUBLE,
    pickup_location_id=BIGINT,
    pickup_zone=STRING,
    pickup_borough=STRING,
    pickup_service_zone=STRING,
    dropoff_location_id=BIGINT,
    dropoff_zone=STRING,
    dropoff_borough=STRING,
    dropoff_service_zone=STRING,
    source_file=STRING,
    ingested_at=WALL_CLOCK,
    batch_id=STRING,
)

API_REQUESTS = _build_schema(
    request_id=BIGINT,
    ts=WALL_CLOCK,
    logged_at=WALL_CLOCK,
    method=STRING,
    handler=STRING,
    status_code=INT,
    duration_seconds=DOUBLE,
    request_path=STRING,
)
STAGE_GAUGES = _build_schema(
    run_id=STRING,
    site_id=BIGINT,
    ts=WALL_CLOCK,
    job=STRING,
    metric=STRING,
    value=DOUBLE,
)
METRIC_SCRAPES = _build_schema(
    target_id=BIGINT,
    ts=WALL_CLOCK,
    metric=STRING,
    method=STRING,
    handler=STRING,
    status_code=INT,
    le=STRING,
    value=DOUBLE,
)


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(expected, IntegralType):
        return isinstance(actual, IntegralType)
    if expected == DOUBLE:
        return isinstance(actual, NumericType)
    return actual == expected or (expected == WALL_CLOCK and actual == TimestampType())


def check_columns(actual: StructType, expected: StructType, label: str) -> None:
    """Raise a ``SchemaError``, prefixed with ``label``, for the first missing or incompatible expected column."""
    actual_types = {field.name.lower(): field.dataType for field in actual}
    for field in expected:
        actual_type = actual_types.get(field.name.lower())
        if actual_type is None:
            raise SchemaError(f"{label}: column '{field.name}' is missing")
        if not _is_compatible_type(actual_type, field.dataType):
            raise SchemaError(
                f"{label}: column '{field.name}' is {actual_type.simpleString()}, expected {field.dataType.simpleString()}"
            )


def conform_to_schema(df: DataFrame, schema: StructType, label: str) -> DataFrame:
    """Select exactly the columns in ``schema``, matching names case-insensitively.

    Compatible numeric types and timezone-aware timestamps are cast. A missing column or any other type
    mismatch raises a ``SchemaError`` naming ``label`` and the column, before any data is read.
    """
    check_columns(df.schema, schema, label)
    return df.to(schema)
