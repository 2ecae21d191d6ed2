"""Builders for small test datasets, with valid defaults for unspecified fields."""

from datetime import datetime, timedelta

import pyarrow
import pyarrow.parquet
from pyspark.sql.pandas.types import to_arrow_schema

from tripmart import schemas
from tripmart.jobs.run import Run
from tripmart.operators.trips import prepare_valid_trips
from tripmart.sources.inputs import create_dataframe

MONDAY = datetime(2024, 1, 15, 10)
TUESDAY = datetime(2024, 1, 16, 10)

ZONES = [
    (1, "North", "Airport", "Airports"),
    (2, "North", "Market", "Core"),
    (3, "South", "Quay", "Core"),
    (4, "South", "Hill", "Outer"),
    (5, "Unknown", "Unknown", None),
    (6, "South", None, "Outer"),
]


def run(day):
    """Return the ``Run`` for the given day in April 2024."""
    return Run.named(f"batch_202404{day:02}_020000_0000{day:02}")


def make_trip(origin=1, destination=2, pickup=MONDAY, minutes=20, fare=12.0, **columns):
    """Build a raw trip from valid defaults and the given overrides."""
    row = dict.fromkeys(schemas.RAW_TRIPS.names, 0.0) | {
        "vendorid": 1,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": (pickup or MONDAY) + timedelta(minutes=minutes),
        "passenger_count": 1,
        "trip_distance": 4.0,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": origin,
        "dolocationid": destination,
        "payment_type": 1,
        "fare_amount": fare,
        "total_amount": fare,
        "source_file": "a.parquet",
    }
    assert columns.keys() <= row.keys()
    return row | columns


def make_request(
    request_id, offset_seconds, duration=0.1, delay=1, handler="/a", status=200
):
    """Build an API request served ``offset_seconds`` after ``MONDAY`` and logged ``delay`` seconds later."""
    served_at = MONDAY + timedelta(seconds=offset_seconds)
    values = (
        request_id,
        served_at,
        served_at + timedelta(seconds=delay),
        "GET",
        handler,
        status,
        duration,
        "/a?q=1",
    )
    return dict(zip(schemas.API_REQUESTS.names, values, strict=True))


def create_df(spark, rows, schema=schemas.RAW_TRIPS):
    return create_dataframe(
        spark, [[row[name] for name in schema.names] for row in rows], schema
    )


def create_valid_trips_df(spark, rows):
    return prepare_valid_trips(create_df(spark, rows))


def zones(spark, rows=ZONES):
    return create_dataframe(spark, rows, schemas.ZONES)


def deliver(folder, file_name, rows, schema=schemas.DELIVERED_TRIPS):
    """Write ``rows`` to a single Parquet file in a landing folder."""
    folder.mkdir(parents=True, exist_ok=True)
    pyarrow.parquet.write_table(
        pyarrow.Table.from_pylist(rows, to_arrow_schema(schema)), folder / file_name
    )


def deliver_zones(folder, rows=ZONES):
    folder.mkdir(parents=True, exist_ok=True)
    lines = [
        "LocationID,Borough,Zone,service_zone",
        *(",".join(str(value or "") for value in row) for row in rows),
    ]
    (folder / "zone_lookup.csv").write_text("\n".join(lines) + "\n")
