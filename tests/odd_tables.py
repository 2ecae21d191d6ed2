"""Small synthetic input tables covering the edge cases their schemas allow.

They contain NaN, infinities, negative zero, nulls in every nullable column, timestamps before 1970 and in a
DST gap, unusual file and zone names, deliveries missing from ``trip_files``, and heavily duplicated rows.
"""

import random
from datetime import date, datetime, timedelta

import pyarrow
import pyarrow.parquet
from pyspark.sql.pandas.types import to_arrow_schema

from tripmart import schemas
from tripmart.sources.inputs import INPUT_SCHEMAS

NAN, INF = float("nan"), float("inf")

ZONES = [
    (1, "North", "Airport", "Airports"),
    (2, "North", "Market", "Core"),
    (3, "South", "Market", "Core"),
    (4, "South", "market ", None),
    (5, None, "007", "Outer"),
    (6, "Unknown", "Unknown", "N/A"),
    (7, "South", None, "Outer"),
    (8, "East", 'Quay, "Old"\nPier\\', " Outer"),
    (9, "East", "Café", ""),
    (10, "East", "Café", "Outer"),
    (11, "West", "unknown", "Line\r\nbreak"),
    (12, "West", "Long " * 80, "#1"),
    (2**60, "West", "Unused", "Outer"),
]

ZONE_UPDATES = [
    (2, "North", "New Market", "Core", 5, datetime(2024, 4, 1)),
    (2, "North", "Newer Market", "Core", 6, datetime(2024, 4, 1)),
    (2, "North", "Old Market", "Core", 9, datetime(2024, 3, 1)),
    (4, "South", "market ", None, 1, datetime(2024, 4, 1)),
    (5, None, None, "Outer", 2, datetime(2024, 4, 1)),
    (5, None, None, "Outer", 2, datetime(2024, 4, 1)),
    (98, None, None, None, 3, datetime(2024, 4, 1)),
    (99, "West", "Found", "Outer", 4, datetime(2024, 4, 1)),
]

TRIP_FILES = [
    ("b.parquet", date(2024, 1, 1), date(2024, 1, 31), datetime(2024, 1, 31, 23, 59)),
    (
        "a 1+1=2%20.parquet",
        date(2024, 2, 1),
        date(2024, 2, 29),
        datetime(2024, 2, 12, 8),
    ),
    ("z[1]{x}'.parquet", date(2024, 1, 1), date(2024, 2, 29), datetime(2024, 2, 12, 8)),
    ("007.parquet", date(2024, 3, 1), date(2024, 3, 31), datetime(2024, 3, 1)),
    ("no rows.parquet", date(2024, 4, 1), date(2024, 4, 6), datetime(2024, 4, 8)),
]
DELIVERIES = [row[0] for row in TRIP_FILES[:4]] + ["Unlisted, too.parquet"]

_EDGE_CASE_PICKUPS = [
    datetime(1969, 12, 31, 23, 58, 30, 500000),
    datetime(2024, 3, 10, 1, 55),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 2, 29, 23, 59, 59, 900000),
    datetime(2024, 4, 10, 12),
    datetime(2099, 1, 1),
]


def _corrupt_row(rng, row, schema, protected_columns, probability):
    """Randomly replace values in ``row`` with nulls or numeric edge cases, except in ``protected_columns``."""
    edge_values = {
        schemas.DOUBLE: [None, None, 0.0, -0.0, -1.5],
        schemas.INT: [None, 0, -1],
    }
    return tuple(
        (
            value
            if field.name in protected_columns or rng.random() >= probability
            else rng.choice(edge_values.get(field.dataType, [None]))
        )
        for field, value in zip(schema, row, strict=True)
    )


def _generate_trip(rng):
    pickup = datetime(2024, 1, 1) + timedelta(
        days=rng.choice([42, rng.randrange(91)]), minutes=rng.randrange(1440)
    )
    pickup = rng.choice(_EDGE_CASE_PICKUPS) if rng.random() < 0.05 else pickup
    miles = rng.randrange(10, 900) / 100
    seconds = round(miles * 200 + rng.uniform(60, 400), 1)
    seconds = (
        rng.choice([0, -60, 0.2, 100_000, 20_000]) if rng.random() < 0.08 else seconds
    )
    fare = round(3 + 2.5 * miles + rng.choice([0] * 30 + [400]) + rng.random(), 2)
    tip = rng.choice([0.0, 2.35])
    total = round(fare + tip + 4.5 + rng.choice([0] * 8 + [1, -2.5]), 2)
    origin, destination = (
        rng.choice([1] * 6 + [2, 3] * 2 + list(range(1, 13)) + [98, 99])
        for _ in range(2)
    )
    if (origin, pickup.hour % 8) == (9, 0):
        miles, fare, tip, total = (
            rng.choice([value, NAN, INF]) for value in (miles, fare, tip, total)
        )
    row = (
        *(
            rng.choice([1, 1, 2, 2**55, 2**55 + 1]),
            pickup,
            pickup + timedelta(seconds=seconds),
            rng.randrange(1, 5),
        ),
        *(
            miles,
            rng.choice([1, 1, 1, 2]),
            rng.choice(["N", "N", "Y", "y", " N", ""]),
            origin,
            destination,
        ),
        *(
            rng.randrange(3),
            fare,
            0.5,
            0.5,
            tip,
            0.0,
            1.0,
            total,
            2.5,
            0.0,
            rng.choice(DELIVERIES),
        ),
    )
    return _corrupt_row(rng, row, schemas.RAW_TRIPS, {"source_file"}, 0.02)


def _make_refund(trip):
    return (*trip[:10], *(amount and -amount for amount in trip[10:19]), trip[19])


def _generate_requests(rng):
    rows, start = [], datetime(2024, 3, 10, 1, 30)
    for request_id in range(1500):
        elapsed = rng.randrange(7200)
        served_at = start + timedelta(seconds=elapsed + rng.choice([0, 0.25]))
        delay = (
            rng.choice([600, 600.000001, 4000, -5000])
            if rng.random() < 0.06
            else rng.randrange(20)
        )
        is_slow = (1500 < elapsed < 2900 or elapsed > 6500) and rng.random() < 0.3
        duration = (
            rng.choice([2.0, NAN, INF])
            if rng.random() < 0.03
            else rng.random() * (9 if is_slow else 1)
        )
        route = (rng.choice(["GET", "get"]), rng.choice(["/a", "/a", "/A", "", None]))
        status = rng.choice([200] * 30 + [404, 499, 500, 599, 600])
        row = (
            request_id,
            served_at,
            served_at + timedelta(seconds=delay),
            *route,
            status,
            duration,
            "/a?q=1",
        )
        rows.append(
            _corrupt_row(
                rng, row, schemas.API_REQUESTS, {"request_id", "logged_at"}, 0.02
            )
        )
    return rows + rng.sample(rows, 40) + [rows[0]] * 700


def _generate_gauges(rng):
    values_by_metric = {
        "bronze_rows_written": [5000.0, 7000.0],
        "silver_valid_rows": [3000.0],
        "silver_invalid_rows": [999.0, 1000.0],
        "silver_invalid_rate_pct": [4.9, 5.0, 10.0, 10.1, INF],
        "bronze_duration_seconds": [12.5],
        "silver_duration_seconds": [3600.0, 3601.0],
        "gold_duration_seconds": [80.0],
        "Silver_Invalid_Rows": [5000.0],
    }
    rows = [
        (
            "silent",
            9,
            datetime(2024, 3, 1),
            "silver_transform",
            "silver_valid_rows",
            None,
        )
    ]
    for _ in range(400):
        metric = rng.choice(list(values_by_metric))
        day = rng.randrange(1, 5)
        pushed_at = datetime(2024, 3, day, rng.randrange(2))
        job = rng.choice(["silver_transform", "other"])
        rows.append(
            (
                f"run{day}",
                rng.randrange(6),
                pushed_at,
                job,
                metric,
                rng.choice(values_by_metric[metric] + [None, NAN]),
            )
        )
    return rows + rows[:30]


def _generate_scrapes(rng):
    rows = []
    for target, handler in [(1, "/a"), (2, "/a"), (2, None)]:
        request_count = 0.0
        for step in range(90):
            request_count = (
                3.0 if rng.random() < 0.03 else request_count + rng.choice([0, 10, 40])
            )
            if target == 2 and 20 < step < 50:
                continue
            scrape_key = (
                target,
                datetime(2024, 3, 10, 1, 50) + timedelta(seconds=15 * step + target),
            )
            rows += [
                (
                    *scrape_key,
                    "http_requests_total",
                    "GET",
                    handler,
                    status,
                    None,
                    request_count,
                )
                for status in (200, None)
            ]
            buckets = {
                "0.5": 0.4,
                rng.choice(["2.5", "2.50"]): 0.7,
                "10.0": 0.9 if handler else 1,
                "+Inf": 1,
                "x": 1,
            }
            metric = "http_request_duration_seconds_bucket"
            rows += [
                (
                    *scrape_key,
                    metric,
                    "GET",
                    handler,
                    None,
                    le,
                    request_count * fraction // 1,
                )
                for le, fraction in buckets.items()
            ]
    rows += [
        (*row[:-1], rng.choice([row[-1], row[-1] + 1, NAN, INF]))
        for row in rng.sample(rows, 100)
    ]
    return [
        _corrupt_row(
            rng, row, schemas.METRIC_SCRAPES, {"target_id", "ts", "metric"}, 0.01
        )
        for row in rows
    ]


def generate_tables(seed=1):
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    trips = [_generate_trip(rng) for _ in range(1500)]
    duplicate_trips = [
        (*trip[:-1], rng.choice(DELIVERIES)) for trip in trips[:60] + [trips[1]] * 700
    ]
    trips += duplicate_trips + [
        _make_refund(trip) for trip in trips[40:80] + trips[40:70:3] * 2
    ]
    reissued = [
        trip for trip in trips if trip[-1] == DELIVERIES[1] and rng.random() < 0.9
    ]
    reissued += [
        (*_generate_trip(rng)[:-1], name)
        for name in (DELIVERIES[1], DELIVERIES[2], "brand new.parquet")
    ]
    rng.shuffle(trips)
    return {
        "raw_trips": trips,
        "reissued_trips": reissued,
        "trip_files": TRIP_FILES,
        "zone_lookup": ZONES,
        "zone_updates": ZONE_UPDATES,
        "api_requests": _generate_requests(rng),
        "stage_gauges": _generate_gauges(rng),
        "metric_scrapes": _generate_scrapes(rng),
    }


def write(folder, tables):
    """Write the tables as Parquet files in ``folder`` and return its path."""
    for name, rows in tables.items():
        schema = INPUT_SCHEMAS[name]
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        table = pyarrow.Table.from_pylist(records, to_arrow_schema(schema))
        pyarrow.parquet.write_table(table, f"{folder}/{name}.parquet")
    return str(folder)
