"""Tests for data quality rule boundaries and the raw-to-Silver trip transformation."""

import math
from datetime import date, datetime

import pytest

from tests import rows
from tests.comparison import collect_tuples
from tripmart import schemas
from tripmart.operators import audits, quality
from tripmart.operators.trips import to_silver, with_silver_names

VALIDATION_CASES = [
    ({}, "valid"),
    (
        {"minutes": 1 / 600, "trip_distance": 0.01, "fare": 0.0, "passenger_count": 6},
        "valid",
    ),
    ({"trip_distance": math.nan, "fare": math.nan}, "valid"),
    ({"fare": -0.0}, "valid"),
    ({"pickup": None}, "null_pickup_datetime"),
    ({"pickup": None, "tpep_dropoff_datetime": None}, "null_pickup_datetime"),
    ({"tpep_dropoff_datetime": None}, "null_dropoff_datetime"),
    ({"minutes": 0}, "dropoff_before_pickup"),
    ({"minutes": -5, "passenger_count": 0}, "dropoff_before_pickup"),
    ({"trip_distance": 0.0}, "zero_or_negative_distance"),
    ({"trip_distance": -1.0, "fare": -1.0}, "zero_or_negative_distance"),
    ({"fare": -0.01}, "negative_fare"),
    ({"total_amount": -0.01}, "negative_total_amount"),
    ({"passenger_count": 0}, "zero_or_negative_passengers"),
    ({"passenger_count": -1, "trip_distance": None}, "zero_or_negative_passengers"),
]
UNCLASSIFIED_CASES = [
    ({"trip_distance": None, "passenger_count": None}, "null_trip_distance"),
    ({"fare": None}, "null_fare_amount"),
    ({"total_amount": None}, "null_total_amount"),
    ({"passenger_count": None}, "null_passenger_count"),
]


@pytest.fixture
def labelled(spark):
    """Return one trip per test case, with its expected strict validation result in ``source_file``."""
    return rows.create_df(
        spark,
        [
            rows.make_trip(source_file=outcome, **overrides)
            for overrides, outcome in VALIDATION_CASES + UNCLASSIFIED_CASES
        ],
    )


def test_only_rows_passing_all_rules_are_valid(labelled):
    assert (
        collect_tuples(quality.filter_valid_rows(labelled).select("source_file"))
        == [("valid",)] * 4
    )


def test_rejection_reports_first_failed_rule_and_ignores_null_conditions(labelled):
    rejected_df = quality.rejected_rows(labelled).select(
        "source_file", "dq_fail_reason"
    )
    assert collect_tuples(rejected_df) == [
        (outcome, outcome) for _, outcome in VALIDATION_CASES if outcome != "valid"
    ]


def test_strict_validation_also_rejects_unclassified_rows(labelled):
    rejected_df = quality.rejected_rows(labelled, strict=True).select(
        "source_file", "dq_fail_reason"
    )
    assert collect_tuples(rejected_df) == [
        (outcome, outcome)
        for _, outcome in VALIDATION_CASES + UNCLASSIFIED_CASES
        if outcome != "valid"
    ]


def test_run_stats_count_valid_rejected_and_unclassified_rows(labelled):
    assert collect_tuples(audits.compute_run_stats(labelled)) == [
        (19, 4, 11, 4, 1100 / 19)
    ]


def test_parses_rules_from_json(spark):
    rules = quality.parse_rules(
        """[{"reason": "it's far", "condition": "trip_distance < 50 OR ratecodeid = 5"}]"""
    )
    trips_df = rows.create_df(
        spark,
        [
            rows.make_trip(trip_distance=60.0),
            rows.make_trip(trip_distance=60.0, ratecodeid=5),
        ],
    )
    assert collect_tuples(
        quality.rejected_rows(trips_df, rules).select("ratecodeid", "dq_fail_reason")
    ) == [(1, "it's far")]


def test_all_rows_are_valid_without_rules(labelled):
    assert (
        quality.filter_valid_rows(labelled, []).count(),
        quality.rejected_rows(labelled, []).count(),
    ) == (19, 0)


def test_replacing_unknown_rule_raises_key_error():
    with pytest.raises(KeyError, match="too_far"):
        quality.replace_rule_condition(quality.TRIP_RULES, "too_far", "true")


def test_scorecard_is_red_at_threshold_but_alerts_only_above_it(spark):
    rejected_counts = {"green": 0, "yellow": 1, "red": 2, "alerting": 3}
    trips = [
        rows.make_trip(source_file=name, passenger_count=int(i >= rejected_count))
        for name, rejected_count in rejected_counts.items()
        for i in range(20)
    ]
    scorecard_df = (
        audits.build_delivery_scorecard(rows.create_df(spark, trips))
        .orderBy("rejected_rows")
        .select("status", "alert")
    )
    assert collect_tuples(scorecard_df) == [
        ("green", False),
        ("yellow", False),
        ("red", False),
        ("red", True),
    ]


@pytest.mark.parametrize(
    ("pickup", "dropoff", "seconds"),
    [
        ("2024-01-15 10:00:00.900", "2024-01-15 10:00:01.100", 1),
        ("2024-01-15 10:00:00.100", "2024-01-15 10:00:00.900", 0),
        ("2024-01-15 23:50:00", "2024-01-16 00:20:00", 1800),
        ("2024-03-10 01:50:00", "2024-03-10 03:10:00", 4800),
        ("1969-12-31 23:59:58.500", "1970-01-01 00:00:01.500", 3),
    ],
)
def test_duration_uses_wall_clock_timestamps_truncated_to_seconds(
    spark, pickup, dropoff, seconds
):
    trip = rows.make_trip(
        pickup=datetime.fromisoformat(pickup),
        tpep_dropoff_datetime=datetime.fromisoformat(dropoff),
    )
    assert collect_tuples(
        rows.create_valid_trips_df(spark, [trip]).select("trip_duration_minutes")
    ) == [(seconds / 60,)]


def test_calendar_features_use_pickup_time_even_in_dst_gap(spark):
    pickups = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 1, 15, 0, 5),
        datetime(2024, 1, 20, 23, 59),
    ]
    trips_df = rows.create_valid_trips_df(
        spark, [rows.make_trip(pickup=pickup) for pickup in pickups]
    )
    assert collect_tuples(
        trips_df.select("pickup_date", "pickup_hour", "day_of_week", "day_of_week_num")
    ) == [
        (date(2024, 3, 10), 2, "Sunday", 1),
        (date(2024, 1, 15), 0, "Monday", 2),
        (date(2024, 1, 20), 23, "Saturday", 7),
    ]


def test_silver_joins_pickup_and_dropoff_zones_independently_and_keeps_unmatched_trips(
    spark,
):
    bronze_df = rows.run(1).stamp(
        rows.create_df(
            spark,
            [rows.make_trip(1, 3), rows.make_trip(999, 1), rows.make_trip(6, None)],
        )
    )
    silver_df = to_silver(bronze_df, rows.zones(spark))
    assert (
        silver_df.columns == schemas.SILVER_TRIPS.names and len(silver_df.columns) == 33
    )
    assert collect_tuples(
        silver_df.select(
            "pickup_zone", "pickup_borough", "dropoff_zone", "dropoff_service_zone"
        )
    ) == [
        ("Airport", "North", "Quay", "Core"),
        (None, None, "Airport", "Airports"),
        (None, "South", None, None),
    ]


def test_source_column_renaming_is_case_insensitive(spark):
    source_df = spark.range(1).selectExpr(
        "id AS VendorID", "id AS PULocationID", "id AS other"
    )
    assert with_silver_names(source_df).columns == [
        "vendor_id",
        "pickup_location_id",
        "other",
    ]
