"""Test the marts and reports on small datasets whose results can be verified by hand."""

import random
from datetime import date, datetime, timedelta

import pytest

from tests import rows
from tests.comparison import assert_same_rows, collect_tuples
from tripmart.operators import demand, fares, marts, reports
from tripmart.operators.trips import prepare_valid_trips
from tripmart.plans import audits
from tripmart.plans import marts as mart_plans
from tripmart.sources.inputs import create_dataframe

DAY = rows.MONDAY.date()


def monday_at(hour):
    return rows.MONDAY.replace(hour=hour)


def build_marts_from_raw(spark, trips):
    """Build the daily, hourly and route marts from raw trips."""
    valid_df = rows.create_valid_trips_df(spark, trips)
    zones_df = rows.zones(spark)
    return (
        marts.daily_revenue_by_zone(
            marts.aggregate_by_pickup(valid_df, zones_df, "pickup_date")
        ),
        marts.hourly_performance(marts.aggregate_totals(valid_df, "pickup_hour")),
        marts.route_summary(marts.aggregate_by_route(valid_df, zones_df)),
    )


def test_each_mart_excludes_only_trips_missing_its_grouping_keys(spark):
    daily_df, hourly_df, routes_df = build_marts_from_raw(
        spark,
        [
            rows.make_trip(
                1, 2, fare=10.0, total_amount=13.0, trip_distance=2.0, minutes=10
            ),
            rows.make_trip(
                1,
                2,
                fare=30.0,
                total_amount=34.0,
                trip_distance=8.0,
                minutes=20,
                passenger_count=3,
            ),
            rows.make_trip(1, 6, fare=5.0, trip_distance=1.0, minutes=45),
            rows.make_trip(None, 2, trip_distance=1.0, minutes=45),
        ],
    )
    assert collect_tuples(daily_df) == [(DAY, "North", "Airport", 3, 52.0, 5, 15.0)]
    assert collect_tuples(hourly_df) == [(10, 4, 30.0, 3.0, 6.0)]
    assert collect_tuples(routes_df) == [("Airport", "Market", 2, 5.0, 20.0)]


def test_speed_is_zero_for_subsecond_trips(spark):
    _, hourly_df, _ = build_marts_from_raw(spark, [rows.make_trip(minutes=0.001)])
    assert collect_tuples(hourly_df.select("avg_speed_mph")) == [(0.0,)]


def test_averages_ignore_nulls_allowed_by_relaxed_rules(spark):
    trips_df = prepare_valid_trips(
        rows.create_df(
            spark,
            [rows.make_trip(fare=None), rows.make_trip(fare=8.0, trip_distance=None)],
        ),
        rules=[],
    )
    routes_df = marts.route_summary(
        marts.aggregate_by_route(trips_df, rows.zones(spark))
    )
    assert collect_tuples(routes_df) == [("Airport", "Market", 2, 4.0, 8.0)]


def test_dq_summary_repeats_valid_count_per_reason_and_dq_health_deduplicates_it(spark):
    earlier_date = DAY - timedelta(days=1)
    later_date = date(2024, 2, 1)
    valid = [(DAY, None, None, 6), (earlier_date, None, None, 2)]
    rejected = [(None, DAY, "x", 1), (None, DAY, "y", 2), (None, later_date, "x", 3)]
    schema = "pickup_date date, ingestion_date date, dq_fail_reason string, trips long"
    summary_df = marts.data_quality_summary(
        create_dataframe(spark, valid + rejected, schema)
    )
    assert_same_rows(
        summary_df,
        [
            (DAY, "x", 1, 6),
            (DAY, "y", 2, 6),
            (earlier_date, None, None, 2),
            (later_date, "x", 3, None),
        ],
    )
    assert collect_tuples(reports.dq_health(summary_df)) == [(14, 6, 30.0, 8, 42.86)]


def test_overview_reports_unweighted_and_trip_weighted_averages(spark):
    daily_df, hourly_df, _ = build_marts_from_raw(
        spark,
        [rows.make_trip(1, fare=10.0, minutes=10)] * 3
        + [rows.make_trip(2, 1, monday_at(3), 50, 30.0)],
    )
    assert collect_tuples(reports.overview_kpis(daily_df, hourly_df)) == [
        (4, 60.0, 20.0, 30.0, 15.0, 20.0)
    ]


def test_hour_labels_use_am_pm_and_peak_hour_breaks_ties_by_earliest(spark):
    _, hourly_df, _ = build_marts_from_raw(
        spark,
        [rows.make_trip(pickup=monday_at(hour)) for hour in (23, 13, 13, 12, 12, 9, 0)],
    )
    labels = [
        label
        for (label,) in collect_tuples(
            reports.hourly_demand(hourly_df).select("hour_label")
        )
    ]
    assert labels == ["12 AM", "9 AM", "12 PM", "1 PM", "11 PM"]
    assert collect_tuples(reports.peak_hour(hourly_df)) == [(12, "12 PM", 2)]


def test_slowest_hours_rank_by_rounded_speed(spark):
    _, hourly_df, _ = build_marts_from_raw(
        spark,
        [
            rows.make_trip(pickup=monday_at(hour), minutes=60, trip_distance=miles)
            for hour, miles in [(1, 5.04), (2, 4.96)]
        ],
    )
    assert collect_tuples(reports.slowest_hours(hourly_df, k=1)) == [(1, 1, 60.0, 5.0)]


def test_unknown_zone_is_included_in_popular_routes_but_not_top_zones_or_top_routes(
    spark,
):
    _, _, routes_df = build_marts_from_raw(
        spark,
        [
            rows.make_trip(*pair)
            for pair in [(5, 1)] * 3 + [(3, 5)] * 2 + [(2, 1), (1, 3), (1, 2)]
        ],
    )
    assert [
        row[:3] for row in collect_tuples(reports.popular_routes(routes_df, k=1))
    ] == [("Unknown", "Airport", 3)]
    assert collect_tuples(reports.top_pickup_zones(routes_df, k=2)) == [
        ("Airport", 2),
        ("Quay", 2),
    ]
    assert collect_tuples(reports.top_routes(routes_df, k=2)) == [
        (1, "Airport", "Market", 1),
        (2, "Airport", "Quay", 1),
    ]


@pytest.mark.parametrize(
    ("query", "order"),
    [
        (
            mart_plans.daily_revenue_by_zone,
            lambda row: (-row.pickup_date.toordinal(), -row.total_revenue),
        ),
        (mart_plans.hourly_performance, lambda row: row.pickup_hour),
        (mart_plans.route_summary, lambda row: -row.total_trips),
        (mart_plans.daily_trend, lambda row: row.pickup_date),
        (mart_plans.daily_totals, lambda row: row.pickup_date),
        (mart_plans.top_revenue_zone_days, lambda row: -row.total_revenue_usd),
        (audits.dq_reason_counts, lambda row: (-row["count"], row.dq_fail_reason)),
    ],
)
def test_results_follow_documented_sort_order(spark, small_dir, query, order):
    sort_keys = [order(row) for row in query(spark, small_dir).collect()]
    assert sort_keys == sorted(sort_keys)


def test_refund_matches_at_most_one_trip_and_null_join_keys_never_match(spark):
    refund = {"fare": -12.0}
    trips = (
        [rows.make_trip()] * 2
        + [rows.make_trip(**refund)] * 3
        + [rows.make_trip(None), rows.make_trip(None, **refund)]
    )
    assert collect_tuples(fares.match_reversals(rows.create_df(spark, trips))) == [
        (DAY, 4, 2, 24.0)
    ]


def test_peak_concurrency_uses_half_open_intervals_and_counts_multi_day_trips(spark):
    next_day = rows.MONDAY + timedelta(days=1)
    intervals = [
        (rows.MONDAY, 3000),
        (next_day, 20),
        (next_day + timedelta(minutes=20), 5),
    ]
    trips_df = rows.create_valid_trips_df(
        spark,
        [
            rows.make_trip(pickup=pickup, minutes=minutes)
            for pickup, minutes in intervals
        ],
    )
    peaks_df = demand.compute_peak_concurrent_trips(trips_df, rows.zones(spark))
    assert_same_rows(
        peaks_df,
        [("North", DAY, 1, rows.MONDAY), ("North", next_day.date(), 2, next_day)],
    )


def test_peak_concurrency_matches_brute_force_across_midnight_and_days_without_pickups(
    spark,
):
    rng, intervals = random.Random(3), []
    for _ in range(300):
        offset = timedelta(
            days=rng.choice([-2, -1, 0, 3, 9]), seconds=20 * rng.randrange(-30, 30)
        )
        intervals.append(
            (datetime(1970, 1, 1) + offset, rng.choice([1, 2, 5, 1440, 3000, 9000]))
        )
    peaks = {}
    for timestamp in sorted({pickup for pickup, _ in intervals}):
        concurrency = sum(
            pickup <= timestamp < pickup + timedelta(minutes=minutes)
            for pickup, minutes in intervals
        )
        if concurrency > peaks.get(timestamp.date(), (0,))[0]:
            peaks[timestamp.date()] = (concurrency, timestamp)
    trips_df = rows.create_valid_trips_df(
        spark,
        [
            rows.make_trip(pickup=pickup, minutes=minutes)
            for pickup, minutes in intervals
        ],
    )
    expected = [("North", day, *peak) for day, peak in peaks.items()]
    assert_same_rows(
        demand.compute_peak_concurrent_trips(trips_df, rows.zones(spark)), expected
    )
