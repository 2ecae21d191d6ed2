"""Tests that route estimates stay within their error bounds and sigma clipping matches a brute-force reference."""

import statistics
from fractions import Fraction

from tests import rows
from tests.comparison import (
    assert_close_in_rank,
    assert_same_rows,
    run_duckdb_query,
    collect_tuples,
)
from tripmart.operators import clipping, routes
from tripmart.plans import analytics
from tripmart.plans.sql import LAYER_CTES

ROUTED_TRIPS_CTE = f"WITH {LAYER_CTES}, routed AS (FROM trips WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL)"


def test_travel_time_estimates_are_within_rank_error(spark, any_dir):
    sql = f"""WITH {LAYER_CTES} SELECT pickup_zone, dropoff_zone, list_sort(list(trip_seconds / 60)) FROM trips
                    WHERE pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL GROUP BY ALL"""
    durations_by_route = {
        row[:2]: row[2] for row in collect_tuples(run_duckdb_query(any_dir, sql))
    }
    result = collect_tuples(analytics.approx_route_travel_times(spark, any_dir))
    assert sorted(row[:2] for row in result) == sorted(durations_by_route)
    for origin, destination, trip_count, median, upper_quantile in result:
        sorted_durations = durations_by_route[origin, destination]
        assert trip_count == len(sorted_durations)
        assert_close_in_rank(median, upper_quantile, sorted_durations)


def test_travel_time_estimates_are_within_rank_error_across_many_partitions(spark):
    trips_df = spark.range(200_000, numPartitions=40).selectExpr(
        "1L AS pickup_location_id",
        "2L AS dropoff_location_id",
        "double(id * 7919 % 200000) AS trip_duration_minutes",
    )
    [(_, _, trip_count, median, upper_quantile)] = collect_tuples(
        routes.estimate_travel_times(trips_df, rows.zones(spark))
    )
    assert_close_in_rank(median, upper_quantile, range(trip_count))


def check_distinct_routes(spark, data_dir):
    counts_sql = "count(*), count(DISTINCT (pulocationid, dolocationid)) FROM routed GROUP BY 1, 2"
    sql = f"""{ROUTED_TRIPS_CTE} SELECT 'day', pickup_date, {counts_sql}
                    UNION ALL SELECT 'month', date_trunc('month', pickup_date)::DATE, {counts_sql}
                    UNION ALL SELECT 'all', NULL, {counts_sql}"""
    exact_counts = {
        row[:3]: row[3] for row in collect_tuples(run_duckdb_query(data_dir, sql))
    }
    estimates = collect_tuples(analytics.approx_distinct_routes(spark, data_dir))
    assert_same_rows([row[:3] for row in estimates], list(exact_counts))
    assert all(
        abs(row[3] - exact_counts[row[:3]]) <= max(2, 0.05 * exact_counts[row[:3]])
        for row in estimates
    )


def test_distinct_route_counts_are_within_five_percent(spark, any_dir):
    check_distinct_routes(spark, any_dir)


def test_distinct_route_counts_are_within_five_percent_with_saturated_sketches(
    spark, medium_dir
):
    check_distinct_routes(spark, medium_dir)


def compute_clipped_stats(seconds):
    inliers, iterations = [Fraction(value) for value in seconds], 0
    while len(inliers) > 1:
        mean, variance = statistics.mean(inliers), statistics.variance(inliers)
        next_inliers = [
            value for value in inliers if (value - mean) ** 2 <= 9 * variance
        ]
        if len(next_inliers) == len(inliers):
            break
        inliers, iterations = next_inliers, iterations + 1
    return (
        len(seconds),
        len(inliers),
        iterations,
        statistics.fmean(seconds) / 60,
        float(statistics.mean(inliers)) / 60,
    )


def compute_clipped_route_stats(data_dir):
    sql = f"{ROUTED_TRIPS_CTE} SELECT pulocationid, dolocationid, list(trip_seconds) FROM routed GROUP BY ALL"
    return [
        (*route, *compute_clipped_stats(seconds))
        for *route, seconds in collect_tuples(run_duckdb_query(data_dir, sql))
    ]


def test_clipping_matches_brute_force(spark, any_dir):
    assert_same_rows(
        analytics.route_duration_clipping(spark, any_dir),
        compute_clipped_route_stats(any_dir),
    )


def test_clipping_keeps_trips_at_threshold_and_removes_outliers_iteratively(spark):
    minutes_by_dropoff = {
        1: [10] * 17 + [3, 17],
        2: [10] * 30 + [10**power for power in range(2, 8)],
        3: [7],
    }
    trips_df = rows.create_valid_trips_df(
        spark,
        [
            rows.make_trip(1, dropoff_id, minutes=value)
            for dropoff_id, values in minutes_by_dropoff.items()
            for value in values
        ],
    )
    result_df = clipping.sigma_clip_route_durations(trips_df)
    assert sorted(row[1:5] for row in collect_tuples(result_df)) == [
        (1, 19, 19, 0),
        (2, 36, 30, 6),
        (3, 1, 1, 0),
    ]
