"""Test the models against closed-form fits, exhaustive search and held-out trips."""

import itertools
import math
import random
from datetime import date, datetime, timedelta

import numpy
import pytest

from tests import rows
from tests.comparison import assert_same_rows, run_duckdb_query, collect_tuples
from tripmart.models import anomalies, clusters, forecast, tariff
from tripmart.models.duration import DurationModel
from tripmart.operators.days import DateRange
from tripmart.plans import models
from tripmart.plans.sql import LAYER_CTES

USABLE_TRIPS_CTE = f"WITH {LAYER_CTES}, usable AS (FROM trips WHERE trip_distance <= 100 AND trip_seconds BETWEEN 60 AND 10800)"


def test_tariffs_are_least_squares_fits(spark, any_dir):
    samples_sql = f"""{USABLE_TRIPS_CTE} SELECT vendorid, list([1, trip_distance, trip_seconds / 60, fare_amount]) FROM usable
                    WHERE ratecodeid = 1 AND fare_amount <= 500 GROUP BY ALL HAVING count(*) >= 30"""
    expected = []
    for vendor, samples in collect_tuples(run_duckdb_query(any_dir, samples_sql)):
        samples = numpy.array(samples)
        coefficients, squared_error, _, _ = numpy.linalg.lstsq(
            samples[:, :3], samples[:, 3]
        )
        expected.append(
            (
                vendor,
                len(samples),
                *coefficients.tolist(),
                math.sqrt(squared_error[0] / len(samples)),
            )
        )
    assert_same_rows(models.fare_model(spark, any_dir), expected)


def test_tariff_is_null_when_fit_is_rank_deficient(spark):
    collinear = [
        rows.make_trip(minutes=n, trip_distance=0.3 * n + 1, fare=float(n), vendorid=1)
        for n in range(1, 31)
    ]
    constant_distance = [
        rows.make_trip(minutes=n, trip_distance=0.1, vendorid=None)
        for n in range(1, 31)
    ]
    below_min_trips = [
        rows.make_trip(minutes=n, trip_distance=n % 7 + 1.0, vendorid=3)
        for n in range(1, 30)
    ]
    tariffs_df = tariff.fit_vendor_tariffs(
        rows.create_valid_trips_df(
            spark, collinear + constant_distance + below_min_trips
        )
    )
    assert_same_rows(
        tariffs_df,
        [(1, 30, None, None, None, None), (None, 30, None, None, None, None)],
    )


def test_duration_model_predicts_positive_duration_for_every_holdout_trip(
    spark, any_dir
):
    predictions = collect_tuples(models.trip_duration_model(spark, any_dir))
    holdout_sql = f"""{USABLE_TRIPS_CTE} SELECT tpep_pickup_datetime, pulocationid, dolocationid, trip_distance, trip_seconds / 60
                FROM usable WHERE pickup_date >= '2024-03-01'"""
    assert_same_rows(
        [row[:-1] for row in predictions], run_duckdb_query(any_dir, holdout_sql)
    )
    assert all(0 < row[-1] < math.inf for row in predictions)


@pytest.mark.parametrize("data", ["small_dir", "medium_dir"])
def test_duration_model_beats_constant_pace_baseline_on_holdout_month(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    pace_sql = f"{USABLE_TRIPS_CTE} SELECT sum(trip_seconds) / 60 / sum(trip_distance) FROM usable WHERE pickup_date < '2024-03-01'"
    [(minutes_per_mile,)] = collect_tuples(run_duckdb_query(data_dir, pace_sql))
    miles, actual, predicted = numpy.array(
        [row[3:] for row in collect_tuples(models.trip_duration_model(spark, data_dir))]
    ).T
    assert (
        abs(predicted - actual).mean()
        <= 0.7 * abs(miles * minutes_per_mile - actual).mean()
    )


def test_duration_model_saves_and_loads_and_has_no_target_leakage(spark, lake):
    training_trips = [
        rows.make_trip(trip_distance=float(miles), minutes=4 * miles)
        for miles in range(1, 40)
    ]
    model = DurationModel.fit(
        rows.create_valid_trips_df(spark, training_trips), rows.zones(spark)
    )
    table = lake.table("models", "duration")
    model.save(table)
    assert DurationModel.load(table) == model
    holdout_trips = [
        rows.make_trip(minutes=5),
        rows.make_trip(minutes=170, fare=300.0),
        rows.make_trip(None, 999),
    ]
    predictions = collect_tuples(
        model.predict(
            rows.create_valid_trips_df(spark, holdout_trips), rows.zones(spark)
        ).select("predicted_minutes")
    )
    assert [minutes for (minutes,) in predictions] == pytest.approx(
        [16, 16, 16], rel=0.01
    )


def test_forecast_is_no_worse_than_hour_of_week_mean_baseline(spark, any_dir):
    baseline_sql = f"""
        WITH {LAYER_CTES},
        used AS (FROM trips WHERE pickup_zone IS NOT NULL AND pickup_date BETWEEN '2024-01-01' AND '2024-03-31'),
        grid AS (
            SELECT pickup_zone, TIMESTAMP '2024-03-25' + to_hours(unnest(range(168))) AS hour_start
            FROM (SELECT DISTINCT pickup_zone FROM used WHERE pickup_date < '2024-03-25')
        )
        SELECT grid.pickup_zone, hour_start, count(*) FILTER (pickup_date >= '2024-03-25'),
               count(*) FILTER (pickup_date < '2024-03-25') / 12
        FROM grid LEFT JOIN used ON used.pickup_zone = grid.pickup_zone
            AND dayofweek(pickup_date) = dayofweek(hour_start) AND pickup_hour = hour(hour_start)
        GROUP BY ALL"""
    baseline = collect_tuples(run_duckdb_query(any_dir, baseline_sql))
    predictions = collect_tuples(models.zone_demand_forecast(spark, any_dir))
    assert_same_rows([row[:3] for row in predictions], [row[:3] for row in baseline])
    assert all(0 <= row[3] < math.inf for row in predictions)
    assert sum((row[2] - row[3]) ** 2 for row in predictions) <= 1.05 * sum(
        (row[2] - row[3]) ** 2 for row in baseline
    )


def test_forecast_reproduces_weekly_pattern_without_leaking_forecast_week(spark):
    training_period = DateRange(date(2024, 1, 1), date(2024, 1, 21))
    training_trips = [
        rows.make_trip(zone, pickup=datetime(2024, 1, day, zone))
        for zone in (1, 2)
        for day in (1, 8, 15)
    ]
    surge_trips = [
        rows.make_trip(zone, pickup=datetime(2024, 1, 22, 1)) for zone in (1, 3)
    ] * 50
    forecast_df = forecast.forecast_next_week(
        rows.create_valid_trips_df(spark, training_trips + surge_trips),
        rows.zones(spark),
        training_period,
    )
    assert sorted(
        collect_tuples(forecast_df.filter("forecast_trips > 0 OR actual_trips > 0"))
    ) == [
        ("Airport", datetime(2024, 1, 22, 1), 50, 1.0),
        ("Market", datetime(2024, 1, 22, 2), 0, 1.0),
    ]


def squared_error(profiles, labels):
    groups = (profiles[labels == label] for label in set(labels))
    return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)


def find_min_kmeans_error(profiles, k):
    """Return the lowest squared error from Lloyd's algorithm over all choices of k zones as initial centroids.

    If there are more than 300 choices, use 300 random initializations instead.
    """
    initializations = itertools.combinations(range(len(profiles)), k)
    if math.comb(len(profiles), k) > 300:
        initializations = (
            random.Random(seed).sample(range(len(profiles)), k) for seed in range(300)
        )
    errors = []
    for initial_indices in initializations:
        centroids = profiles[list(initial_indices)]
        for _ in range(20):
            labels = numpy.linalg.norm(profiles[:, None] - centroids, axis=2).argmin(
                axis=1
            )
            centroids = numpy.array(
                [profiles[labels == label].mean(axis=0) for label in set(labels)]
            )
        errors.append(squared_error(profiles, labels))
    return min(errors)


def test_clusters_converge_to_near_optimal_solution(spark, any_dir):
    hourly_shares_sql = ", ".join(
        f"avg((pickup_hour = {hour})::INT)" for hour in range(24)
    )
    profiles_sql = f"""WITH {LAYER_CTES} SELECT pickup_zone, count(*), [{hourly_shares_sql}] FROM trips WHERE pickup_zone IS NOT NULL
                    GROUP BY ALL HAVING count(*) >= 20"""
    zones = sorted(collect_tuples(run_duckdb_query(any_dir, profiles_sql)))
    result = sorted(collect_tuples(models.zone_profile_clusters(spark, any_dir)))
    assert [row[:2] for row in result] == [row[:2] for row in zones]
    if not zones:
        return
    profiles = numpy.array([row[2] for row in zones])
    labels = numpy.array([row[2] for row in result])
    assert list(dict.fromkeys(labels)) == [0, 1, 2, 3]
    centroids = numpy.array(
        [profiles[labels == label].mean(axis=0) for label in range(4)]
    )
    distances = numpy.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert [row[3] for row in result] == pytest.approx(
        distances[range(len(labels)), labels], abs=1e-9
    )
    assert [row[3] for row in result] == pytest.approx(distances.min(axis=1), abs=1e-9)
    assert squared_error(profiles, labels) <= 1.1 * find_min_kmeans_error(profiles, 4)


def test_equal_profiles_share_a_cluster(spark):
    trips = [
        rows.make_trip(zone, pickup=rows.MONDAY + timedelta(hours=zone % 2))
        for zone in (1, 2, 3, 4, 5)
    ]
    clusters_df = clusters.cluster_zone_profiles(
        rows.create_valid_trips_df(spark, trips), rows.zones(spark), min_trips=1
    )
    assert {
        name: (cluster_id, distance)
        for name, _, cluster_id, distance in collect_tuples(clusters_df)
    } == {
        **dict.fromkeys(["Airport", "Quay", "Unknown"], (0, 0)),
        **dict.fromkeys(["Hill", "Market"], (1, 0)),
    }


def test_every_raw_row_gets_a_finite_anomaly_score(spark, any_dir):
    scored_table = models.trip_anomaly_scores(spark, any_dir).toArrow()
    raw_trips_sql = (
        "SELECT source_file, tpep_pickup_datetime, total_amount FROM raw_trips"
    )
    assert_same_rows(
        scored_table.select(["source_file", "pickup_datetime", "total_amount"]),
        run_duckdb_query(any_dir, raw_trips_sql),
    )
    assert all(
        0 <= score < math.inf for score in scored_table["anomaly_score"].to_pylist()
    )


def test_anomalies_are_rare_but_include_extreme_outliers_that_pass_validation(
    spark, medium_dir
):
    outlier_condition = "trip_distance > 500 OR fare_amount > 900 OR dropoff_datetime > pickup_datetime + INTERVAL 20 HOURS"
    valid_df = models.trip_anomaly_scores(spark, medium_dir).filter("outcome = 'valid'")
    anomaly_rates = dict(
        collect_tuples(
            valid_df.selectExpr(
                f"{outlier_condition} AS absurd", "int(is_anomaly) AS flag"
            )
            .groupBy("absurd")
            .avg()
        )
    )
    assert anomaly_rates[True] > 0.95 and anomaly_rates[False] < 0.01


def test_injected_anomalies_are_flagged_with_expected_top_signal(spark):
    rng = random.Random(0)
    distances = [rng.uniform(1, 8) for _ in range(600)]
    normal_trips = [
        rows.make_trip(
            trip_distance=miles, minutes=miles * rng.uniform(4, 6), fare=3 * miles
        )
        for miles in distances
    ]
    overrides_by_signal = {
        "tip_share": {"tip_amount": 90.0, "total_amount": 102.0},
        "unexplained_total": {"total_amount": 70.0},
        "passengers": {"passenger_count": 9},
        "distance": {"trip_distance": math.inf},
    }
    anomalous_trips = [
        rows.make_trip(source_file=signal, **overrides)
        for signal, overrides in overrides_by_signal.items()
    ]
    scored_df = anomalies.compute_anomaly_scores(
        rows.create_df(spark, normal_trips + anomalous_trips), rows.zones(spark)
    )
    flagged_df = scored_df.filter("is_anomaly").select("source_file", "top_signal")
    assert dict(collect_tuples(flagged_df)) == {
        signal: signal for signal in overrides_by_signal
    }


def test_anomaly_scores_preserve_order_of_extreme_values_and_use_per_group_baselines(
    spark,
):
    normal_trips = [rows.make_trip()] * 300 + [
        rows.make_trip(ratecodeid=5, total_amount=1e6, source_file="usual there")
    ] * 300
    totals = {"huge": 1e5, "huger": 1e9, "broken": math.nan}
    anomalous_trips = [
        rows.make_trip(total_amount=total, source_file=name)
        for name, total in totals.items()
    ]
    scored_df = anomalies.compute_anomaly_scores(
        rows.create_df(spark, normal_trips + anomalous_trips), rows.zones(spark)
    ).filter("is_anomaly")
    flagged_df = scored_df.orderBy("anomaly_score").select(
        "source_file", "has_non_finite"
    )
    assert collect_tuples(flagged_df) == [
        ("broken", True),
        ("huge", False),
        ("huger", False),
    ]


def test_duration_model_handles_high_cardinality_boroughs(spark):
    zones_df = rows.zones(
        spark, [(zone_id, f"Borough {zone_id}", None, None) for zone_id in range(3_000)]
    )
    trips_df = rows.create_valid_trips_df(
        spark,
        [rows.make_trip(zone_id, zone_id * 7 % 3_000) for zone_id in range(3_000)],
    )
    predictions_df = (
        DurationModel.fit(trips_df, zones_df)
        .predict(trips_df, zones_df)
        .select("predicted_minutes")
    )
    assert [minutes for (minutes,) in collect_tuples(predictions_df)] == pytest.approx(
        [20] * 3_000, rel=0.01
    )
