"""Edge cases (ties, nulls, even-count medians, midnight, half cents) on synthetic rows with hand-computed results."""

import math
from datetime import date, datetime, timedelta

import pytest

from tests import rows
from tests.comparison import assert_same_rows, collect_tuples
from tests.rows import MONDAY, TUESDAY, make_trip
from tripmart.functions.numbers import to_cents
from tripmart.plans import analytics, audits, monitoring, upkeep
from tripmart.sources.inputs import INPUT_SCHEMAS, create_dataframe


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that writes input tables (rows as dicts or tuples) and runs a predefined query on them."""

    def run_query(query, raw_trips=(), zone_lookup=rows.ZONES, **extra_tables):
        for name, table_rows in {
            "raw_trips": raw_trips,
            "zone_lookup": zone_lookup,
            **extra_tables,
        }.items():
            schema = INPUT_SCHEMAS[name]
            records = [
                (
                    row
                    if isinstance(row, dict)
                    else dict(zip(schema.names, row, strict=True))
                )
                for row in table_rows
            ]
            rows.deliver(tmp_path, f"{name}.parquet", records, schema)
        return query(spark, str(tmp_path))

    return run_query


def make_delivery(name, landed_day):
    return name, date(2024, 1, 10), date(2024, 1, 15), datetime(2024, 1, landed_day, 1)


def test_half_cents_round_away_from_zero(spark):
    expected = {
        1.005: 101,
        0.285: 29,
        2.675: 268,
        -1.005: -101,
        0.004999: 0,
        19.99: 1999,
        0.1 + 0.2: 30,
        1e15: 10**17,
    }
    expected |= dict.fromkeys([1e17, math.inf, None])
    amounts_df = create_dataframe(
        spark, [(amount,) for amount in [*expected, math.nan]], "amount double"
    )
    assert [
        value for (value,) in collect_tuples(amounts_df.selectExpr(to_cents("amount")))
    ] == [*expected.values(), None]


def test_dedup_keeps_earliest_delivery_and_breaks_ties_by_file_name(answer):
    files_by_fare = {
        10.0: ["late", "b", "B", "unlisted"],
        math.nan: ["unlisted", "late"],
    }
    files_by_fare |= {None: ["z", "y", "z"], -10.0: ["b"]}
    trips = [
        make_trip(fare=fare, source_file=name)
        for fare, names in files_by_fare.items()
        for name in names
    ]
    manifest = [
        make_delivery("late", 20),
        make_delivery("b", 16),
        make_delivery("B", 16),
    ]
    deduplicated_df = answer(upkeep.trip_dedup, trips, trip_files=manifest).select(
        "fare_amount", "source_file", "copies"
    )
    assert_same_rows(
        deduplicated_df,
        [(10.0, "B", 4), (math.nan, "late", 2), (None, "y", 3), (-10.0, "b", 1)],
    )


def test_reissue_diff_compares_duplicate_counts_in_reissued_files_only(answer):
    unchanged = [make_trip(fare=math.nan), make_trip(fare=None)]
    original_trips = [
        *unchanged,
        make_trip(),
        make_trip(),
        make_trip(fare=5.0),
        make_trip(source_file="other.parquet"),
    ]
    diff_df = answer(
        upkeep.reissue_diff,
        original_trips,
        reissued_trips=[make_trip(), make_trip(fare=6.0), *unchanged],
    )
    assert sorted(
        collect_tuples(diff_df.select("fare_amount", "old_copies", "new_copies"))
    ) == [
        (5, 1, 0),
        (6, 0, 1),
        (12, 2, 1),
    ]


def test_fare_audit_compares_rounded_cents_and_treats_null_charges_as_zero(answer):
    trips = [
        make_trip(fare=1.0, total_amount=1.005),
        make_trip(tip_amount=0.285),
        make_trip(extra=None),
        make_trip(mta_tax=math.inf),
    ]
    trips += [
        make_trip(vendorid=None, payment_type=None),
        make_trip(vendorid=2, fare=math.nan),
    ]
    audit_df = answer(audits.fare_component_audit, trips)
    assert_same_rows(audit_df, [(1, 1, 3, 1, 1, -28, 29), (None, None, 1, 0, 0, 0, 0)])


def test_fare_outliers_strictly_exceed_both_thresholds_from_interpolated_median(answer):
    fares_by_dropoff = {
        2: [10, 11, 12, 13, 14, 40],
        3: [10, 10, 10, 20, 20.005],
        4: [1, 1, 1, 99, math.inf],
        None: [1] * 5 + [99],
    }
    fares_by_dropoff[5] = [8, 10, 10, 12, 22]
    trips = [
        make_trip(1, dropoff_id, fare=float(fare))
        for dropoff_id, fares in fares_by_dropoff.items()
        for fare in fares
    ]
    outliers_df = answer(audits.route_fare_outliers, trips)
    assert sorted(collect_tuples(outliers_df)) == [
        (1, 2, MONDAY, 4000, 1250, 150),
        (1, 3, MONDAY, 2001, 1000, 0),
    ]


def test_delivery_lateness_uses_calendar_days_and_inclusive_period_bounds(answer):
    pickups = [
        datetime(2024, 1, 9, 23, 59),
        datetime(2024, 1, 10),
        datetime(2024, 1, 15, 23),
        datetime(2024, 1, 18),
    ]
    trips = [
        *(make_trip(pickup=pickup) for pickup in [*pickups, None]),
        make_trip(source_file="unlisted"),
    ]
    lateness_df = answer(
        audits.delivery_lateness,
        trips,
        trip_files=[make_delivery("a.parquet", 16), make_delivery("empty", 16)],
    )
    assert sorted(collect_tuples(lateness_df)) == [
        ("a.parquet", 5, 1, 1, 1, 3.5, 7),
        ("empty", 0, 0, 0, 0, None, None),
        ("unlisted", 1, 0, None, None, None, None),
    ]


def test_column_profile_counts_nan_and_signed_zero_once_and_uses_finite_min_max(answer):
    values = zip(
        [0.0, -0.0, math.nan, math.nan, -math.inf, -2.5, None],
        ["", "N", "n", "N ", "N", None, None],
    )
    trips = [make_trip(extra=extra, store_and_fwd_flag=flag) for extra, flag in values]
    stats_by_column = {
        row[1]: row[2:]
        for row in collect_tuples(answer(audits.bronze_column_profile, trips))
    }
    assert len(stats_by_column) == 19 and stats_by_column["extra"] == (
        7,
        1,
        4,
        -2.5,
        0,
        2,
    )
    assert stats_by_column["store_and_fwd_flag"] == (7, 2, 4, None, None, None)


def test_zone_coverage_assigns_first_matching_status(answer):
    zones = [
        *rows.ZONES,
        (7, "East", "Market", None),
        (8, None, "Unknown", None),
        (9, None, "quay", None),
    ]
    audit_df = answer(
        audits.zone_coverage_audit,
        [make_trip(None, 99), make_trip(1, 1, fare=-1.0), make_trip(1, None)],
        zones,
    )
    assert {row[0]: row[2:] for row in collect_tuples(audit_df)} == {
        None: ("null_id", 1, 1),
        99: ("unmatched", 0, 1),
        6: ("unnamed", 0, 0),
        1: ("ok", 2, 1),
        **dict.fromkeys([5, 8], ("unknown", 0, 0)),
        **dict.fromkeys([2, 7], ("shared_name", 0, 0)),
        **dict.fromkeys([3, 4, 9], ("ok", 0, 0)),
    }


def test_peak_window_wraps_past_midnight_and_breaks_ties_by_earliest_start(answer):
    hours_by_zone = {1: [23, 0, 1, 12], 2: [10], 3: [0], 6: [5]}
    trips = [
        make_trip(zone, pickup=MONDAY.replace(hour=hour))
        for zone, hours in hours_by_zone.items()
        for hour in hours
    ]
    peaks_df = answer(analytics.peak_demand_windows, trips)
    assert sorted(collect_tuples(peaks_df)) == [
        ("Airport", 23, 3, 4, 0.75),
        ("Market", 8, 1, 1, 1),
        ("Quay", 0, 1, 1, 1),
    ]


def test_rollup_depth_distinguishes_null_borough_from_subtotal(answer):
    zones = [(1, None, "Airport", None), (2, "North", "Market", None)]
    month = date(2024, 1, 1)
    rollup_df = answer(
        analytics.revenue_rollup,
        [
            make_trip(fare=10.0),
            make_trip(fare=10.0),
            make_trip(2, fare=40.0),
            make_trip(3),
        ],
        zones,
    )
    assert_same_rows(
        rollup_df,
        [
            (3, month, None, "Airport", 2, 20.0, 10.0),
            (3, month, "North", "Market", 1, 40.0, 40.0),
            (2, month, None, None, 2, 20.0, 10.0),
            (2, month, "North", None, 1, 40.0, 40.0),
            (1, month, None, None, 3, 60.0, 20.0),
            (0, None, None, None, 3, 60.0, 20.0),
        ],
    )


def test_revenue_trend_zero_fills_missing_days_and_excludes_trips_before_period(answer):
    fare_by_pickup = {
        datetime(2023, 12, 31): 99.0,
        datetime(2024, 1, 1): 10.0,
        datetime(2024, 1, 8): 25.0,
    }
    trend_df = answer(
        analytics.zone_revenue_trend,
        [
            make_trip(pickup=pickup, fare=fare)
            for pickup, fare in fare_by_pickup.items()
        ],
    )
    trend_by_day = {row[1]: row[2:] for row in collect_tuples(trend_df)}
    assert len(trend_by_day) == 91
    assert [trend_by_day[date(2024, 1, day)] for day in (1, 7, 8, 9, 15)] == [
        (10, 10, 10, None),
        (0, 10, 10, None),
        (25, 25, 35, 2.5),
        (0, 25, 35, None),
        (0, 0, 35, 0),
    ]


def test_demand_anomalies_use_strict_threshold_and_include_zero_trip_days(answer):
    last_day = datetime(2024, 3, 31)
    trips = (
        [make_trip(1, pickup=last_day)] * 3
        + [make_trip(2, pickup=last_day)] * 4
        + [make_trip(3, pickup=datetime(2024, 1, 1))] * 60
    )
    anomalies_df = answer(analytics.zone_demand_anomalies, trips)
    assert sorted(collect_tuples(anomalies_df)) == [
        ("Market", last_day.date(), 4, 0, 4),
        ("Quay", date(2024, 1, 29), 0, 15, -3.75),
    ]


def test_stage_run_audit_uses_latest_gauge_values_ignoring_null_and_nan(answer):
    samples = [
        (0, "bronze_rows_written", 500.0),
        (1, "bronze_rows_written", 90.0),
        (1, "bronze_rows_written", 100.0),
    ]
    samples += [
        (2, "bronze_rows_written", math.nan),
        (0, "silver_valid_rows", 80.0),
        (0, "silver_invalid_rows", 15.0),
    ]
    samples += [(0, "bronze_duration_seconds", 7.0)] * 2 + [
        (0, "gold_duration_seconds", None)
    ]
    gauges = [
        ("run", 1, MONDAY + timedelta(seconds=second), "job", metric, value)
        for second, metric, value in samples
    ]
    audit_df = answer(
        monitoring.stage_run_audit,
        stage_gauges=[*gauges, ("run", 2, MONDAY, "job", "other", None)],
    )
    assert sorted(collect_tuples(audit_df)) == [
        (1, "run", 100, 80, 15, 5, 1, 7),
        (2, "run", None, None, None, None, 0, None),
    ]


def test_net_revenue_deduplicates_refunds_and_does_not_match_partial_or_null_key_refunds(
    answer,
):
    refunded = [
        make_trip(),
        make_trip(source_file="b.parquet"),
        make_trip(passenger_count=2),
        make_trip(fare=-12.0),
        make_trip(fare=-12.0),
    ]
    unmatched = [
        make_trip(3, fare=20.0),
        make_trip(3, fare=-10.0),
        make_trip(None, fare=7.0),
        make_trip(None, fare=-7.0),
    ]
    assert collect_tuples(answer(audits.net_daily_revenue, refunded + unmatched)) == [
        (MONDAY.date(), 5, 63, 1, 12, 1, 12, 3, 39)
    ]


def test_restatement_impact_includes_removed_and_added_days(answer):
    original_trips = [
        make_trip(),
        make_trip(pickup=TUESDAY, fare=-5.0),
        make_trip(fare=99.0, source_file="other.parquet"),
    ]
    impact_df = answer(
        upkeep.restatement_impact,
        original_trips,
        reissued_trips=[make_trip(pickup=TUESDAY, fare=5.0)] * 2,
    )
    assert sorted(collect_tuples(impact_df)) == [
        ("a.parquet", MONDAY.date(), 1, 0, 12, 0, -12),
        ("a.parquet", TUESDAY.date(), 0, 2, 0, 10, 10),
    ]


def test_relaxed_rule_falls_through_to_next_failure_reason_or_unclassified(answer):
    changes = [{}, {"fare": math.nan}, {"fare": -3.0}, {"passenger_count": None}]
    impact_df = answer(
        upkeep.rule_change_impact,
        [make_trip(), *(make_trip(trip_distance=0.0, **change) for change in changes)],
    )
    assert sorted(collect_tuples(impact_df)) == [
        ("valid", "valid", 1, 12),
        ("zero_or_negative_distance", "negative_fare", 1, -3),
        ("zero_or_negative_distance", "unclassified", 1, 12),
        ("zero_or_negative_distance", "valid", 2, 12),
    ]


def test_zone_history_joins_pickup_and_dropoff_as_of_their_own_timestamps(answer):
    dropoff = MONDAY + timedelta(minutes=20)
    updates = [
        (1, "North", "Airport", "Airports", 9, MONDAY),
        (7, "West", "Fields", None, 4, dropoff),
    ]
    updates += [
        (1, None, "Airfield", None, 3, dropoff),
        (1, "North", "Overruled", None, 2, dropoff),
    ] * 2
    enriched_df = answer(
        upkeep.zone_history_enrich,
        [make_trip(1, 1), make_trip(7, 7)],
        zone_updates=updates,
    )
    assert [row[5:] for row in sorted(collect_tuples(enriched_df))] == [
        ("North", "Airport", None, None, "Airfield", dropoff),
        (None, None, None, "West", "Fields", dropoff),
    ]
