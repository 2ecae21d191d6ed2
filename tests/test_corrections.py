"""Test that each correction matches a clean load, recovers from partial failures and is idempotent."""

from datetime import datetime

import pytest

from tests import lakes, rows
from tests.comparison import assert_same_rows, collect_tuples
from tests.lakes import Killed, failing_at
from tripmart import schemas
from tripmart.jobs import corrections, lookup
from tripmart.jobs.bronze import run_bronze
from tripmart.operators import quality
from tripmart.operators.zones import check_unique_locations
from tripmart.sources.inputs import create_dataframe
from tripmart.sources.tables import MissingTableError

DELIVERY_A = {
    "a.parquet": [rows.make_trip(), rows.make_trip(2, 1), rows.make_trip(fare=-1.0)]
}
B = {
    "b.parquet": [
        rows.make_trip(),
        rows.make_trip(3, 4, rows.TUESDAY, fare=float("nan")),
        rows.make_trip(minutes=0),
    ]
}
DELIVERY_C = {"c.parquet": [rows.make_trip(fare=30.0)]}


def crash_at_each_point(crash_points, job):
    for method, table in crash_points:
        with failing_at(method, table), pytest.raises(Killed):
            job()


def test_rollback_matches_load_without_the_batch(lake):
    expected = lakes.create_sibling_lake(lake)
    for day, deliveries in enumerate([DELIVERY_A, B, DELIVERY_C], start=1):
        lakes.load(lake, day, deliveries)
        if deliveries is not B:
            lakes.load(expected, day, deliveries)
    unaffected_mtimes = lakes.get_file_mtimes(lake, "source_file=a")

    def rollback():
        return corrections.rollback_batch(lake, rows.run(2).batch_id)

    crash_at_each_point(
        [("overwrite", "hourly_performance"), ("clear_partitions", "silver_trips")],
        rollback,
    )
    assert rollback()
    lakes.assert_same_tables(lake, expected)
    assert lakes.get_file_mtimes(lake, "source_file=a") == unaffected_mtimes

    mtimes_before_rerun = lakes.get_file_mtimes(lake)
    assert not rollback() and not corrections.rollback_batch(lake, "*")
    assert lakes.get_file_mtimes(lake) == mtimes_before_rerun
    assert lakes.load(lake, 4, {})["bronze_rows_written"] == len(B["b.parquet"])


def test_rollback_removes_zone_lookup_loaded_by_the_batch(lake):
    expected = lakes.create_sibling_lake(lake)
    lakes.load(expected, 2, DELIVERY_A)
    lakes.load(lake, 1, DELIVERY_A, [(1, "North", "Misnamed", None)])
    corrections.rollback_batch(lake, rows.run(1).batch_id)
    with pytest.raises(MissingTableError, match="rolled back"):
        lookup.backfill_zone_names(lake)
    lakes.load(lake, 2, {})
    lakes.assert_same_tables(lake, expected)


def test_restatement_replaces_delivery_even_in_layer_with_no_replacement_rows(
    spark, lake
):
    reissue = {"b.parquet": [rows.make_trip(fare=15.0)], **DELIVERY_C}
    expected = lakes.create_sibling_lake(lake)
    lakes.load(expected, 1, DELIVERY_A)
    lakes.load(expected, 2, reissue)
    lakes.load(lake, 1, DELIVERY_A | B)
    unaffected_mtimes = lakes.get_file_mtimes(lake, "source_file=a")
    reissued_df = rows.create_df(
        spark,
        [
            trip | {"source_file": name}
            for name, trips in reissue.items()
            for trip in trips
        ],
    )

    def restate():
        return corrections.restate_deliveries(lake, reissued_df, rows.run(2))

    crash_points = [
        ("mark_finished", "silver_trips"),
        ("clear_partitions", "quarantine_trips"),
    ]
    crash_at_each_point([*crash_points, ("overwrite", "route_summary")], restate)
    assert restate() == set(reissue)
    lakes.assert_same_tables(lake, expected)
    assert lakes.get_file_mtimes(lake, "source_file=a") == unaffected_mtimes

    mtimes_before_rerun = lakes.get_file_mtimes(lake)
    restate()
    assert lakes.get_file_mtimes(lake) == mtimes_before_rerun


def test_rerunning_old_restatement_does_not_overwrite_newer_one(spark, lake):
    lakes.load(lake, 1, DELIVERY_A)
    for day, fare in [(2, 20.0), (3, 30.0), (2, 20.0)]:
        corrections.restate_deliveries(
            lake, rows.create_df(spark, [rows.make_trip(fare=fare)]), rows.run(day)
        )
    assert collect_tuples(lake.mart("route_summary").read()) == [
        ("Airport", "Market", 1, 4.0, 30.0)
    ]


RELAXED_RULES = quality.replace_rule_condition(
    quality.TRIP_RULES, "zero_or_negative_distance", "trip_distance >= 0"
)


@pytest.mark.parametrize(
    "stops",
    [
        [],
        [
            ("append", "silver_trips"),
            ("replace_contents", "quarantine_trips"),
            ("overwrite", "route_summary"),
        ],
    ],
    ids=["undisturbed", "stopped"],
)
def test_replay_matches_clean_load_with_new_rules(lake, stops):
    deliveries = DELIVERY_A | {
        "b.parquet": [rows.make_trip(trip_distance=0.0)] * 2,
        "c.parquet": [
            rows.make_trip(),
            rows.make_trip(3, trip_distance=0.0),
            rows.make_trip(trip_distance=0.0, fare=-1.0),
        ],
    }
    expected = lakes.create_sibling_lake(lake)
    lakes.load(expected, 1, deliveries, rules=RELAXED_RULES)
    lakes.load(lake, 1, deliveries)
    unaffected_mtimes = lakes.get_file_mtimes(
        lake, "_trips/batch_id=batch_20240401_020000_000001/source_file=a"
    )

    crash_at_each_point(
        stops, lambda: corrections.replay_quarantine(lake, RELAXED_RULES)
    )
    corrections.replay_quarantine(lake, RELAXED_RULES)
    lakes.assert_same_tables(lake, expected)
    assert (
        unaffected_mtimes
        and unaffected_mtimes.items() <= lakes.get_file_mtimes(lake).items()
    )

    mtimes_before_rerun = lakes.get_file_mtimes(lake, "_trips/")
    assert (
        corrections.replay_quarantine(lake, RELAXED_RULES).filter("recovered").isEmpty()
    )
    assert lakes.get_file_mtimes(lake, "_trips/") == mtimes_before_rerun


def test_replay_rejects_rules_that_affect_rows_outside_quarantine(lake):
    trips = [
        rows.make_trip(),
        rows.make_trip(passenger_count=0),
        rows.make_trip(passenger_count=None, fare=50.0),
    ]
    lakes.load(lake, 1, {"a.parquet": trips})
    mtimes_before = lakes.get_file_mtimes(lake, "_trips/")
    rules_without_passenger_check = quality.TRIP_RULES[:-1]
    stricter_rule_sets = [
        (*quality.TRIP_RULES, quality.Rule("dear", f"fare_amount < {limit}"))
        for limit in (10, 40)
    ]
    for rules in (rules_without_passenger_check, *stricter_rule_sets):
        with pytest.raises(ValueError, match="not in Quarantine"):
            corrections.replay_quarantine(lake, rules)
    assert lakes.get_file_mtimes(lake, "_trips/") == mtimes_before


def test_replay_keeps_row_quarantined_as_unclassified_when_rule_evaluates_to_null(lake):
    lakes.load(
        lake,
        1,
        {"a.parquet": [rows.make_trip(trip_distance=0.0, passenger_count=None)]},
    )
    corrections.replay_quarantine(lake, RELAXED_RULES)
    assert collect_tuples(lake.quarantine_trips.read().select("dq_fail_reason")) == [
        ("unclassified",)
    ]


def test_zone_updates_propagate_to_lookup_silver_and_marts(spark, lake):
    deliveries = DELIVERY_A | B | {"d.parquet": [rows.make_trip(1, 7)]}
    new_zones = [
        *rows.ZONES[:2],
        (3, None, "Market", None),
        *rows.ZONES[3:],
        (7, "West", "Fields", "Outer"),
    ]
    expected = lakes.create_sibling_lake(lake)
    lakes.load(expected, 1, deliveries, new_zones)
    lakes.load(lake, 1, deliveries)
    unaffected_mtimes = lakes.get_file_mtimes(lake, "source_file=a")
    earlier_ts = datetime(2024, 3, 1)
    later_ts = datetime(2024, 4, 1)
    superseded = [(3, "x", "x", "x", 1, later_ts), (3, "y", "y", "y", 9, earlier_ts)]
    changes = [
        (*new_zones[2], 2, later_ts),
        *superseded,
        (*new_zones[6], 3, earlier_ts),
    ]
    updates_df = create_dataframe(spark, changes * 2, schemas.ZONE_UPDATES)

    def upsert_zones():
        return lookup.merge_zone_updates(lake, updates_df, rows.run(2)).filter(
            "change_kind != 'unchanged'"
        )

    assert dict(collect_tuples(upsert_zones())) == {3: "changed", 7: "added"}
    assert_same_rows(
        lake.bronze_zones.read_finished().select(*schemas.ZONES.names), new_zones
    )
    crash_points = [
        ("overwrite", "route_summary"),
        ("replace_partitions", "silver_trips"),
    ]
    crash_at_each_point(crash_points, lambda: lookup.backfill_zone_names(lake))
    assert_same_rows(
        lookup.backfill_zone_names(lake),
        [("b.parquet", "pickup", 3, 1), ("d.parquet", "dropoff", 7, 1)],
    )
    lakes.assert_same_tables(lake, expected, ignoring=["bronze_zones"])
    assert lakes.get_file_mtimes(lake, "source_file=a") == unaffected_mtimes

    mtimes_before_rerun = lakes.get_file_mtimes(lake)
    assert upsert_zones().isEmpty() and lookup.backfill_zone_names(lake).isEmpty()
    assert lakes.get_file_mtimes(lake) == mtimes_before_rerun

    lakes.load(lake, 3, {"e.parquet": [rows.make_trip(3, 3)]})
    assert lake.silver_trips.read().filter("pickup_zone = 'Quay'").isEmpty()

    corrections.rollback_batch(lake, rows.run(1).batch_id)
    run_bronze(lake, lakes.get_landing(lake), "append", rows.run(4), only_new=True)
    assert_same_rows(lake.bronze_zones.read().select(*schemas.ZONES.names), new_zones)


def test_duplicate_location_id_raises(spark):
    with pytest.raises(ValueError, match="locationid 1 2 times"):
        check_unique_locations(
            rows.zones(spark, [*rows.ZONES, (1, "South", "Other", None)])
        )
