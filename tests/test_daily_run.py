"""Tests for the daily pipeline: incremental loads, retries, crash recovery and gauges."""

import re
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.types import StructField, StructType

from tests import lakes, rows
from tests.comparison import assert_same_rows, collect_tuples
from tests.lakes import Killed, failing_at
from tripmart.jobs.bronze import run_bronze
from tripmart.jobs.daily import run_daily
from tripmart.jobs.gold import run_gold
from tripmart.jobs.run import Run, utc_now
from tripmart.jobs.silver import run_silver, store_validated
from tripmart.operators.quality import TRIP_RULES, Rule
from tripmart.schemas import DELIVERED_TRIPS, STRING, SchemaError
from tripmart.sources.lake import Lake
from tripmart.sources.landing import Landing
from tripmart.sources.tables import MissingTableError

FIRST_DELIVERY = {
    "a.parquet": [
        rows.make_trip(fare=10.0),
        rows.make_trip(3, 4),
        rows.make_trip(fare=-1.0),
        rows.make_trip(passenger_count=None),
    ]
}
SECOND_DELIVERY = {
    "b.parquet": [rows.make_trip(fare=20.0)] * 3
    + [rows.make_trip(2, 1, rows.TUESDAY), rows.make_trip(minutes=0)]
}


@pytest.fixture(scope="module")
def loaded_once(spark, tmp_path_factory):
    lake = Lake(spark, str(tmp_path_factory.mktemp("loaded") / "lake"))
    lakes.load(lake, 1, FIRST_DELIVERY)
    return lake


@pytest.fixture
def first_load(loaded_once, lake):
    lakes.copy_lake(loaded_once, lake)


@pytest.fixture(scope="module")
def undisturbed(spark, loaded_once, tmp_path_factory):
    lake = lakes.copy_lake(
        loaded_once, Lake(spark, str(tmp_path_factory.mktemp("undisturbed") / "lake"))
    )
    lakes.load(lake, 2, SECOND_DELIVERY)
    return lake


def test_new_run_batch_id_encodes_ingestion_time():
    run = Run.new()
    assert re.fullmatch(r"batch_\d{8}_\d{6}_[0-9a-f]{6}", run.batch_id)
    assert Run.named(run.batch_id).ingested_at == run.ingested_at.replace(microsecond=0)
    assert utc_now() - run.ingested_at < timedelta(minutes=1)


def test_merged_mart_averages_are_weighted_by_trip_count(undisturbed):
    route_df = (
        undisturbed.mart("route_summary").read().filter("pickup_zone = 'Airport'")
    )
    assert collect_tuples(route_df) == [("Airport", "Market", 4, 4.0, 17.5)]


@pytest.mark.parametrize(
    ("rules", "expected"), [(TRIP_RULES, [2, 1, 25]), ((), [4, 0, 0])]
)
def test_invalid_rate_denominator_includes_unclassified_rows(
    spark, lake, rules, expected
):
    run = rows.run(1)
    bronze_df = run.stamp(rows.create_df(spark, FIRST_DELIVERY["a.parquet"]))
    gauges = store_validated(
        lake, bronze_df, rows.zones(spark), "overwrite", [run.batch_id], rules
    )
    assert list(gauges.values()) == expected


def test_each_run_records_nine_gauges_for_its_batch(undisturbed):
    gauges_df = undisturbed.stage_gauges.read().filter(
        f"run_id = '{rows.run(2).batch_id}'"
    )
    gauges = dict(collect_tuples(gauges_df.select("metric", "value")))
    assert all(
        gauges.pop(f"{stage}_duration_seconds") > 0
        for stage in ("bronze", "silver", "gold")
    )
    assert gauges == {
        "bronze_rows_written": 5,
        "silver_valid_rows": 4,
        "silver_invalid_rows": 1,
        "silver_invalid_rate_pct": 20,
        "gold_daily_summary_rows": 3,
        "gold_hourly_demand_rows": 1,
    }


@pytest.mark.usefixtures("first_load")
def test_incremental_load_does_not_read_previously_loaded_trips(lake, undisturbed):
    for path in Path(lake.root).glob("*/*_trips/*/*/*.parquet"):
        # Corrupt these files so that any attempt to read them fails.
        path.write_text("not Parquet")
    lakes.load(lake, 2, SECOND_DELIVERY)
    assert_same_rows(
        lake.mart("daily_revenue_by_zone").read(),
        undisturbed.mart("daily_revenue_by_zone").read(),
    )


@pytest.mark.usefixtures("first_load")
def test_run_resumed_after_crash_at_each_step_matches_uninterrupted_run(
    lake, undisturbed
):
    crash_points = [
        ("mark_finished", "bronze_trips"),
        ("replace_partitions", "silver_trips"),
        ("mark_finished", "silver_trips"),
        ("overwrite", "route_summary"),
        ("mark_finished", "delivery_totals"),
    ]
    for method, table in crash_points:
        with failing_at(method, table), pytest.raises(Killed):
            lakes.load(lake, 2, SECOND_DELIVERY)
    lakes.load(lake, 2, SECOND_DELIVERY)
    lakes.assert_same_tables(lake, undisturbed)

    mtimes_before_rerun = lakes.get_file_mtimes(lake)
    assert lakes.load(lake, 2, SECOND_DELIVERY) == {}
    assert lakes.get_file_mtimes(lake) == mtimes_before_rerun


def test_first_run_recovers_from_crash_before_lookup_commit(lake, loaded_once):
    with failing_at("mark_finished", "bronze_zones"), pytest.raises(Killed):
        lakes.load(lake, 1, FIRST_DELIVERY)
    lakes.load(lake, 1, FIRST_DELIVERY)
    lakes.assert_same_tables(lake, loaded_once)


@pytest.mark.usefixtures("first_load")
def test_overwrite_from_empty_landing_folder_fails_and_preserves_data(
    spark, lake, tmp_path
):
    rows.deliver_zones(tmp_path / "empty")
    with pytest.raises(FileNotFoundError, match="no deliveries"):
        run_bronze(lake, Landing(spark, str(tmp_path / "empty")), "overwrite")
    assert lake.bronze_trips.read().count() == 4


def test_failed_batch_deliveries_are_loaded_by_next_run_and_skipped_on_resume(lake):
    with failing_at("mark_finished", "bronze_trips"), pytest.raises(Killed):
        lakes.load(lake, 1, FIRST_DELIVERY)
    lakes.load(lake, 2, {})
    assert collect_tuples(lake.silver_trips.read().groupBy("batch_id").count()) == [
        (rows.run(2).batch_id, 2)
    ]
    assert lake.bronze_trips.read_finished().count() == 4

    lakes.load(lake, 1, {})
    assert (lake.bronze_trips.read().count(), lake.silver_trips.read().count()) == (
        4,
        2,
    )


@pytest.mark.usefixtures("first_load")
def test_run_without_new_files_succeeds_and_skips_modified_file(lake):
    gauges = lakes.load(lake, 2, {"a.parquet": [rows.make_trip()] * 9})
    assert (gauges["bronze_rows_written"], lake.silver_trips.read().count()) == (0, 2)


def test_failed_stage_is_retried_once(lake):
    with failing_at("write_batches", "silver_trips", OSError):
        assert lakes.load(lake, 1, FIRST_DELIVERY)["silver_valid_rows"] == 2
    assert lake.quarantine_trips.read().count() == 1


def test_downstream_stages_do_not_run_after_retry_fails(lake):
    with failing_at("write_batches", "silver_trips", OSError, times=2), pytest.raises(
        OSError
    ):
        lakes.load(lake, 1, FIRST_DELIVERY)
    assert not lake.mart("route_summary").exists()


def test_gauge_write_failure_does_not_fail_stage(lake):
    with failing_at("append", "stage_gauges", OSError, times=3):
        lakes.load(lake, 1, FIRST_DELIVERY)
    assert lake.mart("route_summary").read().count() == 2


@pytest.mark.usefixtures("first_load")
def test_overwrite_with_valid_data_clears_quarantine(lake):
    landing = lakes.get_landing(lake)
    rows.deliver(Path(landing.path), "a.parquet", [rows.make_trip()])
    run_daily(lake, landing, "overwrite")
    assert (lake.quarantine_trips.read().count(), lake.bronze_zones.read().count()) == (
        0,
        len(rows.ZONES),
    )
    assert collect_tuples(lake.mart("data_quality_summary").read()) == [
        (rows.MONDAY.date(), None, None, 1)
    ]


@pytest.mark.usefixtures("first_load")
def test_plain_append_duplicates_trips_without_lookup_join_fan_out(lake):
    landing = lakes.get_landing(lake)
    rows.deliver_zones(Path(landing.path), [(1, "North", "Airfield", "Airports")])
    run_bronze(lake, landing, "append", rows.run(2))
    run_silver(lake, "append")
    pickup_counts_df = lake.silver_trips.read().groupBy("pickup_zone").count()
    assert dict(collect_tuples(pickup_counts_df)) == {
        "Airport": 1,
        "Airfield": 1,
        "Quay": 2,
    }


@pytest.mark.usefixtures("first_load")
def test_gold_merge_detects_silver_rebuilt_with_different_rules(lake):
    run_silver(lake, "overwrite", rules=[Rule("not_from_the_quay", "pulocationid = 3")])
    run_gold(lake, "append")
    assert collect_tuples(lake.mart("route_summary").read().select("pickup_zone")) == [
        ("Quay",)
    ]


@pytest.mark.usefixtures("first_load")
def test_quarantine_preserves_column_added_by_schema_evolution(lake):
    evolved_schema = StructType([*DELIVERED_TRIPS, StructField("note", STRING)])
    rows.deliver(
        Path(lakes.get_landing(lake).path),
        "b.parquet",
        [rows.make_trip(minutes=0) | {"note": "v2"}],
        evolved_schema,
    )
    lakes.load(lake, 2, {}, evolve=True)
    assert_same_rows(lake.quarantine_trips.read().select("note"), [(None,), ("v2",)])


@pytest.mark.usefixtures("first_load")
def test_silver_raises_schema_error_for_missing_bronze_column(spark, lake):
    lake.bronze_trips.overwrite(
        rows.run(2).stamp(rows.create_df(spark, [rows.make_trip()])).drop("fare_amount")
    )
    with pytest.raises(SchemaError, match="'fare_amount' is missing"):
        run_silver(lake)
    assert lake.silver_trips.read().count() == 2


@pytest.mark.parametrize("stage", [run_silver, run_gold])
def test_stage_fails_when_input_table_is_missing(lake, stage):
    with pytest.raises(MissingTableError):
        stage(lake)
