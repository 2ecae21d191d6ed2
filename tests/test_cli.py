"""End-to-end tests for the CLI commands."""

import json
from datetime import datetime

import pytest

from tests import rows
from tests.comparison import collect_tuples
from tripmart import cli, schemas
from tripmart.sources.serving import (
    PASSWORD_VARIABLE,
    URL_VARIABLE,
    USER_VARIABLE,
    ServingDatabase,
)


@pytest.fixture
def tripmart(spark, lake, capsys, monkeypatch):
    """Return a function that runs a CLI command against the test lake and returns its stdout."""
    for env_var in (URL_VARIABLE, USER_VARIABLE, PASSWORD_VARIABLE):
        monkeypatch.delenv(env_var, raising=False)

    def run_command(*args):
        assert cli.main([*map(str, args), "--root", lake.root], spark) == 0
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def landing(tmp_path):
    rows.deliver_zones(tmp_path / "landing")
    rows.deliver(
        tmp_path / "landing",
        "a.parquet",
        [rows.make_trip(), rows.make_trip(trip_distance=0.0)],
    )
    return tmp_path / "landing"


def test_stages_run_individually_and_results_can_be_inspected(
    spark, tripmart, landing, tmp_path
):
    assert (
        json.loads(tripmart("bronze", "--landing", landing))["bronze_rows_written"] == 2
    )
    assert json.loads(tripmart("silver"))["silver_invalid_rate_pct"] == 50
    assert json.loads(tripmart("gold"))["gold_daily_summary_rows"] == 1
    assert "Airport" in tripmart("validate")
    assert "SilverHighDQFailureRate" in tripmart("health")
    tripmart("health", "--output", tmp_path / "health")
    assert [
        spark.read.parquet(str(tmp_path / "health" / name)).count()
        for name in ("gauges", "alerts")
    ] == [9, 1]
    assert "2024-01-15" in tripmart("reconcile")
    assert "zero_or_negative_distance" in tripmart(
        "sql", "SELECT dq_fail_reason FROM quarantine_trips"
    )
    assert set(json.loads(tripmart("export", tmp_path / "site"))) == {
        "overview",
        "demand",
        "locations",
    }


def test_correction_commands_update_loaded_lake(tripmart, lake, landing, tmp_path):
    def read_routes():
        return collect_tuples(
            lake.mart("route_summary").read().select("pickup_zone", "total_trips")
        )

    tripmart("daily", "--landing", landing, "--mode", "append", "--only-new")
    (tmp_path / "rules.json").write_text(
        '[{"reason": "backwards", "condition": "trip_distance >= 0"}]'
    )
    tripmart("replay-quarantine", "--rules", tmp_path / "rules.json")
    assert read_routes() == [("Airport", 2)]

    update = {
        "locationid": 1,
        "zone": "Airfield",
        "update_id": 1,
        "published_at": datetime(2024, 4, 1),
    }
    rows.deliver(tmp_path, "updates.parquet", [update], schemas.ZONE_UPDATES)
    history_path = json.loads(
        tripmart("zone-history", tmp_path / "updates.parquet", "--landing", landing)
    )["table"]
    assert (
        collect_tuples(lake.spark.read.parquet(history_path).select("pickup_zone"))
        == [("Airport",)] * 2
    )
    tripmart("update-zones", tmp_path / "updates.parquet")
    tripmart("backfill-zones")
    assert read_routes() == [("Airfield", 2)]

    rows.deliver(tmp_path / "reissues", "a.parquet", [rows.make_trip()] * 5)
    restatement = json.loads(tripmart("restate", "--landing", tmp_path / "reissues"))
    assert read_routes() == [("Airfield", 5)]
    assert json.loads(tripmart("rollback", restatement["batch_id"])) == {
        "rolled_back": True
    }
    assert read_routes() == []


def test_orc_lake_can_be_compacted_and_migrated_to_parquet(
    spark, tripmart, landing, tmp_path
):
    tripmart("daily", "--landing", landing, "--format", "orc")
    tripmart("compact", tmp_path / "compacted", "--format", "orc")
    assert spark.read.orc(str(tmp_path / "compacted")).count() == 1
    row_counts = json.loads(
        tripmart(
            "migrate",
            "--format",
            "orc",
            "--to-root",
            tmp_path / "new",
            "--to-format",
            "parquet",
        )
    )
    assert (
        row_counts["bronze_trips"]
        == spark.read.parquet(str(tmp_path / "new/bronze/bronze_trips")).count()
        == 2
    )


def test_publish_requires_credentials(spark, tripmart, landing, monkeypatch):
    database = ServingDatabase.embedded(spark)
    tripmart("daily", "--landing", landing)
    with pytest.raises(ValueError, match="user and a password"):
        tripmart("publish", "--jdbc-url", database.url)
    monkeypatch.setenv(USER_VARIABLE, database.user)
    monkeypatch.setenv(PASSWORD_VARIABLE, database.password)
    assert set(
        json.loads(tripmart("publish", "--jdbc-url", database.url)).values()
    ) == {"published"}


@pytest.mark.parametrize(
    ("stream", "table", "expected_rows"),
    [
        ("bronze", "bronze/bronze_trips", 2),
        ("silver", "silver/silver_trips", 1),
        ("daily_revenue", "gold/daily_revenue_by_zone", 1),
        ("distinct_trips", "silver/streamed_distinct_trips", 2),
    ],
)
def test_trip_stream_processes_available_data_and_stops(
    spark, tripmart, lake, landing, stream, table, expected_rows
):
    tripmart("stream", stream, "--landing", landing)
    assert spark.read.parquet(f"{lake.root}/{table}").count() == expected_rows


def test_request_stream_processes_available_data_and_stops(
    spark, tripmart, lake, tmp_path
):
    rows.deliver(
        tmp_path / "log", "1.parquet", [rows.make_request(1, 0)], schemas.API_REQUESTS
    )
    tripmart("stream", "error_rate", "--landing", tmp_path / "log")
    assert (
        spark.read.parquet(f"{lake.root}/monitoring/error_rate/windows").count() == 20
    )


def test_predefined_query_writes_full_result(spark, small_dir, tmp_path):
    output = str(tmp_path / "week")
    assert (
        cli.main(
            [
                "query",
                "weekday_hour_demand",
                "--data-dir",
                small_dir,
                "--output",
                output,
            ],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(output).count() == 168
