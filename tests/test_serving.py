"""Tests for the serving layer: database tables, JSON exports, validation reports and SQL queries."""

import json
import math
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests import lakes, rows
from tests.comparison import assert_same_rows, collect_tuples
from tripmart.jobs import reporting
from tripmart.jobs.publish import SERVING_TABLES, publish_marts
from tripmart.sources.documents import JsonMember, write_document
from tripmart.schemas import SchemaError
from tripmart.sources.inputs import create_dataframe
from tripmart.sources.lake import Lake
from tripmart.sources.serving import ServingDatabase, to_serving_types
from tripmart.sources.tables import MissingTableError

TRIPS = {
    "a.parquet": [
        rows.make_trip(),
        rows.make_trip(),
        rows.make_trip(5, 3, fare=6.0),
        rows.make_trip(fare=-1.0),
    ]
}


@pytest.fixture(scope="module")
def loaded_once(spark, tmp_path_factory):
    lake = Lake(spark, str(tmp_path_factory.mktemp("loaded") / "lake"))
    lakes.load(lake, 1, TRIPS)
    return lake


@pytest.fixture
def first_load(loaded_once, lake):
    lakes.copy_lake(loaded_once, lake)


@pytest.fixture
def database(spark):
    return ServingDatabase.embedded(spark)


def corrupt_table(table):
    for path in Path(table.path).glob("*.parquet"):
        # Write dummy content to simulate a corrupted file.
        path.write_text("not Parquet")


def test_columns_are_cast_by_data_type_not_by_value(spark):
    source_df = spark.range(1).selectExpr(
        "1Y AS tiny",
        "1.5F AS single",
        "2.25BD AS exact",
        "'007' AS `a.b`",
        "DATE '2024-01-15' AS day",
        "boolean(NULL) AS flag",
        "array(1, NULL) AS list",
        "X'FF' AS bytes",
    )
    serving_df = to_serving_types(source_df)
    assert serving_df.columns == source_df.columns
    assert [
        dtype for _, dtype in serving_df.dtypes
    ] == "bigint double double string date boolean string string".split()
    assert collect_tuples(serving_df) == [
        (1, 1.5, 2.25, "007", date(2024, 1, 15), None, "[1,null]", "FF")
    ]


@pytest.mark.parametrize("given", ["TRIPMART_JDBC_USER", "TRIPMART_JDBC_PASSWORD"])
def test_database_requires_user_and_password(spark, given):
    # The JDBC URL and credential are dummy test values.
    environment = {
        "TRIPMART_JDBC_URL": "jdbc:postgresql://db.invalid/marts",
        given: "made-up",
    }
    with pytest.raises(ValueError, match="user and a password"):
        ServingDatabase.from_environment(spark, environment=environment)


def test_missing_jdbc_url_returns_none_and_repr_hides_password(spark, database):
    assert ServingDatabase.from_environment(spark, environment={}) is None
    assert database.password not in repr(database)


def test_edge_case_values_round_trip_through_database(spark, database):
    values = [
        ("Ærø 港 " * 200, 2**62, 0.1 + 0.2),
        (None, None, None),
        ("007 ", -1, math.nan),
        ("", 0, -math.inf),
    ]
    mart_df = create_dataframe(spark, values, "zone string, trips long, mean double")
    assert database.row_count("mart") is None
    assert [
        database.write(mart_df, "mart", mode)
        for mode in ("append", "overwrite", "append")
    ] == [4, 4, 4]
    assert_same_rows(database.read("mart", mart_df.schema), values * 2)
    assert database.read("mart").filter("zone = '007 '").count() == 2


def test_append_uses_existing_column_types_or_reports_incompatible_column(
    spark, database
):
    def create_means_df(*values):
        return create_dataframe(spark, [(value,) for value in values], "mean double")

    database.write(create_means_df(math.nan), "as_text")
    database.write(create_means_df(1.5), "as_text", "append")
    assert_same_rows(
        database.read("as_text", create_means_df().schema), [(math.nan,), (1.5,)]
    )
    database.write(create_means_df(1.5), "as_numbers")
    with pytest.raises(SchemaError, match="'mean'"):
        database.write(create_means_df(2.5, math.nan), "as_numbers", "append")
    assert collect_tuples(database.read("as_numbers")) == [(1.5,)]


def test_task_retry_does_not_duplicate_rows_in_serving_table(
    spark, database, monkeypatch
):
    original_save = DataFrameWriter.save
    pending_retries = [True]

    def save_with_simulated_retry(writer):
        original_save(writer)
        if pending_retries and pending_retries.pop():
            original_save(writer.mode("append"))

    database.write(spark.range(2), "numbers")
    monkeypatch.setattr(DataFrameWriter, "save", save_with_simulated_retry)
    database.write(spark.range(2, 5), "numbers", "append")
    assert_same_rows(database.read("numbers"), spark.range(5))


def test_rejected_write_leaves_serving_table_unchanged(spark, database):
    database.write(spark.range(2), "numbers")
    with pytest.raises(SchemaError, match="column 'other'"):
        database.write(spark.range(3).toDF("other"), "numbers", "append")
    with pytest.raises(ValueError, match="plain table name"):
        database.write(spark.range(3), "numbers; DROP TABLE numbers")
    assert database.row_count("numbers") == 2


def test_publish_skips_missing_corrupt_and_empty_marts_and_preserves_serving_tables(
    spark, lake, database
):
    assert set(publish_marts(lake, database).values()) == {"missing"}
    lakes.load(lake, 1, TRIPS, database=database)
    for mart, table in SERVING_TABLES.items():
        assert_same_rows(database.read(table), lake.mart(mart).read())

    lakes.load(
        lake, 2, {"b.parquet": [rows.make_trip(3, 4, rows.MONDAY.replace(hour=3))]}
    )
    corrupt_table(lake.mart("daily_revenue_by_zone"))
    hourly_mart = lake.mart("hourly_performance")
    hourly_mart.overwrite(create_dataframe(spark, [], hourly_mart.schema()))
    statuses = publish_marts(lake, database)
    assert [
        (status, database.row_count(table)) for table, status in statuses.items()
    ] == [
        ("failed", 2),
        ("empty", 1),
        ("published", 3),
        ("published", 2),
    ]


def test_validation_reports_on_every_mart_and_fails_on_missing_or_corrupt_mart(lake):
    with pytest.raises(MissingTableError):
        reporting.validate_gold(lake)
    lakes.load(lake, 1, TRIPS)
    day = rows.MONDAY.date()
    assert {
        name: collect_tuples(report_df)
        for name, report_df in reporting.validate_gold(lake).items()
    } == {
        "top_revenue_zone_days": [
            (day, "North", "Airport", 2, 24.0),
            (day, "Unknown", "Unknown", 1, 6.0),
        ],
        "slowest_hours": [(10, 3, 20.0, 12.0)],
        "popular_routes": [
            ("Airport", "Market", 2, 4.0, 12.0),
            ("Unknown", "Quay", 1, 4.0, 6.0),
        ],
        "dq_health": [(3, 1, 25.0, 3, 25.0)],
    }
    corrupt_table(lake.mart("route_summary"))
    with pytest.raises(Exception, match="route_summary"):
        reporting.validate_gold(lake)


@pytest.mark.usefixtures("first_load")
def test_dashboard_export_writes_plain_json(lake, tmp_path):
    paths = reporting.export_dashboard(lake, str(tmp_path / "site"))
    overview, demand, locations = (
        json.loads(Path(path).read_text()) for path in paths.values()
    )
    expected_summary = {
        "total_trips": 3,
        "total_revenue": 30,
        "average_fare": 9,
        "average_duration_minutes": 20,
    }
    assert overview["summary"] == expected_summary
    assert {
        "pickup_date": "2024-01-15",
        "total_revenue": 24,
        "total_trips": 2,
    } in overview["daily_trend"]
    assert demand == [
        {
            "pickup_hour": 10,
            "hour_label": "10 AM",
            "total_trips": 3,
            "avg_duration_minutes": 20,
            "avg_speed_mph": 12,
        }
    ]
    assert locations == {
        "top_pickups": [{"pickup_zone": "Airport", "trips": 2}],
        "top_routes": [
            {
                "route_rank": 1,
                "pickup_zone": "Airport",
                "dropoff_zone": "Market",
                "total_trips": 2,
            }
        ],
    }


def test_json_document_preserves_row_order_across_partitions_including_empty_ones(
    spark, tmp_path
):
    numbers_df = (
        spark.range(60, numPartitions=12)
        .filter("id >= 15")
        .selectExpr("id", "IF(id < 59, NULL, '\"é\n') AS note")
    )
    path = tmp_path / "document.json"
    write_document(
        spark,
        str(path),
        {
            "numbers": JsonMember(numbers_df),
            "none": JsonMember(numbers_df.filter("false")),
        },
    )
    expected = [{"id": i, "note": '"é\n' if i == 59 else None} for i in range(15, 60)]
    assert json.loads(path.read_bytes()) == {"numbers": expected, "none": []}


@pytest.mark.usefixtures("first_load")
def test_all_layer_tables_are_queryable_with_sql(lake):
    counts_sql = " UNION ALL ".join(
        f"SELECT count(*) FROM {name}" for name in lake.layer_tables()
    )
    assert [
        count for (count,) in collect_tuples(reporting.run_sql(lake, counts_sql))
    ] == [4, 6, 3, 1, 2, 1, 2, 2]
