"""Test that trip deduplication keeps task sizes bounded regardless of the number of trips or duplicates."""

import math
from collections import Counter

import pyarrow.parquet
import pytest

from tests import rows
from tests.comparison import assert_same_rows, collect_tuples
from tripmart import schemas
from tripmart.operators import duplicates, fares
from tripmart.plans import audits
from tripmart.session import child_session
from tripmart.sources.inputs import create_dataframe


@pytest.fixture
def coarse(spark, monkeypatch):
    """Return a session that scans and shuffles in one partition by default, with a target of 100 trips per task."""
    monkeypatch.setattr(duplicates, "TRIPS_PER_TASK", 100)
    settings = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.files.openCostInBytes": "1",
    }
    return child_session(spark, settings)


def make_distinct_trips(spark, count):
    return rows.create_df(spark, [rows.make_trip(fare=float(i)) for i in range(count)])


def first_arrivals(trips):
    return duplicates.deduplicate_trips(
        trips, create_dataframe(trips.sparkSession, [], schemas.TRIP_FILES)
    )


def sent_twice(trips):
    return duplicates.diff_reissued_trips(trips, trips.union(trips))


def rows_by_task(result):
    return Counter(collect_tuples(result.selectExpr("spark_partition_id()"))).values()


@pytest.mark.parametrize("merge", [first_arrivals, sent_twice])
@pytest.mark.parametrize("count", [1_000, 3_000])
def test_partition_size_stays_bounded_as_trip_count_grows(coarse, merge, count):
    partition_sizes = rows_by_task(merge(make_distinct_trips(coarse, count)))
    assert sum(partition_sizes) == count and max(partition_sizes) <= 150


def test_unique_trips_skip_map_side_aggregation(coarse, capsys):
    first_arrivals(make_distinct_trips(coarse, 1_000)).explain()
    post_shuffle_plan, pre_shuffle_plan = capsys.readouterr().out.split(
        "Exchange hashpartitioning"
    )
    assert "HashAggregate" in post_shuffle_plan and "Aggregate" not in pre_shuffle_plan


def test_hot_keys_are_aggregated_before_shuffle(coarse, capsys):
    skewed_df = coarse.range(3_000, numPartitions=4).selectExpr(
        "greatest(id, 1999) AS number"
    )
    merged_df = duplicates.merge_duplicates(skewed_df, ["number"], "count(*) AS copies")
    merged_df.explain()
    _, rare_key_plan, hot_key_plan = capsys.readouterr().out.split(
        "Exchange hashpartitioning"
    )
    assert "Filter NOT" in rare_key_plan and "partial_count" in hot_key_plan
    assert_same_rows(
        merged_df, [(1_999, 2_000), *((number, 1) for number in range(2_000, 3_000))]
    )


@pytest.mark.parametrize("copies", [2, 200])
def test_deduplicates_nulls_nans_and_signed_zeros_for_rare_and_hot_keys(coarse, copies):
    pairs = [
        (None, 1.0),
        (1.0, None),
        (None, None),
        (math.nan, 1.0),
        (-math.nan, 1.0),
        (0.0, 1.0),
        (-0.0, 1.0),
    ]
    amounts_df = create_dataframe(
        coarse, [*pairs * copies, (2.0, 2.0)], "fare double, tip double"
    )
    expected = [
        (None, 1.0, copies),
        (1.0, None, copies),
        (None, None, copies),
        (2.0, 2.0, 1),
    ]
    expected += [(math.nan, 1.0, 2 * copies), (0.0, 1.0, 2 * copies)]
    assert_same_rows(
        duplicates.merge_duplicates(
            amounts_df, amounts_df.columns, "count(*) AS copies"
        ),
        expected,
    )


def test_net_revenue_splits_large_file_into_small_partitions(
    coarse, tmp_path, monkeypatch
):
    trips = make_distinct_trips(coarse, 3_000).toArrow()
    # Disable compression, dictionary encoding and statistics so row data outweighs the footer, as in a large file.
    write_options = {
        "compression": "none",
        "use_dictionary": False,
        "write_statistics": False,
    }
    pyarrow.parquet.write_table(
        trips, tmp_path / "raw_trips.parquet", row_group_size=25, **write_options
    )
    monkeypatch.setattr(fares, "net_daily_revenue", rows_by_task)
    partition_sizes = audits.net_daily_revenue(coarse, str(tmp_path))
    assert sum(partition_sizes) == 3_000 and max(partition_sizes) <= 200
