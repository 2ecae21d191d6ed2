"""Tests for streams across restarts: replayed micro-batches, late and duplicate rows, and bad timestamps."""

import os
import threading
import time
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet
import pytest
from pyspark.errors import StreamingQueryException

from tests import rows
from tests.comparison import assert_same_rows, collect_tuples
from tests.lakes import failing_at, get_file_mtimes, with_read_counter
from tripmart import schemas
from tripmart.jobs.bronze import load_zones
from tripmart.jobs.gold import run_gold
from tripmart.jobs.silver import run_silver
from tripmart.session import run_in_parallel
from tripmart.sources.landing import Landing
from tripmart.streaming import trips
from tripmart.streaming.gauges import StageHealthStream
from tripmart.streaming.shipping import LogLagStream


class StreamHarness:
    """Writes one landing file at a time and runs a stream until all available input is processed."""

    def __init__(self, spark, folder, schema, start):
        self.landing = Landing(spark, str(folder))
        self.folder = folder
        self.schema = schema
        self.start = start
        self.files = 0

    def __call__(self, *records):
        if records:
            self.files += 1
            rows.deliver(
                self.folder, f"{self.files}.parquet", list(records), self.schema
            )
        query = self.start(self.landing.stream(self.schema))
        query.awaitTermination()
        return query

    def until_stopped_after(self, method_name, table_name, *records):
        with failing_at(method_name, table_name, OSError, after=True), pytest.raises(
            StreamingQueryException
        ):
            self(*records)


@pytest.fixture
def feeding(spark, tmp_path):
    return lambda schema, start: StreamHarness(
        spark, tmp_path / "landing", schema, start
    )


def timestamp_after(seconds):
    return rows.MONDAY + timedelta(seconds=seconds)


def test_bronze_stream_ingests_completed_files_once_and_exposes_them_to_batch_jobs(
    spark, lake, tmp_path
):
    folder = tmp_path / "landing"
    stream = trips.BronzeStream(lake)
    landing = Landing(spark, str(folder))
    rows.deliver_zones(folder)
    rows.deliver(folder, "a b.parquet", [rows.make_trip()] * 2)
    rows.deliver(folder, "old.parquet.tmp", [rows.make_trip()])
    stream.consume(trips.read_trip_stream(landing), rows.run(1))
    os.utime(
        (folder / "old.parquet.tmp").rename(folder / "old.parquet"), (10**9, 10**9)
    )
    for day in (2, 3):
        stream.consume(trips.read_trip_stream(landing), rows.run(day))
    counts_df = lake.bronze_trips.read().groupBy("source_file", "batch_id").count()
    assert_same_rows(
        counts_df,
        [
            ("a b.parquet", rows.run(1).batch_id, 2),
            ("old.parquet", rows.run(2).batch_id, 1),
        ],
    )

    load_zones(lake, landing.read_zones(), rows.run(3))
    assert run_silver(lake, "append")["silver_valid_rows"] == 3
    with pytest.raises(ValueError, match="written by a stream"):
        lake.bronze_trips.clear_partitions([(rows.run(1).batch_id,)])


def test_micro_batch_replay_is_idempotent_for_silver_and_quarantine(
    spark, lake, feeding
):
    stream = trips.SilverStream(lake)
    runs = map(rows.run, range(1, 9))
    run_stream = feeding(
        schemas.DELIVERED_TRIPS,
        lambda source_df: stream.start(source_df, rows.zones(spark), next(runs)),
    )
    run_stream(rows.make_trip())
    run_stream.until_stopped_after(
        "replace_partitions",
        "silver_trips",
        rows.make_trip(),
        rows.make_trip(),
        rows.make_trip(fare=-1.0),
    )
    run_stream.until_stopped_after("replace_partitions", "stream_gauges")
    run_stream()
    assert (stream.silver.read().count(), stream.quarantine.read().count()) == (3, 1)
    counts_df = stream.gauges.read().orderBy("micro_batch", "metric").select("value")
    assert collect_tuples(counts_df) == [(0,), (1,), (1,), (2,)]
    run_gold(lake)
    assert collect_tuples(lake.mart("route_summary").read()) == [
        ("Airport", "Market", 3, 4.0, 12.0)
    ]


def test_revenue_counts_late_trips_once_and_rewrites_only_affected_partitions(
    spark, lake, feeding
):
    stream = trips.DailyRevenueStream(lake)
    future_pickup = datetime(2099, 1, 1)
    run_stream = feeding(
        schemas.DELIVERED_TRIPS,
        lambda source_df: stream.start(source_df, rows.zones(spark)),
    )
    run_stream(
        rows.make_trip(fare=10.0),
        rows.make_trip(3),
        rows.make_trip(pickup=future_pickup),
    )
    original_mtimes = get_file_mtimes(lake, "month=209901")
    run_stream.until_stopped_after(
        "replace_partitions", "daily_revenue_by_zone", *[rows.make_trip(fare=30.0)] * 3
    )
    # Simulate a crash between dropping the old partition and moving the new one into place.
    stream.table.clear_partitions([("202401",)])
    run_stream()
    assert sorted(collect_tuples(stream.read())) == [
        (rows.MONDAY.date(), "North", "Airport", 4, 100, 4, 25),
        (rows.MONDAY.date(), "South", "Quay", 1, 12, 1, 12),
        (future_pickup.date(), "North", "Airport", 1, 12, 1, 12),
    ]
    assert original_mtimes and get_file_mtimes(lake, "month=209901") == original_mtimes


def test_deduplicates_trips_regardless_of_lateness(spark, lake, feeding):
    stream = trips.DeduplicatedTripStream(lake)
    run_stream = feeding(schemas.DELIVERED_TRIPS, stream.start)
    first_batch = [
        rows.make_trip(),
        rows.make_trip(fare=float("nan")),
        rows.make_trip(None, None, None, tpep_dropoff_datetime=None),
    ]
    second_batch = [
        rows.make_trip(pickup=datetime(2099, 1, 1)),
        rows.make_trip(fare=-12.0),
    ]
    third_batch = [rows.make_trip(pickup=datetime(1969, 1, 1))]
    run_stream(*first_batch, *first_batch)
    run_stream.until_stopped_after(
        "replace_partitions", "streamed_distinct_trips", *second_batch, first_batch[0]
    )
    run_stream(*first_batch, *second_batch, *third_batch)
    assert_same_rows(
        stream.read(),
        rows.create_df(spark, first_batch + second_batch + third_batch).drop(
            "source_file"
        ),
    )


def test_deduplication_scans_first_micro_batch_once_and_later_batches_twice(
    spark, lake
):
    undated_trip = rows.make_trip(
        None, None, None, tpep_dropoff_datetime=None, store_and_fwd_flag=None
    )
    initial_trips = [rows.make_trip(), rows.make_trip(fare=float("nan")), undated_trip]
    later_trips = [
        rows.make_trip(pickup=datetime(1969, 12, 31, 23, 59, 59, 1)),
        rows.make_trip(None, 2),
        rows.make_trip(2, None),
    ]
    dedup_store = trips.DeduplicatedTripStream(lake).trips
    dedup_store.create_for(rows.create_df(spark, [], schemas.DELIVERED_TRIPS))
    batches = [
        (initial_trips * 2, initial_trips, 1),
        ([], [], 0),
        (initial_trips + later_trips * 2, later_trips, 2),
        (later_trips, [], 2),
    ]
    for micro_batch_id, (input_rows, expected_rows, expected_scans) in enumerate(
        batches
    ):
        read_counter = spark.sparkContext.accumulator(0)
        inserted_df = dedup_store.add(
            with_read_counter(
                rows.create_df(spark, input_rows, schemas.DELIVERED_TRIPS), read_counter
            ),
            micro_batch_id,
        )
        assert_same_rows(
            inserted_df, rows.create_df(spark, expected_rows, schemas.DELIVERED_TRIPS)
        )
        assert read_counter.value == expected_scans * len(input_rows)
    assert not list(
        Path(spark.conf.get("spark.checkpoint.dir")).glob("tripmart-arrivals-*")
    )


@pytest.mark.parametrize("name", ["distinct_trips", "daily_revenue"])
def test_stream_with_missing_checkpoint_does_not_overwrite_earlier_batches(
    spark, lake, feeding, name
):
    dedup_stream = trips.DeduplicatedTripStream(lake)
    revenue_stream = trips.DailyRevenueStream(lake)
    stream, start = {
        "distinct_trips": (dedup_stream, dedup_stream.start),
        "daily_revenue": (
            revenue_stream,
            lambda source_df: revenue_stream.start(source_df, rows.zones(spark)),
        ),
    }[name]
    run_stream = feeding(schemas.DELIVERED_TRIPS, start)
    run_stream(rows.make_trip())
    checkpoint_dir = Path(lake.progress_folder(name))
    checkpoint_dir.rename(checkpoint_dir.with_name("mislaid"))
    with pytest.raises(FileNotFoundError, match="progress"):
        run_stream(rows.make_trip(3))
    assert stream.read().count() == 1


def test_stream_rejects_file_with_renamed_column_until_redelivered(
    spark, lake, tmp_path
):
    folder = tmp_path / "landing"
    stream = trips.BronzeStream(lake)
    landing = Landing(spark, str(folder))
    rows.deliver(folder, "a.parquet", [rows.make_trip()])
    stream.catch_up(landing, rows.run(1))
    renamed_table = pyarrow.parquet.read_table(folder / "a.parquet").rename_columns(
        {"fare_amount": "fare"}
    )
    pyarrow.parquet.write_table(renamed_table, folder / "b.parquet")
    for start in (
        lambda: stream.catch_up(landing, rows.run(2)),
        lambda: trips.read_trip_stream(landing),
    ):
        with pytest.raises(
            schemas.SchemaError, match="b.parquet.*'fare_amount' is missing"
        ):
            start()

    rows.deliver(folder, "b.parquet", [rows.make_trip(fare=7.0)])
    stream.catch_up(landing, rows.run(2))
    bronze_df = lake.bronze_trips.read().select("source_file", "fare_amount")
    assert_same_rows(bronze_df, [("a.parquet", 12.0), ("b.parquet", 7.0)])


def test_silver_reads_new_rows_while_bronze_stream_is_polling(spark, lake, tmp_path):
    folder = tmp_path / "landing"
    stop_event = threading.Event()
    landing = Landing(spark, str(folder))
    rows.deliver_zones(folder)
    load_zones(lake, landing.read_zones(), rows.run(1))

    def deliver_and_run_silver():
        try:
            for file_number in (1, 2):
                rows.deliver(folder, "next.tmp", [rows.make_trip()] * file_number)
                (folder / "next.tmp").rename(folder / f"{file_number}.parquet")
                deadline = time.monotonic() + 120
                while (
                    len(lake.bronze_trips.finished()) < file_number
                    and time.monotonic() < deadline
                ):
                    time.sleep(0.1)
                assert run_silver(lake, "append")["silver_valid_rows"] == file_number
        finally:
            stop_event.set()

    stream = trips.BronzeStream(lake)
    run_in_parallel(
        spark,
        lambda: stream.poll(landing, rows.run(1), "100 milliseconds", stop_event),
        deliver_and_run_silver,
    )


def count_shuffled_and_written_rows(lake, action):
    """Run ``action`` and return the number of rows shuffled and the number written to Parquet files."""
    sc = lake.spark.sparkContext

    def get_retained_stage_ids(job_id):
        """Return the job's stage IDs that are still in the status store.

        Long sessions evict skipped stages first. Those shuffle nothing, and no other stage may be missing.
        """
        tracker = sc.statusTracker()
        stage_ids = list(tracker.getJobInfo(job_id).stageIds)
        retained_ids = [
            stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id)
        ]
        assert (
            len(stage_ids) - len(retained_ids)
            <= sc._jsc.sc().statusStore().job(job_id).numSkippedStages()
        )
        return retained_ids

    def count_shuffled_rows(job_ids):
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        stage_ids = {
            stage_id
            for job_id in job_ids
            for stage_id in get_retained_stage_ids(job_id)
        }
        return sum(
            sc._jsc.sc().statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
            for stage_id in stage_ids
        )

    original_mtimes = get_file_mtimes(lake)
    job_group = str(time.monotonic_ns())
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    written_files = (
        path
        for path, _ in get_file_mtimes(lake).items() - original_mtimes.items()
        if path.suffix == ".parquet"
    )
    written_row_count = sum(
        pyarrow.parquet.read_metadata(path).num_rows for path in written_files
    )
    return (
        count_shuffled_rows(sc.statusTracker().getJobIdsForGroup(job_group)),
        written_row_count,
    )


def make_gauge_row(site_id):
    return dict(
        zip(
            schemas.STAGE_GAUGES.names,
            ("run", site_id, rows.MONDAY, "job", "rows", 1.0),
            strict=True,
        )
    )


def test_older_gauge_value_does_not_overwrite_newer_value(lake, feeding):
    def make_invalid_rate_gauge(site_id, offset_seconds, value):
        values = (
            "run",
            site_id,
            timestamp_after(offset_seconds),
            "silver_transform",
            "silver_invalid_rate_pct",
            value,
        )
        return dict(zip(schemas.STAGE_GAUGES.names, values, strict=True))

    stream = StageHealthStream(lake)
    run_stream = feeding(schemas.STAGE_GAUGES, stream.start)
    run_stream(
        make_invalid_rate_gauge(1, 60, 5.0),
        make_invalid_rate_gauge(2, 60, 1.0),
        make_invalid_rate_gauge(3, 0, 2.0),
    )
    run_stream(
        make_invalid_rate_gauge(1, 0, 50.0),
        make_invalid_rate_gauge(1, 90, float("nan")),
        make_invalid_rate_gauge(2, 60, 10.0),
    )
    assert dict(collect_tuples(stream.read().select("site_id", "status"))) == {
        1: "yellow",
        2: "red",
        3: "green",
    }


def test_log_lag_includes_late_files_and_merge_replay_is_idempotent(lake, feeding):
    stream = LogLagStream(lake, max_parts=2)
    offset_seconds = 3 * 86400
    run_stream = feeding(schemas.API_REQUESTS, stream.start)
    run_stream(rows.make_request(1, 0, delay=2))
    run_stream(rows.make_request(4, offset_seconds))
    run_stream.until_stopped_after(
        "replace_partitions", "log_lag", rows.make_request(2, -900, delay=1000)
    )
    run_stream(rows.make_request(3, 0) | {"ts": None})
    assert sorted(collect_tuples(stream.read())) == [
        (timestamp_after(300), 3, 1, 1, 501, 1000),
        (timestamp_after(offset_seconds + 300), 1, 0, 0, 1, 1),
    ]
    assert stream.sums.table.partitions() == {("2", "2"), ("2", "3")}
