"""Streaming jobs for landed trip deliveries. Each is an alternative to a batch stage and owns its output tables."""

import threading
from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripmart import schemas
from tripmart.functions import clock
from tripmart.functions.text import literal
from tripmart.jobs.run import Run
from tripmart.operators import marts
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.quality import TRIP_RULES, Rules, rejected_rows
from tripmart.operators.trips import to_silver, prepare_valid_trips
from tripmart.operators.zones import enrich_with_zones
from tripmart.session import run_in_parallel, unsorted_writes
from tripmart.sources.lake import Lake
from tripmart.sources.landing import Landing
from tripmart.streaming.arrivals import PERIOD_AND_BATCH, FirstArrivals
from tripmart.streaming.query import Upsert, check_resumable, start

WEEK_SECONDS = 7 * 86400


def read_trip_stream(
    landing: Landing, loaded_deliveries: Collection[str] = ()
) -> DataFrame:
    """Read the landing folder as a stream of raw trips.

    A stream reads missing columns as null, so existing deliveries not in ``loaded_deliveries`` are validated
    first. If one lacks a trip column, the error names the delivery and the column.
    """
    landing.check_columns(
        [name for name in landing.deliveries() if name not in loaded_deliveries],
        schemas.DELIVERED_TRIPS,
    )
    return landing.stream(schemas.DELIVERED_TRIPS)


class BronzeStream:
    """Appends each delivery to Bronze exactly once, through Spark's transactional file sink."""

    def __init__(self, lake: Lake) -> None:
        self.table = lake.bronze_trips
        self._progress = lake.progress_folder("bronze")

    def start(self, trips_df: DataFrame, run: Run) -> StreamingQuery:
        """Start ingesting available raw trips under the batch id of ``run``, which must not already be finished."""
        if run.batch_id in self.table.finished():
            raise ValueError(
                f"batch {run.batch_id} is finished, so Silver would never see rows added to it"
            )
        bronze_df = run.stamp(trips_df)
        self.table.create_if_missing(bronze_df.schema)
        writer = bronze_df.writeStream.format(self.table.table_format).partitionBy(
            *self.table.partition_by
        )
        with unsorted_writes(bronze_df.sparkSession):
            return start(
                writer.option("path", self.table.path), self._progress, interval=None
            )

    def consume(self, trips_df: DataFrame, run: Run) -> None:
        """Ingest available trips under the batch id of ``run``, then mark all written batches finished for Silver."""
        self.start(trips_df, run).awaitTermination()
        self.table.mark_finished(self.table.batches() - self.table.finished())

    def catch_up(self, landing: Landing, run: Run) -> None:
        """Validate the columns of deliveries not yet in Bronze, then ingest them with ``consume``."""
        self.consume(
            read_trip_stream(landing, {name for _, name in self.table.partitions()}),
            run,
        )

    def poll(
        self,
        landing: Landing,
        run: Run,
        interval: str,
        stop_event: threading.Event | None = None,
    ) -> None:
        """Ingest every ``interval`` until ``stop_event`` is set, using ``run`` first and then a new run per poll.

        Silver reads only finished batches, so each poll writes its own batch and marks it finished immediately.
        """
        (poll_interval,) = landing.spark.sql(
            f"SELECT INTERVAL {literal(interval)}"
        ).first()
        stop_event = stop_event or threading.Event()
        self.catch_up(landing, run)
        while not stop_event.wait(poll_interval.total_seconds()):
            self.catch_up(landing, Run.new())


class SilverStream:
    """Routes each trip to Silver or Quarantine, and records the row counts of each micro-batch.

    No sink commits to two tables atomically. Instead, each micro-batch writes its own partition in both,
    which is overwritten if the micro-batch is replayed after a restart.
    """

    def __init__(
        self, lake: Lake, rules: Rules = TRIP_RULES, strict: bool = False
    ) -> None:
        self.silver = replace(lake.silver_trips, partition_by=("micro_batch",))
        self.quarantine = replace(lake.quarantine_trips, partition_by=("micro_batch",))
        self.gauges = lake.table("metrics", "stream_gauges", ("micro_batch",))
        self._rules, self._strict = rules, strict
        self._progress = lake.progress_folder("silver")

    def start(
        self,
        trips_df: DataFrame,
        zones_df: DataFrame,
        run: Run,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Consume raw trips under the batch id of ``run``, enriching them with zone names from ``zones_df``."""
        check_resumable(self._progress, self.silver, self.quarantine)
        valid_df, rejected_df = self._split(trips_df, 0, zones_df, run)
        self.silver.create_if_missing(valid_df.schema)
        self.quarantine.create_if_missing(rejected_df.schema)
        writer = trips_df.writeStream.foreachBatch(
            lambda df, micro_batch_id: self.store(df, micro_batch_id, zones_df, run)
        )
        return start(writer, self._progress, interval)

    def _split(
        self, trips_df: DataFrame, micro_batch_id: int, zones_df: DataFrame, run: Run
    ) -> tuple[DataFrame, DataFrame]:
        bronze_df = run.stamp(trips_df)
        micro_batch_expr = f"{micro_batch_id}L AS micro_batch"
        valid_df = to_silver(bronze_df, zones_df, self._rules)
        rejected_df = rejected_rows(bronze_df, self._rules, self._strict)
        return valid_df.selectExpr("*", micro_batch_expr), rejected_df.selectExpr(
            "*", micro_batch_expr
        )

    def store(
        self, trips_df: DataFrame, micro_batch_id: int, zones_df: DataFrame, run: Run
    ) -> None:
        """Write one micro-batch to Silver and Quarantine, and record the row counts."""
        spark = trips_df.sparkSession
        valid_df, rejected_df = self._split(trips_df, micro_batch_id, zones_df, run)
        row_counts = run_in_parallel(
            spark,
            lambda: self.silver.replace_partitions(valid_df),
            lambda: self.quarantine.replace_partitions(rejected_df),
        )
        gauge_values = dict(
            zip(("silver_valid_rows", "silver_invalid_rows"), row_counts, strict=True)
        )
        gauges_df = run.gauges(spark, "silver_transform", run.clock(), gauge_values)
        self.gauges.replace_partitions(
            gauges_df.selectExpr("*", f"{micro_batch_id}L AS micro_batch")
        )


class DailyRevenueStream:
    """Keeps the daily revenue mart up to date, rewriting only the month partitions that a micro-batch affects.

    There is no watermark, so late trips are always counted and a bad date can't cause other trips to be
    dropped. The state still stays small: one row per mart row.
    """

    def __init__(
        self, lake: Lake, rules: Rules = TRIP_RULES, state_partitions: int = 4
    ) -> None:
        self.table = replace(
            lake.mart("daily_revenue_by_zone"), partition_by=("month",)
        )
        self._rules = rules
        self._state_partitions = state_partitions
        self._progress = lake.progress_folder("daily_revenue")

    def start(
        self, trips_df: DataFrame, zones_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Consume raw trips, enriching them with pickup zone names from ``zones_df``."""
        enriched_df = enrich_with_zones(
            prepare_valid_trips(trips_df, self._rules),
            broadcast_if_small(zones_df),
            "pickup",
        )
        mart_df = marts.daily_revenue_by_zone(marts.to_trip_measures(enriched_df))
        updates_df = mart_df.selectExpr(
            "*", "year(pickup_date) * 100 + month(pickup_date) AS month"
        )
        sink = Upsert(self.table, marts.GRAINS["zone_day"], self._progress)
        return sink.start(updates_df, self._state_partitions, interval)

    def read(self) -> DataFrame:
        """Return the current contents of the mart."""
        return self.table.read().drop("month")


class DeduplicatedTripStream:
    """Deduplicates trips that the source resends in later deliveries."""

    def __init__(self, lake: Lake, period_seconds: int = WEEK_SECONDS) -> None:
        event_time_expr = (
            f"coalesce(tpep_pickup_datetime, tpep_dropoff_datetime, {clock.EPOCH})"
        )
        table = lake.table("silver", "streamed_distinct_trips", PERIOD_AND_BATCH)
        self.trips = FirstArrivals(table, event_time_expr, period_seconds)
        self._progress = lake.progress_folder("distinct_trips")

    def start(self, trips_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Consume raw trips. Rows are duplicates if all delivered columns match, regardless of source file."""
        check_resumable(self._progress, self.trips.table)
        trips_df = trips_df.drop("source_file")
        self.trips.create_for(trips_df)
        return start(
            trips_df.writeStream.foreachBatch(self.store), self._progress, interval
        )

    def store(self, trips_df: DataFrame, micro_batch_id: int) -> None:
        """Deduplicate and write one micro-batch."""
        self.trips.add(trips_df, micro_batch_id)

    def read(self) -> DataFrame:
        """Return the distinct trips ingested so far."""
        return self.trips.read()
