"""Shared inputs and run parameters for the predefined queries."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.clock import timestamp_literal
from tripmart.jobs.gold import run_gold
from tripmart.jobs.run import Run
from tripmart.jobs.silver import store_validated
from tripmart.operators import marts
from tripmart.operators.days import DateRange
from tripmart.operators.duplicates import estimate_num_partitions
from tripmart.operators.iteration import bind_to_session
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.trips import collect_source_files, prepare_valid_trips
from tripmart.session import child_session, run_in_parallel
from tripmart.sources import scratch
from tripmart.sources.inputs import read_input
from tripmart.sources.lake import Lake
from tripmart.sources.landing import ZONE_FILE, Landing
from tripmart.sources.replay import land_zones, replay

# Hardcoded to keep query results deterministic.
NIGHTLY_RUN = Run.named("batch_20240410_020000_a1b2c3")
REPORTING_QUARTER = DateRange(date(2024, 1, 1), date(2024, 3, 31))
LAST_MONTH_START = datetime(2024, 3, 1)


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw trip rows."""
    return read_input(spark, data_dir, "raw_trips")


def read_raw_trips_in_small_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw trips in small splits for tasks that buffer their input: rows are 10x larger in memory than on disk.

    Split size depends on the config of the session that opened the files, with a minimum of one row group.
    """
    num_partitions = estimate_num_partitions(spark, raw_trips(spark, data_dir).count())
    reader_session = child_session(
        spark, {"spark.sql.files.minPartitionNum": str(num_partitions)}
    )
    return bind_to_session(raw_trips(reader_session, data_dir), spark)


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid trips."""
    return prepare_valid_trips(raw_trips(spark, data_dir))


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone lookup table."""
    return read_input(spark, data_dir, "zone_lookup")


def bronze_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw trips with the nightly run's audit columns."""
    return NIGHTLY_RUN.stamp(raw_trips(spark, data_dir))


def build_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily revenue mart, unsorted."""
    totals_df = marts.aggregate_by_pickup(
        trips(spark, data_dir), zones(spark, data_dir), "pickup_date"
    )
    return marts.daily_revenue_by_zone(totals_df)


def build_hourly_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly performance mart, unsorted."""
    return marts.hourly_performance(
        marts.aggregate_totals(trips(spark, data_dir), "pickup_hour")
    )


def build_route_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the route mart, unsorted."""
    return marts.route_summary(
        marts.aggregate_by_route(trips(spark, data_dir), zones(spark, data_dir))
    )


def get_early_deliveries(spark: SparkSession, data_dir: str) -> set[str]:
    """Return the names of the files in ``trip_files`` that landed before the quarter's last month."""
    early_files_df = read_input(spark, data_dir, "trip_files").filter(
        f"landed_at < {timestamp_literal(LAST_MONTH_START)}"
    )
    return collect_source_files(early_files_df)


def build_monthly_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch Bronze rows by landing month, e.g. 'landed_2024-02'. The fallback batch, 'unlisted', sorts last."""
    batches_df = read_input(spark, data_dir, "trip_files").selectExpr(
        "source_file",
        "concat('landed_', date_format(CAST(landed_at AS DATE), 'yyyy-MM')) AS month",
    )
    bronze_df = bronze_trips(spark, data_dir)
    return bronze_df.join(
        broadcast_if_small(batches_df), "source_file", "left"
    ).selectExpr(*bronze_df.columns[:-1], "coalesce(month, 'unlisted') AS batch_id")


def create_temp_lake(spark: SparkSession) -> Lake:
    """Create an empty temporary lake that lasts until the application exits."""
    return Lake(spark, scratch.create_temp_folder(spark, "lake"))


@contextmanager
def full_landing(spark: SparkSession, data_dir: str) -> Iterator[Landing]:
    """Yield a landing folder containing all trip files and the zone lookup."""
    with replay(raw_trips(spark, data_dir)) as feed:
        land_zones(zones(spark, data_dir), feed.landing)
        yield feed.land()


def write_zones(lake: Lake, data_dir: str) -> None:
    """Overwrite the Bronze zones table with the zone lookup."""
    zones_df = zones(lake.spark, data_dir).selectExpr(
        "*", f"'{ZONE_FILE}' AS source_file"
    )
    lake.bronze_zones.write_batches(
        NIGHTLY_RUN.stamp(zones_df), "overwrite", [NIGHTLY_RUN.batch_id]
    )


def write_bronze(lake: Lake, bronze: DataFrame) -> None:
    """Overwrite the Bronze trips table with rows that already have audit columns."""
    lake.bronze_trips.overwrite(bronze)
    lake.bronze_trips.mark_finished(lake.bronze_trips.batches())


def write_silver(lake: Lake, data_dir: str, bronze: DataFrame) -> None:
    """Validate rows that already have audit columns, and overwrite the Silver and Quarantine tables."""
    store_validated(lake, bronze, zones(lake.spark, data_dir), "overwrite", [])
    batch_ids = lake.silver_trips.batches() | lake.quarantine_trips.batches()
    lake.silver_trips.mark_finished(batch_ids)
    lake.quarantine_trips.mark_finished(batch_ids)


def create_loaded_lake(
    spark: SparkSession, data_dir: str, *layers: str, bronze: DataFrame | None = None
) -> Lake:
    """Create a lake and load ``layers`` ('zones', 'bronze', 'silver', 'gold'), using nightly run data by default."""
    lake = create_temp_lake(spark)
    bronze = bronze_trips(spark, data_dir) if bronze is None else bronze
    loaders = {
        "zones": lambda: write_zones(lake, data_dir),
        "bronze": lambda: write_bronze(lake, bronze),
        "silver": lambda: write_silver(lake, data_dir, bronze),
    }
    run_in_parallel(spark, *(loaders[layer] for layer in layers if layer != "gold"))
    if "gold" in layers:
        run_gold(lake, run=NIGHTLY_RUN)
    return lake


def create_lake_with_marts(
    spark: SparkSession, data_dir: str, quality: bool = False
) -> Lake:
    """Create a lake with only the three trip marts, plus the data quality mart if ``quality`` is set."""
    lake = create_temp_lake(spark)
    mart_dfs = marts.build_trip_marts(
        scratch.checkpoint(
            marts.aggregate_with_zone_names(
                trips(spark, data_dir), zones(spark, data_dir)
            )
        )
    )
    if quality:
        outcomes_df = marts.aggregate_outcomes(
            bronze_trips(spark, data_dir), "date(ingested_at) AS ingestion_date"
        )
        mart_dfs["data_quality_summary"] = marts.data_quality_summary(outcomes_df)
    run_in_parallel(
        spark,
        *(partial(lake.mart(name).overwrite, df) for name, df in mart_dfs.items()),
    )
    return lake
