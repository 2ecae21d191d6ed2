"""Bronze layer: raw landed data with audit columns, including invalid and duplicate rows."""

from functools import partial

from pyspark.sql import DataFrame

from tripmart.jobs.run import Run, stage
from tripmart.session import run_in_parallel
from tripmart.sources.drift import read_drifting_trips
from tripmart.sources.lake import Lake
from tripmart.sources.landing import Landing
from tripmart.sources.scratch import checkpoint
from tripmart.sources.tables import check_mode

ROLLED_BACK = "rolled_back"


def load_zones(
    lake: Lake, zones_df: DataFrame, run: Run, mode: str = "overwrite"
) -> int:
    """Write the zone lookup to Bronze under this run's batch id, and return the row count."""
    return lake.bronze_zones.write_batches(run.stamp(zones_df), mode, [run.batch_id])


def load_trips(
    lake: Lake,
    trips_df: DataFrame,
    run: Run,
    mode: str = "overwrite",
    evolve: bool = False,
) -> int:
    """Write raw trips to Bronze under this run's batch id, and return the row count.

    Appends must match the table's columns, unless ``evolve`` enables schema evolution for new or missing columns.
    """
    batch_df = run.stamp(trips_df)
    if evolve and mode == "append" and lake.bronze_trips.exists():
        batch_df = lake.bronze_trips.evolve_for(batch_df)
    return lake.bronze_trips.write_batches(batch_df, mode, [run.batch_id])


def has_lookup(lake: Lake) -> bool:
    """Return whether Bronze has a complete zone lookup. After a rollback, it must come from another load."""
    committed = lake.bronze_zones.finished()
    rolled_back = lake.bronze_zones.finished(ROLLED_BACK)
    return bool(
        (committed & lake.bronze_trips.finished()) - rolled_back
        if rolled_back
        else committed
    )


def list_new_deliveries(lake: Lake, landing: Landing) -> list[str]:
    """List landed deliveries that are not in any committed Bronze batch. Only folder names are compared."""
    committed = lake.bronze_trips.finished()
    loaded_files = {
        source_file
        for batch_id, source_file in lake.bronze_trips.partitions()
        if batch_id in committed
    }
    return [
        source_file
        for source_file in landing.deliveries()
        if source_file not in loaded_files
    ]


def _read_landed_zones(lake: Lake, landing: Landing, only_new: bool) -> DataFrame:
    """Eagerly read the lookup. ``only_new`` skips stored locations, preserving upserts that survived a rollback."""
    zones_df = landing.read_zones()
    if only_new and lake.bronze_zones.exists():
        zones_df = zones_df.join(
            lake.bronze_zones.read_finished(), "locationid", "left_anti"
        )
    return checkpoint(zones_df)


def run_bronze(
    lake: Lake,
    landing: Landing,
    mode: str = "overwrite",
    run: Run | None = None,
    only_new: bool = False,
    evolve: bool = False,
) -> dict[str, float]:
    """Ingest the landed deliveries and the zone lookup under one batch id, and return the stage metrics.

    With ``only_new``, an append skips files whose names are already in Bronze, even if their contents have
    changed. This includes the lookup, so upserted changes are preserved. ``evolve`` allows schema drift:
    differing column names and types, and new or missing columns. Appending a committed batch is a no-op.
    If a delivery or the lookup can't be read in full, the stage fails before either table is modified.
    """
    check_mode(mode)
    if only_new and mode != "append":
        raise ValueError("loading only new deliveries needs append mode")
    run = run or Run.new()
    zones_committed = run.batch_id in lake.bronze_zones.finished()
    has_zones = mode == "append" and (
        zones_committed or (only_new and has_lookup(lake))
    )
    if has_zones and run.batch_id in lake.bronze_trips.finished():
        return {}
    with stage(lake, run, "bronze_ingestion", "bronze_duration_seconds") as metrics:
        source_files = (
            list_new_deliveries(lake, landing) if only_new else landing.deliveries()
        )
        if mode == "overwrite" and not source_files and lake.bronze_trips.batches():
            raise FileNotFoundError(
                f"{landing.path} holds no deliveries to replace the loaded trips with"
            )
        read_trips = (
            partial(read_drifting_trips, landing, source_files)
            if evolve
            else partial(landing.read_trips, source_files)
        )
        trips_df, zones_df = run_in_parallel(
            lake.spark,
            read_trips,
            lambda: None if has_zones else _read_landed_zones(lake, landing, only_new),
        )
        metrics["bronze_rows_written"] = load_trips(lake, trips_df, run, mode, evolve)
        if zones_df is not None:
            load_zones(lake, zones_df, run, mode)
    return metrics


def ingest_new_files(lake: Lake, landing: Landing, run: Run | None = None) -> int:
    """Append deliveries that are not yet in Bronze, and return the row count. Reruns are idempotent."""
    return load_trips(
        lake,
        landing.read_trips(list_new_deliveries(lake, landing)),
        run or Run.new(),
        "append",
    )
