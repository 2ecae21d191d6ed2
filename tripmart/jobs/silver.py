"""Build Silver and Quarantine by validating Bronze trips and enriching valid ones with zone names."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from tripmart import schemas
from tripmart.jobs.bronze import ROLLED_BACK, has_lookup
from tripmart.jobs.run import Run, stage
from tripmart.operators.quality import TRIP_RULES, Rules, rejected_rows
from tripmart.operators.trips import to_silver
from tripmart.operators.zones import get_current_zones
from tripmart.session import run_in_parallel
from tripmart.sources.lake import Lake
from tripmart.sources.scratch import checkpoint
from tripmart.sources.tables import MissingTableError, check_mode


def read_current_zones(lake: Lake) -> DataFrame:
    """Read the current zone lookup, with one row per location."""
    if lake.bronze_zones.finished(ROLLED_BACK) and not has_lookup(lake):
        raise MissingTableError(
            "the zone lookup was rolled back with its batch; run the Bronze stage to load another"
        )
    return checkpoint(
        get_current_zones(
            schemas.conform_to_schema(
                lake.bronze_zones.read(), schemas.BRONZE_ZONES, "Bronze zones"
            )
        )
    )


def store_validated(
    lake: Lake,
    bronze_df: DataFrame,
    zones_df: DataFrame,
    mode: str,
    batch_ids: Collection[str],
    rules: Rules = TRIP_RULES,
    strict: bool = False,
) -> dict[str, float]:
    """Write valid Bronze rows to Silver and rejected rows to Quarantine, and return the row count metrics.

    ``bronze_df`` must contain all rows of ``batch_ids``. It is scanned once per table and never shuffled or cached.
    Quarantine is written even when no rows are rejected, so it is never missing or stale, and its schema evolves
    to include new Bronze columns.
    """
    silver_df = to_silver(
        schemas.conform_to_schema(bronze_df, schemas.BRONZE_TRIPS, "Bronze trips"),
        zones_df,
        rules,
    )
    scan_observation = Observation()
    rejected_df = rejected_rows(
        bronze_df.observe(scan_observation, expr("count(*) AS rows")), rules, strict
    )
    if mode == "append" and lake.quarantine_trips.exists():
        rejected_df = lake.quarantine_trips.evolve_for(rejected_df)
    valid_count, invalid_count = run_in_parallel(
        lake.spark,
        lambda: lake.silver_trips.write_batches(silver_df, mode, batch_ids),
        lambda: lake.quarantine_trips.write_batches(rejected_df, mode, batch_ids),
    )
    return {
        "silver_valid_rows": valid_count,
        "silver_invalid_rows": invalid_count,
        # If the rules can never reject a row, Spark skips the scan and the observed count is unavailable.
        "silver_invalid_rate_pct": (
            100 * invalid_count / scan_observation.get["rows"] if invalid_count else 0.0
        ),
    }


def get_validated_batches(lake: Lake) -> set[str]:
    """Return the ids of the batches committed to both Silver and Quarantine."""
    return lake.silver_trips.finished() & lake.quarantine_trips.finished()


def append_batch(
    lake: Lake,
    trips_df: DataFrame,
    zones_df: DataFrame,
    run: Run,
    rules: Rules = TRIP_RULES,
    strict: bool = False,
) -> None:
    """Validate raw trips and append them to Silver and Quarantine, unless the run's batch is already in both."""
    if run.batch_id not in get_validated_batches(lake):
        store_validated(
            lake, run.stamp(trips_df), zones_df, "append", [run.batch_id], rules, strict
        )


def run_silver(
    lake: Lake,
    mode: str = "overwrite",
    run: Run | None = None,
    rules: Rules = TRIP_RULES,
    strict: bool = False,
) -> dict[str, float]:
    """Build Silver and Quarantine from the Bronze table and return the stage metrics.

    Overwrite mode rebuilds both from all committed batches. Append mode reads only the batches missing from either
    table, and is a no-op if there are none. If ``strict`` is set, unclassified rows are also quarantined.
    """
    check_mode(mode)
    batch_ids = lake.bronze_trips.finished()
    if mode == "overwrite":
        bronze_df = lake.bronze_trips.read_finished()
    else:
        batch_ids -= get_validated_batches(lake)
        bronze_df = lake.bronze_trips.read_batches(batch_ids)
        if not batch_ids:
            return {}
    with stage(
        lake, run or Run.new(), "silver_transform", "silver_duration_seconds"
    ) as metrics:
        metrics.update(
            store_validated(
                lake,
                bronze_df,
                read_current_zones(lake),
                mode,
                batch_ids,
                rules,
                strict,
            )
        )
    return metrics
