"""Gold layer: the four data marts.

Additive totals are pre-aggregated per delivery and stored alongside the marts. Appending, restating or rolling
back a batch changes only its own totals. The marts are then rolled up from the totals without rescanning trips.
"""

from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import DataFrame

from tripmart.jobs.publish import SERVING_TABLES
from tripmart.jobs.run import Run, stage
from tripmart.jobs.silver import get_validated_batches
from tripmart.operators import marts
from tripmart.session import run_in_parallel
from tripmart.sources.lake import DELIVERY_KEYS, MARTS, Lake
from tripmart.sources.serving import ServingDatabase
from tripmart.sources.tables import check_mode


def delivery_totals(silver_df: DataFrame, quarantine_df: DataFrame) -> DataFrame:
    """Aggregate totals per delivery, rebalanced to write one file per delivery."""
    return marts.build_mart_totals(silver_df, quarantine_df, *DELIVERY_KEYS).hint(
        "rebalance", *DELIVERY_KEYS
    )


def refresh_marts(lake: Lake, totals_df: DataFrame | None = None) -> dict[str, int]:
    """Overwrite the marts from ``totals_df`` (default: the stored totals), and return each mart's row count."""
    mart_dfs = marts.build_all_marts(
        lake.delivery_totals.read() if totals_df is None else totals_df
    )
    row_counts = run_in_parallel(
        lake.spark,
        *(partial(lake.mart(name).overwrite, df) for name, df in mart_dfs.items()),
    )
    return dict(zip(mart_dfs, row_counts, strict=True))


def get_merged_batches(lake: Lake) -> set[str]:
    """Return the batch ids merged into the marts. Overwriting Silver deletes its markers, which resets this set."""
    return lake.delivery_totals.finished() & lake.silver_trips.finished("merged")


def mark_merged(lake: Lake, batch_ids: Collection[str]) -> None:
    """Mark the given batches as merged into the marts."""
    lake.silver_trips.mark_finished(batch_ids, "merged")
    lake.delivery_totals.mark_finished(batch_ids)


def run_gold(
    lake: Lake,
    mode: str = "overwrite",
    run: Run | None = None,
    database: ServingDatabase | None = None,
) -> dict[str, float]:
    """Refresh the marts from the Silver and Quarantine tables, publish them, and return the stage metrics.

    Overwrite mode rebuilds the marts. Append mode incrementally merges pending batches, and is a no-op if there
    are none. Both match a full rebuild. A batch is marked as merged only after the marts and the database are
    updated, and merging it again replaces its totals, so an interruption can't lose or double-count it.
    """
    check_mode(mode)
    tables = (lake.silver_trips, lake.quarantine_trips)
    merged_batches = get_merged_batches(lake) if mode == "append" else set()
    pending_batches = get_validated_batches(lake) - merged_batches
    if merged_batches and not pending_batches:
        return {}
    with stage(
        lake, run or Run.new(), "gold_aggregation", "gold_duration_seconds"
    ) as metrics:
        if merged_batches:
            lake.delivery_totals.replace_partitions(
                delivery_totals(
                    *(table.read_batches(pending_batches) for table in tables)
                )
            )
        else:
            lake.delivery_totals.overwrite(
                delivery_totals(*(table.read_finished() for table in tables))
            )
        row_counts = refresh_marts(lake)
        if database is not None:
            for mart, table in SERVING_TABLES.items():
                database.write(lake.mart(mart).read(), table)
        mark_merged(lake, pending_batches)
        metrics["gold_daily_summary_rows"] = row_counts["daily_revenue_by_zone"]
        metrics["gold_hourly_demand_rows"] = row_counts["hourly_performance"]
    return metrics


def mart_sizes(lake: Lake) -> DataFrame:
    """Return each mart's row count and total trips (total invalid records for the data quality mart)."""
    size_dfs = []
    for name in MARTS:
        count_col = (
            "invalid_records" if name == "data_quality_summary" else "total_trips"
        )
        agg_exprs = (
            "count(*) AS row_count",
            f"coalesce(sum({count_col}), 0) AS record_total",
        )
        size_dfs.append(
            lake.mart(name).read().selectExpr(f"'{name}' AS mart", *agg_exprs)
        )
    return reduce(DataFrame.union, size_dfs)
