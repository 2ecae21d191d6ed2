"""Data correction jobs: batch rollback, delivery restatement and quarantine replay.

Each job modifies only the affected deliveries, keeps the marts consistent with a full rebuild, and can be
rerun to recover from an interruption.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from tripmart.functions.text import literal, is_in
from tripmart.jobs import gold
from tripmart.jobs.bronze import ROLLED_BACK, load_trips
from tripmart.jobs.run import Run
from tripmart.jobs.silver import append_batch, read_current_zones, get_validated_batches
from tripmart.operators.joins import bloom_prefilter
from tripmart.operators.quality import TRIP_RULES, Rules, fail_reason, meets_all_rules
from tripmart.operators.trips import collect_source_files, to_silver, with_silver_names
from tripmart.session import run_in_parallel
from tripmart.sources import files
from tripmart.sources.lake import Lake
from tripmart.sources.tables import Table

_APPLIED = "applied"


def rollback_batch(lake: Lake, batch_id: str) -> bool:
    """Remove a batch's trips and zone lookup from every layer and mart, and return whether anything was removed.

    No trip data is read or rewritten. The batch's deliveries can be ingested again under another batch id, as
    can the lookup if no other remains. Later batches keep their current zone names until a backfill.
    """
    tables = [
        lake.delivery_totals,
        lake.quarantine_trips,
        lake.silver_trips,
        lake.bronze_trips,
    ]
    affected_tables = [table for table in tables if batch_id in table.batches()]
    if batch_id in lake.bronze_zones.batches() & lake.bronze_trips.finished():
        lake.bronze_zones.mark_finished([batch_id], ROLLED_BACK)
        affected_tables.append(lake.bronze_zones)
    if lake.delivery_totals in affected_tables:
        gold.refresh_marts(
            lake, lake.delivery_totals.read().filter(f"batch_id != {literal(batch_id)}")
        )
    run_in_parallel(
        lake.spark,
        *(partial(table.clear_partitions, [(batch_id,)]) for table in affected_tables),
    )
    return bool(affected_tables)


def restate_deliveries(
    lake: Lake,
    reissued_df: DataFrame,
    run: Run,
    rules: Rules = TRIP_RULES,
    strict: bool = False,
) -> set[str]:
    """Replace entire deliveries in every layer with the raw trips in ``reissued_df``, and return their names.

    The new rows are loaded under the batch id of ``run`` before the superseded partitions of earlier
    batches are dropped. Other deliveries are neither read nor written.
    """
    if run.batch_id not in lake.bronze_trips.finished():
        load_trips(lake, reissued_df, run, "append", evolve=True)
    source_files = {
        name
        for batch_id, name in lake.bronze_trips.partitions()
        if batch_id == run.batch_id
    }
    append_batch(lake, reissued_df, read_current_zones(lake), run, rules, strict)

    def drop_superseded_partitions(table: Table) -> bool:
        superseded = {
            (batch, name)
            for batch, name in table.partitions()
            if name in source_files and batch != run.batch_id
        }
        table.clear_partitions(superseded)
        return bool(superseded)

    tables = [
        lake.bronze_trips,
        lake.silver_trips,
        lake.quarantine_trips,
        lake.delivery_totals,
    ]
    any_dropped = any(
        run_in_parallel(
            lake.spark,
            *(partial(drop_superseded_partitions, table) for table in tables),
        )
    )
    if lake.delivery_totals.exists() and (
        any_dropped or run.batch_id not in gold.get_merged_batches(lake)
    ):
        refresh_deliveries(lake, source_files)
        gold.mark_merged(lake, [run.batch_id])
    return source_files


def refresh_deliveries(
    lake: Lake, source_files: Collection[str], silver_df: DataFrame | None = None
) -> None:
    """If Gold exists, recompute totals for ``source_files`` (from ``silver_df`` if given) and refresh the marts."""
    if source_files and lake.delivery_totals.exists():
        source_filter = is_in("source_file", source_files)
        silver_df = lake.silver_trips.read() if silver_df is None else silver_df
        totals_df = gold.delivery_totals(
            silver_df.filter(source_filter),
            lake.quarantine_trips.read().filter(source_filter),
        )
        lake.delivery_totals.replace_partitions(totals_df)
        gold.refresh_marts(lake)


def revalidate_quarantine(
    quarantine_df: DataFrame, rules: Rules, strict: bool = False
) -> DataFrame:
    """Return quarantined rows with ``old_reason``, ``recovered`` (the row now passes ``rules``) and ``new_reason``."""
    return quarantine_df.selectExpr(
        "* EXCEPT (dq_fail_reason)",
        "dq_fail_reason AS old_reason",
        f"{meets_all_rules(rules)} IS TRUE AS recovered",
        f"IF(recovered, NULL, coalesce({fail_reason(rules, strict)}, 'unclassified')) AS new_reason",
    )


def _check_matches_full_rebuild(
    lake: Lake, recovered_df: DataFrame, rules: Rules, strict: bool
) -> None:
    """Raise ValueError if ``rules`` would also reclassify valid or unclassified rows outside Quarantine."""
    bronze_df = lake.bronze_trips.read_batches(get_validated_batches(lake))
    checksum_exprs = (
        "count(*)",
        "sum(decimal(hash(pickup_datetime, dropoff_datetime, total_amount)))",
    )
    is_rejected = f"{fail_reason(rules, strict)} IS NOT NULL"
    expected_checksum, actual_checksum, expected_reject_count, actual_reject_count = (
        run_in_parallel(
            lake.spark,
            with_silver_names(bronze_df.filter(meets_all_rules(rules)))
            .selectExpr(*checksum_exprs)
            .first,
            lake.silver_trips.read()
            .unionByName(recovered_df)
            .selectExpr(*checksum_exprs)
            .first,
            bronze_df.filter(is_rejected).count,
            lake.quarantine_trips.read().filter(is_rejected).count,
        )
    )
    if (expected_checksum, expected_reject_count) != (
        actual_checksum,
        actual_reject_count,
    ):
        raise ValueError(
            "these rules also change rows that are not in Quarantine; overwrite Silver with them instead"
        )


def replay_quarantine(lake: Lake, rules: Rules, strict: bool = False) -> DataFrame:
    """Move quarantined rows that pass the relaxed rules into Silver, and update the failure reasons of the rest.

    Recovered trips keep their audit values, and only deliveries whose validation results changed are rewritten.
    Returns the output of ``revalidate_quarantine``. If Bronze exists, a few of its columns are read to verify that
    Silver will match a full rebuild. If it wouldn't, ValueError is raised before any layer is modified.
    """
    journal = lake.table("quarantine", "last_replay")
    was_interrupted = (
        files.exists(lake.spark, journal.path) and _APPLIED not in journal.finished()
    )
    revalidated_df = revalidate_quarantine(lake.quarantine_trips.read(), rules, strict)
    changed_files = collect_source_files(
        revalidated_df.filter("old_reason IS DISTINCT FROM new_reason")
    )
    is_changed = is_in("source_file", changed_files)
    journal.recreate(revalidated_df.filter(is_changed))
    changed_df = journal.read()

    recovered_df = to_silver(
        changed_df.filter("recovered"), read_current_zones(lake), rules
    )
    if was_interrupted:
        # Identical rows validate identically, so any match in Silver must come from an interrupted replay.
        candidates_df = bloom_prefilter(
            lake.silver_trips.read(),
            recovered_df,
            ["pickup_datetime", "dropoff_datetime"],
        )
        recovered_df = recovered_df.exceptAll(candidates_df.filter(is_changed))
    if lake.bronze_trips.exists():
        _check_matches_full_rebuild(lake, recovered_df, rules, strict)
    if changed_files:
        lake.silver_trips.append(recovered_df)
        rejected_df = changed_df.filter("NOT recovered").drop("old_reason", "recovered")
        changed_partitions = {
            partition
            for partition in lake.quarantine_trips.partitions()
            if partition[1] in changed_files
        }
        lake.quarantine_trips.replace_contents(
            rejected_df.withColumnRenamed("new_reason", "dq_fail_reason"),
            changed_partitions,
        )
    refresh_deliveries(
        lake,
        (
            {name for _, name in lake.delivery_totals.partitions()}
            if was_interrupted
            else changed_files
        ),
    )
    journal.mark_finished([_APPLIED])
    return changed_df.unionByName(
        revalidate_quarantine(
            lake.quarantine_trips.read().filter(f"NOT {is_changed}"), rules, strict
        )
    )
