"""Jobs that maintain the zone lookup table and the denormalised zone names in Silver and Gold."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmart import schemas
from tripmart.functions.text import literal, is_in
from tripmart.jobs.corrections import refresh_deliveries
from tripmart.jobs.run import Run
from tripmart.jobs.silver import read_current_zones
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.trips import collect_source_files
from tripmart.operators.zones import (
    ZONE_COLUMNS,
    TRIP_ENDS,
    upsert_zones,
    check_unique_locations,
    count_trip_ends,
    enrich_with_zones,
    enrich_with_zones_as_of,
    build_zone_history,
)
from tripmart.sources.lake import Lake
from tripmart.sources.scratch import checkpoint
from tripmart.sources.tables import Table


def merge_zone_updates(
    lake: Lake, updates_df: DataFrame, run: Run, source_file: str = "zone_updates"
) -> DataFrame:
    """Upsert published changes into Bronze zones, leaving one row per location.

    Updated and inserted rows get the audit values of ``run``. The write is skipped if nothing changed.
    Returns each ``locationid`` with its ``change_kind``.
    """
    current_df = read_current_zones(lake)
    merged_df = checkpoint(
        upsert_zones(
            current_df,
            schemas.conform_to_schema(updates_df, schemas.ZONE_UPDATES, "zone updates"),
        )
    )
    changed_df = merged_df.filter("change_kind != 'unchanged'")
    if not changed_df.isEmpty():
        upserts_df = run.stamp(
            changed_df.selectExpr(
                *schemas.ZONES.names, f"{literal(source_file)} AS source_file"
            )
        )
        updated_zones_df = checkpoint(
            current_df.join(changed_df, "locationid", "left_anti").unionByName(
                upserts_df
            )
        )
        check_unique_locations(updated_zones_df)
        lake.bronze_zones.replace_contents(updated_zones_df)
        lake.bronze_zones.mark_finished([run.batch_id])
    return merged_df.select("locationid", "change_kind")


def _drop_place_columns(trips_df: DataFrame) -> DataFrame:
    return trips_df.drop(
        *(f"{trip_end}_{column}" for trip_end in TRIP_ENDS for column in ZONE_COLUMNS)
    )


def find_stale_zone_names(silver_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Count trips whose zone names differ from the lookup, by ``source_file``, ``trip_end`` and ``locationid``."""
    lookup_df = zones_df.selectExpr(
        "locationid", f"struct({', '.join(ZONE_COLUMNS)}) AS listed"
    )
    is_stale = " OR ".join(
        f"{column} IS DISTINCT FROM listed.{column}" for column in ZONE_COLUMNS
    )
    stale_df = (
        count_trip_ends(silver_df, "source_file")
        .join(lookup_df, "locationid", "left")
        .filter(is_stale)
    )
    return stale_df.groupBy("source_file", "trip_end", "locationid").agg(
        expr("sum(trips) AS trips")
    )


def backfill_zone_names(lake: Lake) -> DataFrame:
    """Backfill current zone names into Silver and the marts, and return the ``find_stale_zone_names`` result.

    Only deliveries with stale names are rewritten, so a second backfill is a no-op. Silver is updated last,
    so stale rows remain detectable and an interrupted backfill can simply be rerun.
    """
    silver_df = lake.silver_trips.read()
    zones_df = read_current_zones(lake)
    stale_df = checkpoint(find_stale_zone_names(silver_df, zones_df))
    source_files = collect_source_files(stale_df)
    if source_files:
        enriched_df = enrich_with_zones(
            _drop_place_columns(silver_df).filter(is_in("source_file", source_files)),
            broadcast_if_small(zones_df),
        )
        refresh_deliveries(lake, source_files, enriched_df)
        lake.silver_trips.replace_partitions(enriched_df)
    return stale_df


def enrich_trips_with_zone_history(
    lake: Lake, trips_df: DataFrame, initial_zones_df: DataFrame, updates_df: DataFrame
) -> Table:
    """Write the zone history, then write and return a table of valid trips with point-in-time zone names."""
    history_table = lake.table("silver", "zone_history")
    enriched_table = lake.table("silver", "historic_trips")
    history_table.overwrite(
        build_zone_history(
            initial_zones_df,
            schemas.conform_to_schema(updates_df, schemas.ZONE_UPDATES, "zone updates"),
        )
    )
    enriched_table.overwrite(
        enrich_with_zones_as_of(_drop_place_columns(trips_df), history_table.read())
    )
    return enriched_table
