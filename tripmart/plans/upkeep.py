"""Lake maintenance jobs, each run against a fresh lake with the results read back from storage."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tripmart.functions.text import is_in
from tripmart.jobs import bronze, corrections, gold, layout, lookup, reporting, silver
from tripmart.jobs.run import Run
from tripmart.operators import duplicates, previews, quality, reconciliation
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.zones import ZONE_COLUMNS, count_trip_ends, enrich_with_zones
from tripmart.plans import common
from tripmart.plans.sql import (
    IS_VALID,
    LAYER_CTES,
    REASON,
    UPDATED_ZONES_CTES,
    trip_layer_ctes,
)
from tripmart.sources.inputs import read_input
from tripmart.sources.lake import Lake
from tripmart.sources.replay import replay

CORRECTION_RUN = Run.named("batch_20240411_020000_d4e5f6")
ZERO_MILES_ALLOWED = quality.replace_rule_condition(
    quality.TRIP_RULES, "zero_or_negative_distance", "trip_distance >= 0"
)


def gold_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge one batch per landing month into the marts, replay the first batch, and return the route mart."""
    lake = common.create_temp_lake(spark)
    zones = common.zones(spark, data_dir)
    raw_df = common.raw_trips(spark, data_dir)
    batch_files = (
        common.build_monthly_batches(spark, data_dir)
        .select("batch_id", "source_file")
        .distinct()
        .collect()
    )
    batch_ids = sorted({row["batch_id"] for row in batch_files}) or [
        common.NIGHTLY_RUN.batch_id
    ]
    for batch_id in [*batch_ids, batch_ids[0]]:
        batch_df = raw_df.filter(
            is_in(
                "source_file",
                [name for batch, name in batch_files if batch == batch_id],
            )
        )
        run = Run(batch_id, common.NIGHTLY_RUN.ingested_at)
        silver.append_batch(lake, batch_df, zones, run)
        gold.run_gold(lake, "append", run)
    return lake.mart("route_summary").read()


GOLD_INCREMENTAL_MERGE_SQL = f"WITH {LAYER_CTES} FROM routes"


def restate_reissued_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the reissued files in a loaded lake and return each layer's totals per source file."""
    lake = common.create_loaded_lake(
        spark, data_dir, "zones", "bronze", "silver", "gold"
    )
    restated_files = corrections.restate_deliveries(
        lake, read_input(spark, data_dir, "reissued_trips"), CORRECTION_RUN
    )
    file_totals = reconciliation.reconcile_by_delivery(
        lake.bronze_trips.read(), lake.silver_trips.read(), lake.quarantine_trips.read()
    )
    return file_totals.selectExpr(
        "source_file",
        f"{is_in('source_file', restated_files)} AS restated",
        "* EXCEPT (source_file)",
    )


RESTATE_REISSUED_FILES_SQL = f"""
WITH final_rows AS (
    SELECT *, true AS restated FROM reissued_trips
    UNION ALL SELECT *, false FROM raw_trips ANTI JOIN reissued_trips USING (source_file)
), {trip_layer_ctes("final_rows")}
SELECT source_file, restated, count(*) AS bronze_rows, count(*) FILTER (valid) AS silver_rows,
       count(reason) AS quarantine_rows, coalesce(sum(total_amount) FILTER (valid), 0) AS silver_revenue
FROM judged GROUP BY ALL
"""


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how restating the reissued files would change valid trip counts and revenue per pickup date."""
    return previews.preview_restatement(
        common.raw_trips(spark, data_dir), read_input(spark, data_dir, "reissued_trips")
    )


RESTATEMENT_IMPACT_SQL = f"""
WITH versions AS (
    SELECT *, true AS is_old FROM raw_trips SEMI JOIN reissued_trips USING (source_file)
    UNION ALL SELECT *, false FROM reissued_trips
), {trip_layer_ctes("versions")}
SELECT source_file, pickup_date, count(*) FILTER (is_old) AS old_trips, count(*) FILTER (NOT is_old) AS new_trips,
       coalesce(sum(total_amount) FILTER (is_old), 0) AS old_revenue,
       coalesce(sum(total_amount) FILTER (NOT is_old), 0) AS new_revenue,
       round(new_revenue - old_revenue, 2) AS revenue_change
FROM trips GROUP BY source_file, pickup_date
"""


def batch_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one batch per landing month, roll back the February batch, and count the remaining rows per pickup date."""
    batches = common.build_monthly_batches(spark, data_dir)
    lake = common.create_loaded_lake(
        spark, data_dir, "bronze", "silver", "gold", bronze=batches
    )
    corrections.rollback_batch(lake, "landed_2024-02")
    layer_totals = reporting.reconcile_layers(lake)
    return layer_totals.select(
        "pickup_date", "bronze_rows", "silver_rows", "quarantine_rows", "mart_trips"
    )


BATCH_ROLLBACK_SQL = f"""
WITH kept AS (
    SELECT raw_trips.* FROM raw_trips LEFT JOIN trip_files USING (source_file)
    WHERE strftime(landed_at, '%Y-%m') IS DISTINCT FROM '2024-02'
), {trip_layer_ctes("kept")}
SELECT pickup_date, count(*) AS bronze_rows, count(*) FILTER (valid) AS silver_rows, count(reason) AS quarantine_rows,
       count(zone) FILTER (valid) AS mart_trips
FROM judged LEFT JOIN zone_lookup ON locationid = pulocationid GROUP BY pickup_date
"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the Bronze table against Silver, Quarantine and the daily mart by pickup date."""
    return reporting.reconcile_layers(
        common.create_loaded_lake(spark, data_dir, "bronze", "silver", "gold")
    )


LAYER_RECONCILIATION_SQL = f"""
WITH {LAYER_CTES}
SELECT pickup_date, count(*) AS bronze_rows, count(*) FILTER (valid) AS silver_rows, count(reason) AS quarantine_rows,
       count(*) FILTER (valid IS NULL) AS vanished_rows, count(zone) FILTER (valid) AS mart_trips,
       count(*) FILTER (valid AND zone IS NULL) AS unzoned_trips,
       coalesce(sum(total_amount) FILTER (valid), 0) AS silver_revenue,
       coalesce(sum(total_amount) FILTER (valid AND zone IS NOT NULL), 0) AS mart_revenue
FROM judged LEFT JOIN zone_lookup ON locationid = pulocationid GROUP BY pickup_date
"""


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalidate quarantined rows with zero-distance trips allowed and return the outcome for each row."""
    lake = common.create_loaded_lake(spark, data_dir, "zones", "silver")
    outcomes = corrections.replay_quarantine(lake, ZERO_MILES_ALLOWED)
    outcomes = outcomes.selectExpr(
        "*", "IF(recovered, pulocationid, NULL) AS pickup_location_id"
    )
    return enrich_with_zones(
        outcomes, broadcast_if_small(common.zones(spark, data_dir)), "pickup"
    ).select(
        "source_file",
        "tpep_pickup_datetime",
        "trip_distance",
        "old_reason",
        "recovered",
        "new_reason",
        "pickup_zone",
    )


_RELAXED_VALID, _RELAXED_REASON = (
    sql.replace("distance > 0", "distance >= 0") for sql in (IS_VALID, REASON)
)

QUARANTINE_REPLAY_SQL = f"""
SELECT source_file, tpep_pickup_datetime, trip_distance, {REASON} AS old_reason,
       {_RELAXED_VALID} IS TRUE AS recovered,
       if(recovered, NULL, coalesce({_RELAXED_REASON}, 'unclassified')) AS new_reason,
       if(recovered, zone, NULL) AS pickup_zone
FROM raw_trips LEFT JOIN zone_lookup ON locationid = pulocationid WHERE NOT {IS_VALID}
"""


# Proposed rule change: allow zero-distance trips, but add upper limits on distance and duration.
PROPOSED_RULES = (
    *ZERO_MILES_ALLOWED,
    quality.Rule("over_200_miles", "trip_distance <= 200"),
    quality.Rule(
        "over_12_hours",
        "tpep_dropoff_datetime <= tpep_pickup_datetime + INTERVAL 12 HOURS",
    ),
)


def rule_change_impact(
    spark: SparkSession, data_dir: str, proposed: quality.Rules = PROPOSED_RULES
) -> DataFrame:
    """Preview a rule change, returning the row count and billed amount for each pair of old and new outcomes."""
    return previews.preview_rule_change(
        common.raw_trips(spark, data_dir), quality.TRIP_RULES, proposed
    )


RULE_CHANGE_IMPACT_SQL = f"""
WITH {LAYER_CTES}
SELECT if(valid, 'valid', coalesce(reason, 'unclassified')) AS old_outcome,
       coalesce({_RELAXED_REASON}, CASE
           WHEN trip_distance > 200 THEN 'over_200_miles'
           WHEN tpep_dropoff_datetime - tpep_pickup_datetime > INTERVAL 12 HOUR THEN 'over_12_hours'
           WHEN {_RELAXED_VALID} THEN 'valid' ELSE 'unclassified' END) AS new_outcome,
       count(*) AS row_count, coalesce(sum(total_amount) FILTER (isfinite(total_amount)), 0) AS billed_amount
FROM judged GROUP BY ALL
"""


def zone_lookup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert zone updates into the lookup table and return it with each location's change type."""
    lake = common.create_loaded_lake(spark, data_dir, "zones")
    change_kinds = lookup.merge_zone_updates(
        lake, read_input(spark, data_dir, "zone_updates"), CORRECTION_RUN
    )
    return (
        lake.bronze_zones.read()
        .select("locationid", *ZONE_COLUMNS)
        .join(change_kinds, "locationid")
    )


ZONE_LOOKUP_UPSERT_SQL = f"""
WITH {UPDATED_ZONES_CTES}
SELECT n.*, CASE WHEN o.locationid IS NULL THEN 'added'
                 WHEN (o.borough, o.zone, o.service_zone) IS DISTINCT FROM (n.borough, n.zone, n.service_zone)
                 THEN 'changed' ELSE 'unchanged' END AS change_kind
FROM updated_zones n LEFT JOIN zone_lookup o ON o.locationid = n.locationid
"""


def zone_reenrich_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill zone updates into stored trips, and count total and changed trips per pickup and per dropoff zone."""
    lake = common.create_loaded_lake(spark, data_dir, "zones", "silver", "gold")
    lookup.merge_zone_updates(
        lake, read_input(spark, data_dir, "zone_updates"), CORRECTION_RUN
    )
    changed_counts = (
        lookup.backfill_zone_names(lake)
        .groupBy("trip_end", "locationid")
        .agg(expr("sum(trips) AS changed"))
    )
    return (
        count_trip_ends(lake.silver_trips.read())
        .join(changed_counts, ["trip_end", "locationid"], "left")
        .groupBy("trip_end", *ZONE_COLUMNS)
        .agg(
            expr("sum(trips) AS trips"),
            expr("coalesce(sum(changed), 0) AS changed_trips"),
        )
    )


ZONE_REENRICH_BACKFILL_SQL = f"""
WITH {LAYER_CTES}, {UPDATED_ZONES_CTES},
ends AS (SELECT 'pickup' AS trip_end, pulocationid AS id FROM trips UNION ALL SELECT 'dropoff', dolocationid FROM trips)
SELECT trip_end, n.borough, n.zone, n.service_zone, count(*) AS trips,
       count(*) FILTER ((o.borough, o.zone, o.service_zone) IS DISTINCT FROM (n.borough, n.zone, n.service_zone))
           AS changed_trips
FROM ends LEFT JOIN zone_lookup o ON o.locationid = id LEFT JOIN updated_zones n ON n.locationid = id GROUP BY ALL
"""


def reissue_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a row-level diff of the trips added or removed by the reissued files."""
    reissued_df = read_input(spark, data_dir, "reissued_trips")
    return duplicates.diff_reissued_trips(
        common.raw_trips(spark, data_dir), reissued_df
    )


REISSUE_DIFF_SQL = """
WITH versions AS (
    SELECT *, true AS is_old FROM raw_trips SEMI JOIN reissued_trips USING (source_file)
    UNION ALL SELECT *, false FROM reissued_trips
)
SELECT * EXCLUDE (is_old), count(*) FILTER (is_old) AS old_copies, count(*) FILTER (NOT is_old) AS new_copies
FROM versions GROUP BY ALL HAVING old_copies != new_copies
"""


def trip_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the deduplicated trips, each with its occurrence count and earliest source file."""
    table = common.create_temp_lake(spark).distinct_trips
    trip_files = read_input(spark, data_dir, "trip_files")
    table.overwrite(
        duplicates.deduplicate_trips(
            common.read_raw_trips_in_small_splits(spark, data_dir), trip_files
        )
    )
    return table.read()


TRIP_DEDUP_SQL = """
SELECT t.* EXCLUDE (source_file), first(t.source_file ORDER BY landed_at NULLS LAST, t.source_file) AS source_file,
       count(*) AS copies
FROM raw_trips t LEFT JOIN trip_files f ON f.source_file = t.source_file GROUP BY ALL
"""


def lake_format_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files that landed before March as Parquet, migrate the lake to ORC, and load the rest into the ORC lake.

    Returns the layer totals per pickup date for both lakes.
    """
    parquet_lake = common.create_loaded_lake(spark, data_dir, "zones")
    orc_lake = replace(common.create_temp_lake(spark), table_format="orc")
    with replay(common.raw_trips(spark, data_dir)) as feed:

        def load_files(lake: Lake, run: Run, file_names: set[str] | None) -> None:
            bronze.ingest_new_files(lake, feed.land(file_names), run)
            silver.run_silver(lake, "append", run)
            gold.run_gold(lake, "append", run)

        load_files(
            parquet_lake,
            common.NIGHTLY_RUN,
            common.get_early_deliveries(spark, data_dir),
        )
        layout.migrate_lake(parquet_lake, orc_lake)
        load_files(orc_lake, CORRECTION_RUN, None)
    output_columns = (
        "pickup_date",
        "bronze_rows",
        "silver_rows",
        "quarantine_rows",
        "mart_trips",
        "mart_revenue",
    )
    parquet_totals, orc_totals = (
        reporting.reconcile_layers(lake).selectExpr(
            f"'{lake.table_format}' AS table_format", *output_columns
        )
        for lake in (parquet_lake, orc_lake)
    )
    return parquet_totals.union(orc_totals)


LAKE_FORMAT_MIGRATION_SQL = f"""
WITH loaded AS (
    SELECT *, 'orc' AS table_format FROM raw_trips
    UNION ALL SELECT raw_trips.*, 'parquet' FROM raw_trips JOIN trip_files USING (source_file)
    WHERE landed_at < '2024-03-01'
), {trip_layer_ctes("loaded")}
SELECT table_format, pickup_date, count(*) AS bronze_rows, count(*) FILTER (valid) AS silver_rows,
       count(reason) AS quarantine_rows, count(zone) FILTER (valid) AS mart_trips,
       coalesce(sum(total_amount) FILTER (valid AND zone IS NOT NULL), 0) AS mart_revenue
FROM judged LEFT JOIN zone_lookup ON locationid = pulocationid GROUP BY table_format, pickup_date
"""

_TRIP_OUTLINE = (
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "total_amount",
)


def silver_compaction(
    spark: SparkSession, data_dir: str, max_rows: int = 50_000
) -> DataFrame:
    """Write a compacted copy of Silver sorted by pickup time, and return each trip with its file number."""
    lake = common.create_loaded_lake(spark, data_dir, "silver")
    compacted = layout.compact_silver(
        lake, lake.table("silver", "compacted_trips").path, max_rows
    )
    return layout.with_file_numbers(compacted).select(
        *_TRIP_OUTLINE, "source_file", "file_no"
    )


def zone_history_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich valid trips with point-in-time pickup and dropoff zone names and each version's effective start time."""
    trips = common.trips(spark, data_dir)
    zones = common.zones(spark, data_dir)
    updates = read_input(spark, data_dir, "zone_updates")
    enriched_table = lookup.enrich_trips_with_zone_history(
        common.create_temp_lake(spark), trips, zones, updates
    )
    zone_columns = (
        f"{prefix}_{column}"
        for prefix in ("pickup", "dropoff")
        for column in ("borough", "zone", "version_from")
    )
    return enriched_table.read().select(*_TRIP_OUTLINE, *zone_columns)


ZONE_HISTORY_ENRICH_SQL = f"""
WITH published AS (
    SELECT locationid, borough, zone, service_zone, published_at AS since FROM zone_updates
    QUALIFY row_number() OVER (PARTITION BY locationid, published_at ORDER BY update_id DESC) = 1
    UNION ALL SELECT locationid, borough, zone, service_zone, TIMESTAMP '-infinity' FROM zone_lookup
), versions AS (
    FROM published QUALIFY [borough, zone, service_zone]
        IS DISTINCT FROM lag([borough, zone, service_zone]) OVER (PARTITION BY locationid ORDER BY since)
)
SELECT tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id, total_amount,
       p.borough AS pickup_borough, p.zone AS pickup_zone, nullif(p.since, '-infinity') AS pickup_version_from,
       d.borough AS dropoff_borough, d.zone AS dropoff_zone, nullif(d.since, '-infinity') AS dropoff_version_from
FROM (FROM raw_trips WHERE {IS_VALID})
ASOF LEFT JOIN versions p ON p.locationid = pulocationid AND tpep_pickup_datetime >= p.since
ASOF LEFT JOIN versions d ON d.locationid = dolocationid AND tpep_dropoff_datetime >= d.since
"""
