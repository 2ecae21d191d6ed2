"""Queries that run a load, publish or reporting job on a new lake and read back its output."""

from dataclasses import replace
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tripmart.jobs import bronze, gold, reporting, silver
from tripmart.jobs.daily import run_daily
from tripmart.jobs.publish import SERVING_TABLES
from tripmart.jobs.run import Run
from tripmart.operators import quality, reconciliation
from tripmart.plans import common
from tripmart.plans.common import NIGHTLY_RUN
from tripmart.plans.marts import (
    POPULAR_ROUTES_SQL,
    SLOWEST_HOURS_SQL,
    TOP_PICKUP_ZONES_SQL,
    TOP_REVENUE_ZONE_DAYS_SQL,
    TOP_ROUTES_SQL,
)
from tripmart.plans.sql import AUDIT_COLUMNS, IS_VALID, LAYER_CTES, REASON
from tripmart.plans.steps import AUDIT_COLUMNS_SQL, SILVER_PROJECTION_SQL
from tripmart.sources import scratch
from tripmart.sources.inputs import read_input
from tripmart.sources.landing import Landing
from tripmart.sources.replay import land_zones, replay
from tripmart.sources.serving import ServingDatabase


def bronze_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed trip files and zone CSV, and return the Bronze trips table."""
    lake = common.create_temp_lake(spark)
    with common.full_landing(spark, data_dir) as landing:
        bronze.run_bronze(lake, landing, "overwrite", NIGHTLY_RUN)
    return lake.bronze_trips.read()


BRONZE_JOB_SQL = AUDIT_COLUMNS_SQL


def bronze_zones_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zone lookup from CSV, preserving names, and return the Bronze zones table."""
    lake = common.create_temp_lake(spark)
    with scratch.temporary_folder(spark, "landing") as folder:
        landing = Landing(spark, folder)
        land_zones(common.zones(spark, data_dir), landing)
        bronze.load_zones(lake, landing.read_zones(), NIGHTLY_RUN)
    return lake.bronze_zones.read()


BRONZE_ZONES_LOAD_SQL = f"""
SELECT locationid, nullif(borough, '') AS borough, nullif(zone, '') AS zone, nullif(service_zone, '') AS service_zone,
       {AUDIT_COLUMNS}
FROM (SELECT *, 'zone_lookup.csv' AS source_file FROM zone_lookup)
"""


def silver_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored Bronze trips, enrich them with zone names, and return the Silver table."""
    lake = common.create_loaded_lake(spark, data_dir, "zones", "bronze")
    silver.run_silver(lake, "overwrite", NIGHTLY_RUN)
    return lake.silver_trips.read()


SILVER_JOB_SQL = SILVER_PROJECTION_SQL


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each rejected row with its first failed rule, and return the Quarantine table."""
    quarantine_table = common.create_temp_lake(spark).quarantine_trips
    quarantine_table.overwrite(
        quality.rejected_rows(common.bronze_trips(spark, data_dir), quality.TRIP_RULES)
    )
    return quarantine_table.read()


SILVER_QUARANTINE_SQL = f"SELECT *, {REASON} AS dq_fail_reason FROM ({AUDIT_COLUMNS_SQL}) WHERE NOT {IS_VALID}"


def gold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts from the Silver and Quarantine tables, and return the mart sizes.

    In local mode, also publish the marts to an embedded database.
    """
    lake = common.create_loaded_lake(spark, data_dir, "silver")
    database = ServingDatabase.embedded(spark) if scratch.is_local_mode(spark) else None
    gold.run_gold(lake, "overwrite", NIGHTLY_RUN, database)
    return gold.mart_sizes(lake)


GOLD_JOB_SQL = f"""
WITH {LAYER_CTES},
rejects AS (SELECT DATE '2024-04-10' AS pickup_date, reason, count(*) AS n FROM judged WHERE NOT valid GROUP BY ALL),
quality AS (FROM rejects FULL JOIN (SELECT DISTINCT pickup_date FROM trips) USING (pickup_date))
SELECT 'daily_revenue_by_zone' AS mart, count(*) AS row_count, coalesce(sum(total_trips), 0)::BIGINT AS record_total
FROM daily
UNION ALL SELECT 'hourly_performance', count(*), coalesce(sum(total_trips), 0)::BIGINT FROM hourly
UNION ALL SELECT 'route_summary', count(*), coalesce(sum(total_trips), 0)::BIGINT FROM routes
UNION ALL SELECT 'data_quality_summary', count(*), coalesce(sum(n), 0)::BIGINT FROM quality
"""


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from landed files to marts, and return each table's row count."""
    lake = common.create_temp_lake(spark)
    with common.full_landing(spark, data_dir) as landing:
        run_daily(lake, landing, "overwrite", NIGHTLY_RUN, retry_delay_seconds=0)
    return reconciliation.count_table_rows(
        {name: table.read() for name, table in lake.layer_tables().items()}
    )


DAILY_RUN_SQL = f"""
SELECT mart AS table_name, row_count FROM ({GOLD_JOB_SQL})
UNION ALL SELECT 'bronze_trips', count(*) FROM raw_trips
UNION ALL SELECT 'bronze_zones', count(*) FROM zone_lookup
UNION ALL SELECT 'silver_trips', count(*) FROM raw_trips WHERE {IS_VALID}
UNION ALL SELECT 'quarantine_trips', count(*) FROM raw_trips WHERE NOT {IS_VALID}
"""


def stage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily run's nine gauge metrics, using a fake clock with stage durations of 120, 600 and 240 seconds."""
    clock_offsets = iter([0, 120, 120, 720, 720, 960])
    run = replace(
        NIGHTLY_RUN,
        clock=lambda: NIGHTLY_RUN.ingested_at
        + timedelta(seconds=next(clock_offsets, 960)),
    )
    lake = common.create_temp_lake(spark)
    with common.full_landing(spark, data_dir) as landing:
        run_daily(lake, landing, "overwrite", run, retry_delay_seconds=0)
    return lake.stage_gauges.read().drop("site_id")


STAGE_METRICS_SQL = f"""
WITH {LAYER_CTES},
gauges(job, elapsed, metric, value) AS (VALUES
    ('bronze_ingestion', 120, 'bronze_rows_written', (SELECT count(*)::DOUBLE FROM judged)),
    ('bronze_ingestion', 120, 'bronze_duration_seconds', 120),
    ('silver_transform', 720, 'silver_valid_rows', (SELECT count(*) FROM trips)),
    ('silver_transform', 720, 'silver_invalid_rows', (SELECT count(reason) FROM judged)),
    ('silver_transform', 720, 'silver_invalid_rate_pct',
        (SELECT 100 * count(reason) / greatest(count(*), 1) FROM judged)),
    ('silver_transform', 720, 'silver_duration_seconds', 600),
    ('gold_aggregation', 960, 'gold_daily_summary_rows', (SELECT count(*) FROM daily)),
    ('gold_aggregation', 960, 'gold_hourly_demand_rows', (SELECT count(*) FROM hourly)),
    ('gold_aggregation', 960, 'gold_duration_seconds', 240)
)
SELECT 'batch_20240410_020000_a1b2c3' AS run_id, TIMESTAMP '2024-04-10 02:00:00' + to_seconds(elapsed) AS ts,
       job, metric, value
FROM gauges
"""


def ingest_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three incremental loads: files that landed before March, then the rest, then the reissued files.

    Return the load that ingested each source file in Bronze. Reissued files with an already ingested name are skipped.
    """
    batch_ids = (
        "batch_20240301_020000_000001",
        "batch_20240410_020000_000002",
        "batch_20240411_020000_000003",
    )
    runs = [Run.named(batch_id) for batch_id in batch_ids]
    lake = common.create_temp_lake(spark)
    with replay(common.raw_trips(spark, data_dir)) as feed:
        bronze.ingest_new_files(
            lake, feed.land(common.get_early_deliveries(spark, data_dir)), runs[0]
        )
        bronze.ingest_new_files(lake, feed.land(), runs[1])
        feed.add(read_input(spark, data_dir, "reissued_trips"))
        bronze.ingest_new_files(lake, feed.land(), runs[2])
    return (
        lake.bronze_trips.read()
        .groupBy("source_file", expr("int(right(batch_id, 1)) AS load_run"))
        .agg(
            expr("count(*) AS row_count"),
            expr("coalesce(sum(passenger_count), 0) AS passenger_total"),
        )
    )


INGEST_NEW_FILES_SQL = """
WITH loaded AS (
    SELECT source_file, if(landed_at < DATE '2024-03-01', 1, 2) AS load_run, passenger_count
    FROM raw_trips LEFT JOIN trip_files USING (source_file)
    UNION ALL
    SELECT source_file, 3, passenger_count FROM reissued_trips ANTI JOIN raw_trips USING (source_file)
)
SELECT source_file, load_run, count(*) AS row_count, coalesce(sum(passenger_count), 0)::BIGINT AS passenger_total
FROM loaded GROUP BY ALL
"""


def publish_serving_table(
    spark: SparkSession, data_dir: str, database: ServingDatabase | None = None
) -> DataFrame:
    """Publish the route mart by overwriting twice and appending once, and return the serving table.

    ``database`` defaults to an embedded database, which is only accessible in local mode.
    """
    database = database or ServingDatabase.embedded(spark)
    routes_df = scratch.checkpoint(common.build_route_mart(spark, data_dir))
    table = SERVING_TABLES["route_summary"]
    for mode in ("overwrite", "overwrite", "append"):
        database.write(routes_df, table, mode)
    return database.read(table, routes_df.schema)


PUBLISH_SERVING_TABLE_SQL = f"WITH {LAYER_CTES} FROM routes UNION ALL FROM routes"


def gold_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four validation reports from stored marts, and return the key metric for each report row."""
    reports = reporting.validate_gold(
        common.create_lake_with_marts(spark, data_dir, quality=True)
    )
    metric_specs = [
        ("revenue", "top_revenue_zone_days", "total_revenue_usd", "DESC"),
        ("speed", "slowest_hours", "avg_speed_mph", "ASC"),
        ("routes", "popular_routes", "total_trips", "DESC"),
        ("quality", "dq_health", "total_invalid", "ASC"),
    ]
    metric_dfs = (
        reports[name].selectExpr(
            f"'{label}' AS report",
            f"row_number() OVER (ORDER BY {metric_col} {sort_order}) AS line_no",
            f"double({metric_col}) AS figure",
        )
        for label, name, metric_col, sort_order in metric_specs
    )
    return reduce(DataFrame.union, metric_dfs)


GOLD_VALIDATION_JOB_SQL = f"""
SELECT 'revenue' AS report, row_number() OVER (ORDER BY total_revenue_usd DESC)::INT AS line_no,
       total_revenue_usd AS figure
FROM ({TOP_REVENUE_ZONE_DAYS_SQL})
UNION ALL SELECT 'speed', row_number() OVER (ORDER BY avg_speed_mph)::INT, avg_speed_mph FROM ({SLOWEST_HOURS_SQL})
UNION ALL SELECT 'routes', row_number() OVER (ORDER BY total_trips DESC)::INT, total_trips FROM ({POPULAR_ROUTES_SQL})
UNION ALL SELECT 'quality', 1, nullif(count(*), 0) FROM raw_trips WHERE NOT {IS_VALID}
"""


def dashboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dashboard's JSON documents from stored marts, and count the records and trips in each section."""
    lake = common.create_lake_with_marts(spark, data_dir)
    paths = reporting.export_dashboard(lake, f"{lake.root}/dashboard")
    section_specs = [
        (
            "overview",
            "summary",
            "summary STRUCT<total_trips BIGINT>",
            "summary.total_trips",
        ),
        (
            "overview",
            "daily_trend",
            "daily_trend ARRAY<STRUCT<total_trips BIGINT>>",
            "inline(daily_trend)",
        ),
        ("demand", "hours", "total_trips BIGINT", "total_trips"),
        (
            "locations",
            "top_pickups",
            "top_pickups ARRAY<STRUCT<trips BIGINT>>",
            "inline(top_pickups)",
        ),
        (
            "locations",
            "top_routes",
            "top_routes ARRAY<STRUCT<total_trips BIGINT>>",
            "inline(top_routes)",
        ),
    ]
    count_dfs = (
        spark.read.json(paths[document], schema, multiLine=True, mode="FAILFAST")
        .selectExpr(f"{trips_expr} AS trips")
        .selectExpr(
            f"'{document}'", f"'{section}'", "count(*)", "coalesce(sum(trips), 0)"
        )
        for document, section, schema, trips_expr in section_specs
    )
    return reduce(DataFrame.union, count_dfs).toDF(
        "document", "member", "entries", "trips"
    )


DASHBOARD_EXPORT_SQL = f"""
WITH {LAYER_CTES}
SELECT 'overview' AS document, 'summary' AS member, 1::BIGINT AS entries, coalesce(sum(total_trips), 0)::BIGINT AS trips
FROM daily
UNION ALL SELECT 'overview', 'daily_trend', count(*), coalesce(sum(total_trips), 0)::BIGINT FROM daily
UNION ALL SELECT 'demand', 'hours', count(*), coalesce(sum(total_trips), 0)::BIGINT FROM hourly
UNION ALL SELECT 'locations', 'top_pickups', count(*), coalesce(sum(trips), 0)::BIGINT FROM ({TOP_PICKUP_ZONES_SQL})
UNION ALL SELECT 'locations', 'top_routes', count(*), coalesce(sum(total_trips), 0)::BIGINT FROM ({TOP_ROUTES_SQL})
"""

# Example ad hoc Spark SQL query: row counts per payment type across Bronze, Silver and Quarantine.
PAYMENT_TYPES_BY_LAYER = """
WITH bronze AS (SELECT payment_type, count(*) AS bronze_rows FROM bronze_trips GROUP BY payment_type),
silver AS (
    SELECT payment_type, count(*) AS silver_rows, count(DISTINCT pickup_zone) AS pickup_zones,
           avg(total_amount) AS avg_total_amount
    FROM silver_trips GROUP BY payment_type
),
rejects AS (SELECT payment_type, count(*) AS quarantine_rows FROM quarantine_trips GROUP BY payment_type)
SELECT bronze.payment_type, bronze_rows, coalesce(silver_rows, 0) AS silver_rows,
       coalesce(quarantine_rows, 0) AS quarantine_rows, coalesce(pickup_zones, 0) AS pickup_zones, avg_total_amount
FROM bronze
LEFT JOIN silver ON silver.payment_type <=> bronze.payment_type
LEFT JOIN rejects ON rejects.payment_type <=> bronze.payment_type
"""


def adhoc_sql(
    spark: SparkSession, data_dir: str, statement: str = PAYMENT_TYPES_BY_LAYER
) -> DataFrame:
    """Run ``statement``, which can reference any of the eight lake tables by name."""
    return reporting.run_sql(
        common.create_loaded_lake(spark, data_dir, "zones", "bronze", "silver", "gold"),
        statement,
    )


ADHOC_SQL_SQL = f"""
WITH {LAYER_CTES}
SELECT payment_type, count(*) AS bronze_rows, count(*) FILTER (valid) AS silver_rows, count(reason) AS quarantine_rows,
       count(DISTINCT zone) FILTER (valid) AS pickup_zones, avg(total_amount) FILTER (valid) AS avg_total_amount
FROM judged LEFT JOIN zone_lookup ON locationid = pulocationid GROUP BY payment_type
"""
