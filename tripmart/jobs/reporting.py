"""Reporting jobs over a loaded lake: validation reports, dashboard exports and ad hoc SQL."""

from functools import partial

from pyspark.sql import DataFrame

from tripmart.operators import reconciliation, reports
from tripmart.session import run_in_parallel
from tripmart.sources.documents import JsonMember, write_document
from tripmart.sources.lake import MARTS, Lake
from tripmart.sources.scratch import checkpoint


def validate_gold(lake: Lake) -> dict[str, DataFrame]:
    """Verify that the stored marts are queryable by computing a small report from each.

    Raises if a mart is missing or unreadable. Returns the materialized reports keyed by name.
    """
    daily_df, hourly_df, routes_df, quality_df = (
        lake.mart(name).read() for name in MARTS
    )
    report_dfs = {
        "top_revenue_zone_days": reports.top_revenue_zone_days(daily_df),
        "slowest_hours": reports.slowest_hours(hourly_df),
        "popular_routes": reports.popular_routes(routes_df),
        "dq_health": reports.dq_health(quality_df),
    }
    checkpointed_dfs = run_in_parallel(
        lake.spark,
        *(partial(checkpoint, report_df) for report_df in report_dfs.values()),
    )
    return dict(zip(report_dfs, checkpointed_dfs, strict=True))


def reconcile_layers(lake: Lake) -> DataFrame:
    """Reconcile Bronze rows with the downstream layers by pickup date, reading each layer from its own table."""
    tables = (
        lake.bronze_trips,
        lake.silver_trips,
        lake.quarantine_trips,
        lake.mart("daily_revenue_by_zone"),
    )
    return reconciliation.reconcile_by_pickup_date(
        *(table.read_finished() for table in tables)
    )


def export_dashboard(lake: Lake, output_dir: str) -> dict[str, str]:
    """Write the dashboard's three JSON responses from the stored marts and return their paths keyed by name."""
    daily_df, hourly_df, routes_df = (lake.mart(name).read() for name in MARTS[:3])
    summary_df = reports.overview_kpis(daily_df, hourly_df).drop(
        "weighted_fare", "weighted_duration_minutes"
    )
    documents = {
        "overview": {
            "summary": JsonMember(summary_df, single=True),
            "daily_trend": JsonMember(reports.daily_trend(daily_df)),
        },
        "demand": JsonMember(reports.hourly_demand(hourly_df)),
        "locations": {
            "top_pickups": JsonMember(reports.top_pickup_zones(routes_df)),
            "top_routes": JsonMember(reports.top_routes(routes_df)),
        },
    }
    paths = {name: f"{output_dir}/{name}.json" for name in documents}
    run_in_parallel(
        lake.spark,
        *(
            partial(write_document, lake.spark, paths[name], documents[name])
            for name in documents
        ),
    )
    return paths


def register_views(lake: Lake) -> list[str]:
    """Register each existing layer table as a temporary view of the same name and return the view names."""
    existing_tables = {
        name: table for name, table in lake.layer_tables().items() if table.exists()
    }
    for name, table in existing_tables.items():
        table.read_finished().createOrReplaceTempView(name)
    return list(existing_tables)


def run_sql(lake: Lake, statement: str) -> DataFrame:
    """Run an ad hoc SQL statement against the lake's tables, referenced by view name (e.g. ``silver_trips``)."""
    register_views(lake)
    return lake.spark.sql(statement)
