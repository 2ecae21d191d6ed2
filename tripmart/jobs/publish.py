"""Refresh the serving database from the stored marts."""

import logging

from tripmart.sources import files
from tripmart.sources.lake import Lake
from tripmart.sources.serving import ServingDatabase
from tripmart.sources.tables import Table

log = logging.getLogger(__name__)

# Maps each mart to the database table name that the dashboard expects.
SERVING_TABLES = {
    "daily_revenue_by_zone": "gold_daily_revenue",
    "hourly_performance": "gold_hourly_performance",
    "route_summary": "gold_route_summary",
    "data_quality_summary": "gold_dq_summary",
}


def publish_marts(lake: Lake, database: ServingDatabase) -> dict[str, str]:
    """Overwrite each serving table with its mart and return its status: 'published', 'missing', 'empty' or 'failed'.

    Stale dashboard data is preferable to no data, so a missing, empty or unreadable mart leaves its serving
    table unchanged. A failure on one table doesn't stop the others.
    """
    return {
        table_name: _publish(lake.mart(mart_name), database, table_name)
        for mart_name, table_name in SERVING_TABLES.items()
    }


def _publish(mart: Table, database: ServingDatabase, table_name: str) -> str:
    if not files.exists(mart.spark, mart.path):
        return "missing"
    try:
        mart_df = mart.read()
        if mart_df.isEmpty():
            return "empty"
        database.write(mart_df, table_name, "overwrite")
    except Exception as error:
        log.error("could not publish %s: %s", table_name, error)
        return "failed"
    return "published"
