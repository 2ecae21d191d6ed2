"""Origin-destination flows. Windows run over aggregates, with at most one row per zone or hour in each partition."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmart.operators import marts
from tripmart.operators.zones import filter_known_routes


def build_borough_matrix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trips, revenue, mean duration and share of the origin's trips per origin-destination borough pair."""
    borough_pairs = (
        marts.aggregate_by_route(trips, zones)
        .groupBy("pickup_borough", "dropoff_borough")
        .agg(
            expr("sum(trips) AS total_trips"),
            expr("sum(revenue) AS total_revenue"),
            expr(f"{marts.mean_of('minutes')} AS avg_duration_minutes"),
        )
    )
    return borough_pairs.selectExpr(
        "*",
        "total_trips / sum(total_trips) OVER (PARTITION BY pickup_borough) AS origin_share",
    )


def compute_net_flow(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute dropoffs minus pickups per zone name and hour of day, with a running total from midnight."""
    endpoints = trips.selectExpr(
        """stack(2, pickup_location_id, pickup_hour, true, dropoff_location_id, hour(dropoff_datetime), false)
           AS (locationid, hour_of_day, is_pickup)"""
    )
    hourly_counts = (
        endpoints.groupBy(*endpoints.columns)
        .count()
        .join(zones.filter("zone IS NOT NULL"), "locationid")
        .groupBy("zone", "hour_of_day")
        .agg(
            expr("sum(IF(is_pickup, count, 0)) AS pickups"),
            expr("sum(IF(is_pickup, 0, count)) AS dropoffs"),
        )
    )
    return hourly_counts.selectExpr(
        "*",
        "dropoffs - pickups AS net_inflow",
        "sum(dropoffs - pickups) OVER (PARTITION BY zone ORDER BY hour_of_day) AS running_inflow",
    )


def get_top_destinations(routes: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` most frequent known destinations for each known pickup zone in the route mart."""
    ranked = filter_known_routes(routes).selectExpr(
        "pickup_zone",
        "row_number() OVER (PARTITION BY pickup_zone ORDER BY total_trips DESC, dropoff_zone) AS destination_rank",
        "dropoff_zone",
        "total_trips",
        "total_trips / sum(total_trips) OVER (PARTITION BY pickup_zone) AS trip_share",
    )
    return ranked.filter(f"destination_rank <= {k}")
