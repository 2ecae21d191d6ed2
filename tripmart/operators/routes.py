"""Route travel times and popularity. Every function except ``estimate_distinct_routes`` takes valid trips."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tripmart.functions.numbers import double
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.trips import HAS_ROUTE, ROUTE_IDS
from tripmart.operators.zones import enrich_with_zones

# 2**14 HyperLogLog registers give a standard error of 0.8 percent, in at most 16 kB per day.
DISTINCT_SKETCH_BITS = 14


def estimate_travel_times(
    trips: DataFrame, zones: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Return the exact trip count and approximate p50 and p95 duration in minutes per pair of zone names.

    Each task builds partial quantile summaries, and only those are shuffled. Each estimate is an observed
    duration whose rank is off by at most ``rank_error`` times the route's trip count.
    """
    quantiles_expr = f"percentile_approx(trip_duration_minutes, array(0.5D, 0.95D), {round(1 / rank_error)})"
    return (
        enrich_with_zones(trips, broadcast_if_small(zones))
        .filter("pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL")
        .groupBy("pickup_zone", "dropoff_zone")
        .agg(
            expr("count(*) AS total_trips"),
            expr(f"{quantiles_expr}[0] AS p50_minutes"),
            expr(f"{quantiles_expr}[1] AS p95_minutes"),
        )
    )


def build_daily_route_sketches(trips: DataFrame) -> DataFrame:
    """Return the trip count and a compact, mergeable HyperLogLog sketch of routes for each pickup date."""
    return (
        trips.filter(HAS_ROUTE)
        .groupBy("pickup_date")
        .agg(
            expr("count(*) AS trips"),
            expr(
                f"hll_sketch_agg(xxhash64({', '.join(ROUTE_IDS)}), {DISTINCT_SKETCH_BITS}) AS routes"
            ),
        )
    )


def estimate_distinct_routes(sketches: DataFrame) -> DataFrame:
    """Merge ``build_daily_route_sketches`` output into daily, monthly and overall trips and estimated distinct routes."""
    periods_expr = "stack(3, 'day', pickup_date, 'month', trunc(pickup_date, 'month'), 'all', date(NULL))"
    return (
        sketches.selectExpr(
            f"{periods_expr} AS (grain, period_start)", "trips", "routes"
        )
        .groupBy("grain", "period_start")
        .agg(
            expr("sum(trips) AS total_trips"),
            expr("hll_sketch_estimate(hll_union_agg(routes)) AS distinct_routes"),
        )
    )


def find_heavy_hitter_routes(trips: DataFrame, min_share: float = 0.0002) -> DataFrame:
    """Return the (route, pickup hour) pairs that account for at least ``min_share`` of all trips with a route.

    The counts are exact. Zones and hours have bounded cardinality, so one scan counts every pair, and each
    task shuffles at most one row per pair regardless of its input size.
    """
    counts = (
        trips.filter(HAS_ROUTE)
        .groupBy(*ROUTE_IDS, "pickup_hour")
        .agg(expr("count(*) AS estimated_trips"))
    )
    total_trips = counts.selectExpr("sum(estimated_trips)").scalar()
    return counts.filter(
        col("estimated_trips") / total_trips >= expr(double(min_share))
    )
