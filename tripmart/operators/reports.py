"""Dashboard metrics and post-run validation reports. They read marts, never trip-level data.

Every top-k query breaks ties on the row's keys, so the result doesn't depend on partitioning.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc, expr

from tripmart.functions.clock import hour_label
from tripmart.functions.numbers import percent
from tripmart.operators.zones import filter_known_routes, is_known_zone


def _sum_trips_and_revenue(daily_mart: DataFrame, key: str) -> DataFrame:
    return daily_mart.groupBy(key).agg(
        expr("sum(total_trips) AS total_trips"),
        expr("sum(total_revenue) AS total_revenue"),
    )


def overview_kpis(daily_mart: DataFrame, hourly_mart: DataFrame) -> DataFrame:
    """Return one row of headline KPIs, each defaulting to 0 when there are no trips.

    The ``average_`` metrics are unweighted means of the marts' means, so every zone or hour counts equally
    regardless of volume. The ``weighted_`` metrics are the true per-trip means.
    """
    hourly_metrics = hourly_mart.selectExpr(
        "total_trips AS timed_trips", "avg_duration_minutes"
    )
    return daily_mart.unionByName(hourly_metrics, allowMissingColumns=True).selectExpr(
        "coalesce(sum(total_trips), 0) AS total_trips",
        "coalesce(sum(total_revenue), 0) AS total_revenue",
        "coalesce(avg(avg_fare), 0) AS average_fare",
        "coalesce(avg(avg_duration_minutes), 0) AS average_duration_minutes",
        "coalesce(sum(avg_fare * total_trips) / sum(total_trips), 0) AS weighted_fare",
        "coalesce(sum(avg_duration_minutes * timed_trips) / sum(timed_trips), 0) AS weighted_duration_minutes",
    )


def daily_trend(daily_mart: DataFrame) -> DataFrame:
    """Return the revenue chart's data points in date order. The mart has one per zone and date, so dates repeat."""
    return daily_mart.select("pickup_date", "total_revenue", "total_trips").orderBy(
        "pickup_date"
    )


def daily_totals(daily_mart: DataFrame) -> DataFrame:
    """Sum revenue and trips per date across all zones."""
    return daily_trend(_sum_trips_and_revenue(daily_mart, "pickup_date"))


def borough_breakdown(daily_mart: DataFrame) -> DataFrame:
    """Sum trips and revenue per pickup borough."""
    return _sum_trips_and_revenue(daily_mart, "pickup_borough")


def top_revenue_zone_days(daily_mart: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` zone-days by revenue, ranked before rounding to cents."""
    sorted_df = daily_mart.orderBy(
        desc("total_revenue"),
        "pickup_date",
        asc_nulls_last("pickup_borough"),
        "pickup_zone",
    )
    return sorted_df.limit(k).selectExpr(
        "pickup_date",
        "pickup_borough",
        "pickup_zone",
        "total_trips",
        "round(total_revenue, 2) AS total_revenue_usd",
    )


def _with_hour_labels(hourly_mart: DataFrame, *metric_cols: str) -> DataFrame:
    return hourly_mart.selectExpr(
        "pickup_hour", f"{hour_label('pickup_hour')} AS hour_label", *metric_cols
    )


def hourly_demand(hourly_mart: DataFrame) -> DataFrame:
    """Return trips, mean duration and speed per labelled hour of the day."""
    return _with_hour_labels(
        hourly_mart, "total_trips", "avg_duration_minutes", "avg_speed_mph"
    ).orderBy("pickup_hour")


def peak_hour(hourly_mart: DataFrame) -> DataFrame:
    """Return the hour with the most trips, breaking ties by the earliest hour."""
    return (
        _with_hour_labels(hourly_mart, "total_trips")
        .orderBy(desc("total_trips"), "pickup_hour")
        .limit(1)
    )


def slowest_hours(hourly_mart: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` hours with the lowest speed, ranked after rounding to the one decimal displayed."""
    rounded_df = hourly_mart.selectExpr(
        "pickup_hour",
        "total_trips",
        "round(avg_duration_minutes, 1) AS avg_duration_min",
        "round(avg_speed_mph, 1) AS avg_speed_mph",
    )
    return rounded_df.orderBy(asc_nulls_last("avg_speed_mph"), "pickup_hour").limit(k)


def _get_busiest_routes(route_mart: DataFrame, k: int) -> DataFrame:
    return route_mart.orderBy(desc("total_trips"), "pickup_zone", "dropoff_zone").limit(
        k
    )


def popular_routes(route_mart: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` routes by trip count with their mean distance and fare, including unknown zones."""
    return _get_busiest_routes(route_mart, k).selectExpr(
        "pickup_zone",
        "dropoff_zone",
        "total_trips",
        "round(avg_distance, 1) AS avg_dist_miles",
        "round(avg_fare, 2) AS avg_fare_usd",
    )


def top_routes(route_mart: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` routes between known zones by trip count. The ranking window covers only these rows."""
    return _get_busiest_routes(filter_known_routes(route_mart), k).selectExpr(
        "row_number() OVER (ORDER BY total_trips DESC, pickup_zone, dropoff_zone) AS route_rank",
        "pickup_zone",
        "dropoff_zone",
        "total_trips",
    )


def top_pickup_zones(route_mart: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` known pickup zones by trip count in the route mart."""
    pickups = (
        route_mart.filter(is_known_zone("pickup_zone"))
        .groupBy("pickup_zone")
        .agg(expr("sum(total_trips) AS trips"))
    )
    return pickups.orderBy(desc("trips"), "pickup_zone").limit(k)


def dq_health(quality_mart: DataFrame) -> DataFrame:
    """Return the overall data quality failure rate as a percentage, rounded to two decimals.

    The mart repeats a date's valid trips for each reason, so summing its rows (``total_valid``) overcounts
    them. The ``_once`` metrics count each valid trip once.
    """
    daily_counts = quality_mart.groupBy("dq_date").agg(
        expr("sum(valid_records) AS valid"),
        expr("max(valid_records) AS valid_once"),
        expr("sum(invalid_records) AS invalid"),
    )
    return daily_counts.selectExpr(
        "sum(valid) AS total_valid",
        "sum(invalid) AS total_invalid",
        f"round({percent('sum(invalid)', 'sum(valid) + sum(invalid)')}, 2) AS failure_rate_pct",
        "sum(valid_once) AS total_valid_once",
        f"round({percent('sum(invalid)', 'sum(valid_once) + sum(invalid)')}, 2) AS failure_rate_once_pct",
    )
