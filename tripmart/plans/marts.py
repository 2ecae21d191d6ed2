"""The four Gold marts and their reports, computed directly from raw trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tripmart.operators import marts, reports
from tripmart.operators.zones import enrich_with_zones
from tripmart.plans.common import (
    build_daily_mart,
    build_hourly_mart,
    raw_trips,
    build_route_mart,
    trips,
    zones,
)
from tripmart.plans.sql import LAYER_CTES
from tripmart.sources.inputs import read_input
from tripmart.sources.scratch import checkpoint


def daily_revenue_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per pickup zone, ordered by date and revenue descending."""
    return build_daily_mart(spark, data_dir).orderBy(
        desc("pickup_date"), desc("total_revenue")
    )


DAILY_REVENUE_BY_ZONE_SQL = (
    f"WITH {LAYER_CTES} FROM daily ORDER BY pickup_date DESC, total_revenue DESC"
)


def hourly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and average duration, distance and speed per hour of the day."""
    return build_hourly_mart(spark, data_dir).orderBy("pickup_hour")


HOURLY_PERFORMANCE_SQL = f"WITH {LAYER_CTES} FROM hourly ORDER BY pickup_hour"


def route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count, average distance and average fare per route, busiest first."""
    return build_route_mart(spark, data_dir).orderBy(desc("total_trips"))


ROUTE_SUMMARY_SQL = f"WITH {LAYER_CTES} FROM routes ORDER BY total_trips DESC"


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows by file landing date and failure reason, along with each date's valid trip count."""
    landing_dates = read_input(spark, data_dir, "trip_files").selectExpr(
        "source_file", "date(landed_at) AS ingestion_date"
    )
    outcomes = marts.aggregate_outcomes(raw_trips(spark, data_dir), "source_file")
    return marts.data_quality_summary(
        outcomes.join(landing_dates, "source_file", "left")
    )


DATA_QUALITY_SUMMARY_SQL = f"""
WITH {LAYER_CTES},
rejects AS (
    SELECT landed_at::DATE AS dq_date, reason AS dq_fail_reason, count(*) AS invalid_records
    FROM judged LEFT JOIN trip_files USING (source_file) WHERE NOT valid GROUP BY ALL
),
accepted AS (SELECT pickup_date AS dq_date, count(*) AS valid_records FROM trips GROUP BY ALL)
SELECT dq_date, dq_fail_reason, invalid_records, valid_records FROM rejects FULL JOIN accepted USING (dq_date)
"""


def dq_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall failure rate, both as summed from the quality mart and with each trip counted once."""
    return reports.dq_health(data_quality_summary(spark, data_dir))


DQ_HEALTH_SQL = f"""
WITH {LAYER_CTES},
summed AS (
    SELECT sum(valid_records)::BIGINT AS total_valid, sum(invalid_records)::BIGINT AS total_invalid,
           (SELECT nullif(count(*), 0) FROM trips) AS total_valid_once
    FROM ({DATA_QUALITY_SUMMARY_SQL})
)
SELECT total_valid, total_invalid, round(100 * total_invalid / (total_valid + total_invalid), 2) AS failure_rate_pct,
       total_valid_once, round(100 * total_invalid / (total_valid_once + total_invalid), 2) AS failure_rate_once_pct
FROM summed
"""


def top_revenue_zone_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five (pickup zone, date) pairs by revenue."""
    return reports.top_revenue_zone_days(build_daily_mart(spark, data_dir))


TOP_REVENUE_ZONE_DAYS_SQL = f"""
WITH {LAYER_CTES}
SELECT pickup_date, pickup_borough, pickup_zone, total_trips, round(total_revenue, 2) AS total_revenue_usd
FROM daily ORDER BY total_revenue DESC, pickup_date, pickup_borough NULLS LAST, pickup_zone LIMIT 5
"""


def slowest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five hours of the day with the lowest average speed."""
    return reports.slowest_hours(build_hourly_mart(spark, data_dir))


SLOWEST_HOURS_SQL = f"""
WITH {LAYER_CTES}
SELECT pickup_hour, total_trips, round(avg_duration_minutes, 1) AS avg_duration_min,
       round(avg_speed_mph, 1) AS avg_speed_mph
FROM hourly ORDER BY 4, pickup_hour LIMIT 5
"""


def popular_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five busiest routes with their average distance and fare, including unknown zones."""
    return reports.popular_routes(build_route_mart(spark, data_dir))


POPULAR_ROUTES_SQL = f"""
WITH {LAYER_CTES}
SELECT pickup_zone, dropoff_zone, total_trips, round(avg_distance, 1) AS avg_dist_miles,
       round(avg_fare, 2) AS avg_fare_usd
FROM routes ORDER BY total_trips DESC, pickup_zone, dropoff_zone LIMIT 5
"""


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs, with trip-weighted averages alongside the unweighted averages of averages."""
    grains = {
        "zone_day": ("pickup_date", "pickup_location_id"),
        "hour": ("pickup_hour",),
    }
    totals = checkpoint(marts.aggregate_at_grains(trips(spark, data_dir), grains))
    zone_day_totals = enrich_with_zones(
        totals.filter("grain = 'zone_day'"), zones(spark, data_dir), "pickup"
    )
    hourly_totals = totals.filter("grain = 'hour'")
    return reports.overview_kpis(
        marts.daily_revenue_by_zone(zone_day_totals),
        marts.hourly_performance(hourly_totals),
    )


OVERVIEW_KPIS_SQL = f"""
WITH {LAYER_CTES}
SELECT count(*) AS total_trips, coalesce(sum(total_amount), 0) AS total_revenue,
       (SELECT coalesce(avg(avg_fare), 0) FROM daily) AS average_fare,
       (SELECT coalesce(avg(avg_duration_minutes), 0) FROM hourly) AS average_duration_minutes,
       coalesce(avg(fare_amount), 0) AS weighted_fare,
       (SELECT coalesce(avg(trip_seconds) / 60, 0) FROM trips) AS weighted_duration_minutes
FROM trips WHERE pickup_zone IS NOT NULL
"""


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time series for the dashboard's revenue chart, with one row per day and pickup zone."""
    return reports.daily_trend(build_daily_mart(spark, data_dir))


DAILY_TREND_SQL = f"WITH {LAYER_CTES} SELECT pickup_date, total_revenue, total_trips FROM daily ORDER BY pickup_date"


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue and trip counts across all non-null pickup zones."""
    return reports.daily_totals(build_daily_mart(spark, data_dir))


DAILY_TOTALS_SQL = f"""
WITH {LAYER_CTES}
SELECT pickup_date, sum(total_amount) AS total_revenue, count(*) AS total_trips
FROM trips WHERE pickup_zone IS NOT NULL GROUP BY ALL ORDER BY pickup_date
"""


def borough_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and revenue per pickup borough."""
    return reports.borough_breakdown(build_daily_mart(spark, data_dir))


BOROUGH_BREAKDOWN_SQL = f"""
WITH {LAYER_CTES}
SELECT pickup_borough, count(*) AS total_trips, sum(total_amount) AS total_revenue
FROM trips WHERE pickup_zone IS NOT NULL GROUP BY ALL
"""

_HOUR_LABEL = (
    "strftime(DATE '2000-01-01' + to_hours(pickup_hour), '%-I %p') AS hour_label"
)


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's demand profile: trip count, duration and speed per hour, with display labels."""
    return reports.hourly_demand(build_hourly_mart(spark, data_dir))


HOURLY_DEMAND_SQL = f"""
WITH {LAYER_CTES}
SELECT pickup_hour, {_HOUR_LABEL}, total_trips, avg_duration_minutes, avg_speed_mph FROM hourly ORDER BY pickup_hour
"""


def peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour of the day with the most trips."""
    return reports.peak_hour(build_hourly_mart(spark, data_dir))


PEAK_HOUR_SQL = f"""
WITH {LAYER_CTES} SELECT pickup_hour, {_HOUR_LABEL}, total_trips FROM hourly ORDER BY total_trips DESC, pickup_hour LIMIT 1
"""


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten known pickup zones by trip count."""
    return reports.top_pickup_zones(build_route_mart(spark, data_dir))


TOP_PICKUP_ZONES_SQL = f"""
WITH {LAYER_CTES}
SELECT pickup_zone, count(*) AS trips FROM trips WHERE pickup_zone != 'Unknown' AND dropoff_zone IS NOT NULL
GROUP BY ALL ORDER BY 2 DESC, pickup_zone LIMIT 10
"""


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes between known zones, ranked by trip count."""
    return reports.top_routes(build_route_mart(spark, data_dir))


TOP_ROUTES_SQL = f"""
WITH {LAYER_CTES}
SELECT row_number() OVER (ORDER BY total_trips DESC, pickup_zone, dropoff_zone)::INT AS route_rank,
       pickup_zone, dropoff_zone, total_trips
FROM routes WHERE 'Unknown' NOT IN (pickup_zone, dropoff_zone) ORDER BY route_rank LIMIT 10
"""
