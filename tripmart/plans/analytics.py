"""Demand, flow, revenue and route analytics on valid trips."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import clipping, demand, flows, graph, revenue, routes
from tripmart.operators.days import DateRange
from tripmart.plans.common import (
    REPORTING_QUARTER,
    create_temp_lake,
    build_route_mart,
    trips,
    zones,
)
from tripmart.plans.sql import LAYER_CTES


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count, revenue and average speed for each hour of the week."""
    return demand.weekday_hour_demand(trips(spark, data_dir))


WEEKDAY_HOUR_DEMAND_SQL = f"""
WITH {LAYER_CTES},
week AS (
    SELECT dayofweek(t)::INT + 1 AS day_of_week_num, dayname(t) AS day_of_week, hour(t)::INT AS pickup_hour
    FROM range(TIMESTAMP '2024-01-07', TIMESTAMP '2024-01-14', INTERVAL 1 HOUR) AS week_hours(t)
)
SELECT week.*, count(valid) AS total_trips, coalesce(sum(total_amount), 0) AS total_revenue,
       if(sum(trip_seconds) > 0, sum(trip_distance) / (sum(trip_seconds) / 3600), 0) AS avg_speed_mph
FROM week LEFT JOIN trips ON dayname(pickup_date) = day_of_week AND trips.pickup_hour = week.pickup_hour GROUP BY ALL
"""


def peak_demand_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest three-hour window of the day for each pickup zone."""
    return demand.find_peak_windows(trips(spark, data_dir), zones(spark, data_dir))


PEAK_DEMAND_WINDOWS_SQL = f"""
WITH {LAYER_CTES}
SELECT pickup_zone, start_hour, count(*) FILTER ((pickup_hour - start_hour + 24) % 24 < 3) AS window_trips,
       count(*) AS total_trips, window_trips / total_trips AS window_share
FROM (SELECT pickup_zone, pickup_hour, unnest(range(24))::INT AS start_hour FROM trips WHERE pickup_zone IS NOT NULL)
GROUP BY pickup_zone, start_hour
QUALIFY row_number() OVER (PARTITION BY pickup_zone ORDER BY window_trips DESC, start_hour) = 1
"""


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count, revenue and average duration for each origin-destination borough pair."""
    return flows.build_borough_matrix(trips(spark, data_dir), zones(spark, data_dir))


BOROUGH_FLOW_MATRIX_SQL = f"""
WITH {LAYER_CTES}
SELECT pickup_borough, dropoff_borough, count(*) AS total_trips, sum(total_amount) AS total_revenue,
       avg(trip_seconds) / 60 AS avg_duration_minutes,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_borough) AS origin_share
FROM trips GROUP BY pickup_borough, dropoff_borough
"""


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net inflow (dropoffs minus pickups) per zone and hour of the day."""
    return flows.compute_net_flow(trips(spark, data_dir), zones(spark, data_dir))


ZONE_NET_FLOW_SQL = f"""
WITH {LAYER_CTES},
ends AS (
    SELECT pickup_zone AS zone, pickup_hour AS hour_of_day, -1 AS cabs FROM trips
    UNION ALL SELECT dropoff_zone, hour(tpep_dropoff_datetime)::INT, 1 FROM trips
)
SELECT zone, hour_of_day, count(*) FILTER (cabs < 0) AS pickups, count(*) FILTER (cabs > 0) AS dropoffs,
       sum(cabs)::BIGINT AS net_inflow,
       sum(sum(cabs)) OVER (PARTITION BY zone ORDER BY hour_of_day)::BIGINT AS running_inflow
FROM ends WHERE zone IS NOT NULL GROUP BY zone, hour_of_day
"""


def zone_top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent destinations for each pickup zone."""
    return flows.get_top_destinations(build_route_mart(spark, data_dir))


ZONE_TOP_DESTINATIONS_SQL = f"""
WITH {LAYER_CTES}
SELECT pickup_zone,
       row_number() OVER (PARTITION BY pickup_zone ORDER BY total_trips DESC, dropoff_zone)::INT AS destination_rank,
       dropoff_zone, total_trips, total_trips / sum(total_trips) OVER (PARTITION BY pickup_zone) AS trip_share
FROM routes WHERE 'Unknown' NOT IN (pickup_zone, dropoff_zone) QUALIFY destination_rank <= 3
"""


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by month, borough and zone, with subtotals and a grand total for drill-down."""
    return revenue.build_monthly_rollup(trips(spark, data_dir), zones(spark, data_dir))


REVENUE_ROLLUP_SQL = f"""
WITH {LAYER_CTES}
SELECT (3 - grouping(pickup_month) - grouping(pickup_borough) - grouping(pickup_zone))::INT AS depth,
       pickup_month, pickup_borough, pickup_zone,
       count(*) AS total_trips, sum(total_amount) AS total_revenue, avg(fare_amount) AS avg_fare
FROM (SELECT *, date_trunc('month', pickup_date)::DATE AS pickup_month FROM trips WHERE pickup_zone IS NOT NULL)
GROUP BY ROLLUP (pickup_month, pickup_borough, pickup_zone) HAVING count(*) > 0
"""

_ZONE_DAYS = """
quarter_trips AS (FROM trips WHERE pickup_zone IS NOT NULL AND pickup_date BETWEEN '2024-01-01' AND '2024-03-31'),
zone_days AS (
    SELECT pickup_zone, pickup_date, count(valid) AS pickups, coalesce(sum(total_amount), 0) AS revenue
    FROM (
        SELECT pickup_zone, DATE '2024-01-01' + unnest(range(91))::INT AS pickup_date
        FROM (SELECT DISTINCT pickup_zone FROM quarter_trips)
    )
    LEFT JOIN quarter_trips USING (pickup_zone, pickup_date) GROUP BY ALL
)"""


def zone_revenue_trend(
    spark: SparkSession, data_dir: str, period: DateRange = REPORTING_QUARTER
) -> DataFrame:
    """Compute gap-filled daily revenue per zone, with a 7-day rolling sum, week-over-week ratio and running total."""
    return revenue.compute_zone_trend(
        trips(spark, data_dir), zones(spark, data_dir), period
    )


ZONE_REVENUE_TREND_SQL = f"""
WITH {LAYER_CTES}, {_ZONE_DAYS}
SELECT pickup_zone, pickup_date, revenue,
       sum(revenue) OVER (PARTITION BY pickup_zone ORDER BY pickup_date ROWS 6 PRECEDING) AS revenue_7d,
       sum(revenue) OVER series AS revenue_to_date, revenue / nullif(lag(revenue, 7) OVER series, 0) AS week_ago_ratio
FROM zone_days WINDOW series AS (PARTITION BY pickup_zone ORDER BY pickup_date)
"""


def zone_demand_anomalies(
    spark: SparkSession, data_dir: str, period: DateRange = REPORTING_QUARTER
) -> DataFrame:
    """Detect daily demand spikes and drops per zone. The period's first four weeks serve only as a baseline."""
    scoring_period = DateRange(period.first + timedelta(weeks=4), period.last)
    return demand.detect_demand_anomalies(
        trips(spark, data_dir), zones(spark, data_dir), scoring_period, weeks=4
    )


ZONE_DEMAND_ANOMALIES_SQL = f"""
WITH {LAYER_CTES}, {_ZONE_DAYS}
SELECT d.pickup_zone, d.pickup_date, d.pickups AS trips, avg(earlier.pickups) AS expected_trips,
       (d.pickups - expected_trips) / sqrt(expected_trips + 1) AS score
FROM zone_days d
JOIN zone_days earlier ON earlier.pickup_zone = d.pickup_zone AND d.pickup_date - earlier.pickup_date IN (7, 14, 21, 28)
WHERE d.pickup_date >= '2024-01-29' GROUP BY 1, 2, 3 HAVING abs(score) > 3
"""


def payment_tip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise payment mix, tips and airport fees by pickup service zone."""
    return revenue.summarise_payments(trips(spark, data_dir), zones(spark, data_dir))


PAYMENT_TIP_SUMMARY_SQL = f"""
WITH {LAYER_CTES}
SELECT pickup_service_zone, payment_type, count(*) AS total_trips,
       count(*) FILTER (tip_amount > 0 AND NOT isnan(tip_amount)) AS tipped_trips,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_service_zone) AS trip_share,
       coalesce(sum(fare_amount) FILTER (NOT isnan(fare_amount)), 0) AS fare_total,
       coalesce(sum(tip_amount) FILTER (NOT isnan(tip_amount)), 0) AS tip_total,
       coalesce(sum(airport_fee) FILTER (NOT isnan(airport_fee)), 0) AS airport_fee_total,
       100 * tip_total / nullif(fare_total, 0) AS tip_pct
FROM trips GROUP BY pickup_service_zone, payment_type
"""


def trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily peak concurrent trips per borough, as a proxy for required fleet size."""
    return demand.compute_peak_concurrent_trips(
        trips(spark, data_dir), zones(spark, data_dir)
    )


TRIPS_IN_PROGRESS_SQL = f"""
WITH {LAYER_CTES},
changes AS (
    SELECT pickup_borough, tpep_pickup_datetime AS instant, 1 AS cabs FROM trips
    UNION ALL SELECT pickup_borough, tpep_dropoff_datetime, -1 FROM trips
),
levels AS (SELECT *, sum(cabs) OVER (PARTITION BY pickup_borough ORDER BY instant)::BIGINT AS under_way FROM changes)
SELECT pickup_borough, instant::DATE AS pickup_date, max(under_way) AS peak_trips,
       first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM levels WHERE cabs = 1 GROUP BY ALL
"""


def approx_route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and tail travel times per route using bounded-size sketches."""
    return routes.estimate_travel_times(trips(spark, data_dir), zones(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily route sketches and use them to estimate distinct routes per day, per month and overall."""
    sketch_table = create_temp_lake(spark).table("gold", "daily_route_sketches")
    sketch_table.overwrite(routes.build_daily_route_sketches(trips(spark, data_dir)))
    return routes.estimate_distinct_routes(sketch_table.read())


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (route, hour) heavy hitters that account for at least 0.02% of all trips."""
    return routes.find_heavy_hitter_routes(trips(spark, data_dir))


APPROX_HEAVY_ROUTES_SQL = f"""
WITH {LAYER_CTES}
SELECT pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id, pickup_hour, count(*) AS estimated_trips
FROM trips WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY 1, 2, 3 QUALIFY 5000 * count(*) >= sum(count(*)) OVER ()
"""


def route_duration_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's mean duration before and after sigma clipping, iterating until no outliers remain."""
    return clipping.sigma_clip_route_durations(trips(spark, data_dir))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by PageRank on the trip flow graph."""
    return graph.compute_pagerank(build_route_mart(spark, data_dir))


def zone_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path travel times between all connected zones, using observed routes as edges."""
    return graph.find_fastest_paths(trips(spark, data_dir), zones(spark, data_dir))


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of zones with more trips between them than expected for their size."""
    return graph.detect_communities(trips(spark, data_dir), zones(spark, data_dir))
