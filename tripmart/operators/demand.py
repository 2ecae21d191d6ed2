"""Taxi demand by time and location. All functions expect valid trips."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmart.functions import clock
from tripmart.functions.numbers import double, speed_mph
from tripmart.operators import marts
from tripmart.operators.days import DateRange, fill_missing_dates
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.zones import enrich_with_zones
from tripmart.sources.scratch import checkpoint


def weekday_hour_demand(trips: DataFrame) -> DataFrame:
    """Compute trip count, revenue and speed for all 168 hours of the week, with 0 where there are no trips."""
    hour_grid = trips.sparkSession.range(7 * 24, numPartitions=1).selectExpr(
        "int(id div 24 + 1) AS day_of_week_num", "int(id % 24) AS pickup_hour"
    )
    return hour_grid.join(
        marts.aggregate_totals(trips, *hour_grid.columns), hour_grid.columns, "left"
    ).selectExpr(
        "day_of_week_num",
        f"{clock.day_name('day_of_week_num')} AS day_of_week",
        "pickup_hour",
        "coalesce(trips, 0) AS total_trips",
        "coalesce(revenue, 0) AS total_revenue",
        f"{speed_mph('miles', 'minutes')} AS avg_speed_mph",
    )


def count_zone_pickups(trips: DataFrame, zones: DataFrame, *keys: str) -> DataFrame:
    """Count ``trips`` per non-null ``pickup_zone`` name and ``keys``, combining location IDs that share a name."""
    zone_totals = marts.aggregate_by_pickup(trips, zones, *keys).filter(
        "pickup_zone IS NOT NULL"
    )
    return zone_totals.groupBy("pickup_zone", *keys).agg(expr("sum(trips) AS trips"))


def find_peak_windows(
    trips: DataFrame, zones: DataFrame, window_hours: int = 3
) -> DataFrame:
    """Find each zone's busiest time-of-day window, which may wrap past midnight. Ties go to the earliest start."""
    if not 1 <= window_hours <= 24:
        raise ValueError("a window lasts from 1 to 24 hours")
    windows = (
        count_zone_pickups(trips, zones, "pickup_hour")
        .selectExpr("*", f"explode(sequence(0, {window_hours - 1})) AS hours_in")
        .groupBy("pickup_zone", expr("pmod(pickup_hour - hours_in, 24) AS start_hour"))
        .agg(expr("sum(trips) AS trips"))
    )
    peaks = windows.groupBy("pickup_zone").agg(
        expr("min_by(start_hour, struct(-trips, start_hour)) AS start_hour"),
        expr("max(trips) AS window_trips"),
        expr(f"sum(trips) div {window_hours} AS total_trips"),
    )
    return peaks.selectExpr("*", "window_trips / total_trips AS window_share")


def detect_demand_anomalies(
    trips: DataFrame,
    zones: DataFrame,
    scoring_period: DateRange,
    weeks: int = 4,
    threshold: float = 3,
) -> DataFrame:
    """Return the zone-days in ``scoring_period`` whose pickups deviate from the same weekday in previous weeks.

    The score is the difference from that weekday's mean over the previous ``weeks`` weeks, divided by the Poisson
    noise ``sqrt(mean + 1)``. Days without trips count as 0, so both drops and spikes are detected.
    """
    input_period = DateRange(
        scoring_period.first - timedelta(weeks=weeks), scoring_period.last
    )
    daily_counts = count_zone_pickups(
        trips.filter(input_period.holds()), zones, "pickup_date"
    )
    baseline_sum = " + ".join(
        f"lag(trips, {7 * week}) OVER (PARTITION BY pickup_zone ORDER BY pickup_date)"
        for week in range(1, weeks + 1)
    )
    return (
        fill_missing_dates(daily_counts, "pickup_zone", "trips", input_period)
        .selectExpr("*", f"({baseline_sum}) / {weeks} AS expected_trips")
        .selectExpr("*", "(trips - expected_trips) / sqrt(expected_trips + 1) AS score")
        .filter(f"{scoring_period.holds()} AND abs(score) > {double(threshold)}")
    )


def compute_peak_concurrent_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the peak concurrent trips at any pickup time, and when it first occurs, per pickup borough and date.

    Uses a sweep line with a +1 event at each pickup and a -1 event at each dropoff. Aggregating events per minute
    gives each minute's starting concurrency relative to midnight, and prunes most minutes as peak candidates. Only
    events in the remaining minutes are shuffled, and even the largest borough is sorted one minute at a time.
    Trips in progress at midnight are added last, from one row per borough and day.
    """
    events = (
        enrich_with_zones(trips, broadcast_if_small(zones), "pickup")
        .selectExpr(
            "pickup_borough",
            "stack(2, pickup_datetime, 1, dropoff_datetime, -1) AS (instant, change)",
        )
        .selectExpr("*", f"{clock.period_number('instant', 60)} AS minute")
    )
    candidates = broadcast_if_small(checkpoint(_find_peak_candidate_minutes(events)))
    active_at_midnight = (
        "sum(change) OVER (PARTITION BY pickup_borough ORDER BY pickup_date) - change"
    )
    return (
        events.join(
            candidates, expr("minute = peak_minute AND pickup_borough <=> borough")
        )
        .groupBy("minute", "pickup_borough", "opening", "instant")
        .agg(expr("sum(change) AS change"), expr("max(change) > 0 AS has_pickup"))
        .selectExpr(
            "*",
            "opening + sum(change) OVER (PARTITION BY minute, pickup_borough ORDER BY instant) AS level",
        )
        .groupBy("pickup_borough", expr("CAST(instant AS DATE) AS pickup_date"))
        .agg(
            expr("max(level) FILTER (WHERE has_pickup) AS peak"),
            expr(
                "min_by(instant, struct(-level, instant)) FILTER (WHERE has_pickup) AS peak_at"
            ),
            expr("max_by(level, instant) AS change"),
        )
        .selectExpr(
            "pickup_borough",
            "pickup_date",
            f"{active_at_midnight} + peak AS peak_trips",
            "peak_at",
        )
        .filter("peak_trips IS NOT NULL")
    )


def _find_peak_candidate_minutes(events: DataFrame) -> DataFrame:
    """Return each day's last minute and the minutes that could contain its peak.

    A minute's upper bound assumes its pickups precede its dropoffs. It is a candidate if that bound reaches
    the day's highest end-of-minute concurrency among minutes with pickups.
    """
    day_partition = "PARTITION BY pickup_borough, day"
    minute_stats = (
        events.groupBy("pickup_borough", "minute")
        .agg(expr("sum(change) AS change"), expr("count_if(change > 0) AS pickups"))
        .selectExpr("*", "floor(minute / 1440) AS day")
        .selectExpr(
            "*", f"sum(change) OVER ({day_partition} ORDER BY minute) AS closing"
        )
        .selectExpr(
            "*",
            f"max(IF(pickups > 0, closing, NULL)) OVER ({day_partition}) AS reached",
            f"minute = max(minute) OVER ({day_partition}) AS is_last",
        )
    )
    return minute_stats.filter(
        "is_last OR pickups > 0 AND closing - change + pickups >= reached"
    ).selectExpr(
        "pickup_borough AS borough",
        "minute AS peak_minute",
        "closing - change AS opening",
    )
