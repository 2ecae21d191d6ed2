"""Hourly pickup forecasts per zone.

A zone's mean for an hour of the week is unbiased, but noisy at low trip volumes. The citywide weekly profile,
scaled to the zone's volume, is stable but ignores zone-specific seasonality. The forecast shrinks the zone
mean toward the citywide profile with a weight estimated from each zone's history: the more of its deviation
from that profile is explained by week-to-week noise, the stronger the shrinkage.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmart.operators.days import DateRange
from tripmart.operators.demand import count_zone_pickups
from tripmart.sources.scratch import checkpoint

HOURS_PER_WEEK = 168


def forecast_next_week(
    trips: DataFrame, zones: DataFrame, train_range: DateRange
) -> DataFrame:
    """Return ``forecast_trips`` and ``actual_trips`` for each zone and hour of the week after ``train_range``.

    ``train_range`` must span two or more whole weeks. Zones with no trips in that range get no forecast.
    """
    num_weeks, remaining_days = divmod(
        (train_range.last - train_range.first).days + 1, 7
    )
    if remaining_days or num_weeks < 2:
        raise ValueError("the training period must be two or more whole weeks")
    full_range = DateRange(train_range.first, train_range.last + timedelta(weeks=1))
    hour_offset = (
        f"(datediff(pickup_date, DATE '{train_range.first}') * 24 + pickup_hour)"
    )
    hourly_stats = checkpoint(
        count_zone_pickups(
            trips.filter(full_range.holds()), zones, "pickup_date", "pickup_hour"
        )
        .groupBy("pickup_zone", expr(f"{hour_offset} % {HOURS_PER_WEEK} AS hour"))
        .agg(
            expr(f"sum(IF({train_range.holds()}, trips, 0)) / {num_weeks} AS mean"),
            expr(
                f"sum(IF({train_range.holds()}, pow(trips, 2), 0)) / {num_weeks} AS mean_square"
            ),
            expr(f"sum(IF({train_range.holds()}, 0, trips)) AS actual_trips"),
        )
    )
    zone_hours = hourly_stats.filter("mean > 0").select("pickup_zone").distinct()
    zone_hours = zone_hours.selectExpr(
        "*", f"explode(sequence(0, {HOURS_PER_WEEK - 1})) AS hour"
    )
    zone_window = "OVER (PARTITION BY pickup_zone)"
    return (
        zone_hours.join(hourly_stats, zone_hours.columns, "left")
        .fillna(0)
        .selectExpr("*", "sum(mean) OVER (PARTITION BY hour) AS city")
        .selectExpr(
            "*", f"city * sum(mean) {zone_window} / sum(city) {zone_window} AS typical"
        )
        .selectExpr(
            "*",
            f"sum((mean_square - mean * mean) / {num_weeks - 1}) {zone_window} AS noise",
            f"sum(pow(mean - typical, 2)) {zone_window} AS departure",
        )
        .selectExpr(
            "pickup_zone",
            f"timestampadd(HOUR, hour, TIMESTAMP_NTZ '{train_range.last + timedelta(days=1)}') AS hour_start",
            "actual_trips",
            "greatest(mean + (typical - mean) * least(try_divide(noise, departure), 1), 0) AS forecast_trips",
        )
    )
