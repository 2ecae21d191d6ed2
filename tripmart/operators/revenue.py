"""Revenue by date, zone and payment type. Every function takes valid trips."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmart.functions.numbers import percent, zero_if_missing
from tripmart.operators import marts
from tripmart.operators.days import DateRange, fill_missing_dates
from tripmart.operators.zones import enrich_with_zones


def build_monthly_rollup(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up trips, revenue and mean fare by month, borough and non-null zone, with subtotals and a grand total.

    ``depth`` is the number of grouping columns for a row, which distinguishes a null borough from a subtotal.
    """
    return (
        marts.aggregate_by_pickup(trips, zones, "pickup_date")
        .filter("pickup_zone IS NOT NULL")
        .selectExpr("*", "trunc(pickup_date, 'month') AS pickup_month")
        .rollup("pickup_month", "pickup_borough", "pickup_zone")
        .agg(
            expr("3 - bit_count(grouping_id()) AS depth"),
            expr("sum(trips) AS total_trips"),
            expr("sum(revenue) AS total_revenue"),
            expr(f"{marts.mean_of('fares')} AS avg_fare"),
        )
        .filter("total_trips > 0")
        .selectExpr("depth", "* EXCEPT (depth)")
    )


def compute_zone_trend(
    trips: DataFrame, zones: DataFrame, period: DateRange
) -> DataFrame:
    """Compute zone revenue for every date in ``period``, with 7-day and running totals and a week-over-week ratio."""
    daily_revenue = (
        marts.aggregate_by_pickup(trips.filter(period.holds()), zones, "pickup_date")
        .filter("pickup_zone IS NOT NULL")
        .groupBy("pickup_zone", "pickup_date")
        .agg(expr("sum(revenue) AS revenue"))
    )
    window_spec = "PARTITION BY pickup_zone ORDER BY pickup_date"
    return fill_missing_dates(
        daily_revenue, "pickup_zone", "revenue", period
    ).selectExpr(
        "*",
        f"sum(revenue) OVER ({window_spec} ROWS 6 PRECEDING) AS revenue_7d",
        f"sum(revenue) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS revenue_to_date",
        f"try_divide(revenue, lag(revenue, 7) OVER ({window_spec})) AS week_ago_ratio",
    )


def summarise_payments(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Summarise payment mix, tips and airport fees per pickup service zone. Null and NaN amounts count as 0."""
    location_totals = trips.groupBy("pickup_location_id", "payment_type").agg(
        expr("count(*) AS trips"),
        expr(f"count_if({zero_if_missing('tip_amount')} > 0) AS tipped"),
        expr(f"sum({zero_if_missing('fare_amount')}) AS fares"),
        expr(f"sum({zero_if_missing('tip_amount')}) AS tips"),
        expr(f"sum({zero_if_missing('airport_fee')}) AS airport_fees"),
    )
    return (
        enrich_with_zones(location_totals, zones, "pickup")
        .groupBy("pickup_service_zone", "payment_type")
        .agg(
            expr("sum(trips) AS total_trips"),
            expr("sum(tipped) AS tipped_trips"),
            expr(
                "sum(trips) / sum(sum(trips)) OVER (PARTITION BY pickup_service_zone) AS trip_share"
            ),
            expr("sum(fares) AS fare_total"),
            expr("sum(tips) AS tip_total"),
            expr("sum(airport_fees) AS airport_fee_total"),
            expr(f"{percent('sum(tips)', 'sum(fares)')} AS tip_pct"),
        )
    )
