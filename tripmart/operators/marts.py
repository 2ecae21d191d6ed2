"""The four Gold marts, built from additive totals.

Trips are first pre-aggregated into *totals*: counts and sums that can be rolled up to any coarser grain.
Each mart performs the final aggregation and derives its means from the result. The same mart code therefore
serves a query over raw trips, a full rebuild, and an incremental merge of a new batch into stored totals.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tripmart.functions.numbers import speed_mph
from tripmart.operators import quality
from tripmart.operators.trips import ROUTE_IDS
from tripmart.operators.zones import enrich_with_zones

# Per-trip SQL for each additive measure. Each mean has its own count, as relaxed rules can let nulls into Silver.
MEASURES = {
    "trips": "1L",
    "revenue": "total_amount",
    "passengers": "passenger_count",
    "fares": "fare_amount",
    "fares_known": "bigint(fare_amount IS NOT NULL)",
    "miles": "trip_distance",
    "miles_known": "bigint(trip_distance IS NOT NULL)",
    "minutes": "trip_duration_minutes",
    "minutes_known": "bigint(trip_duration_minutes IS NOT NULL)",
}


def mean_of(measure: str) -> str:
    """Return aggregate SQL that derives the per-trip mean of 'fares', 'miles' or 'minutes' from totals."""
    return f"try_divide(sum({measure}), sum({measure}_known))"


def to_trip_measures(trips: DataFrame) -> DataFrame:
    """Add unaggregated ``MEASURES`` to each valid trip, for streaming queries, which can only aggregate once."""
    return trips.selectExpr(
        "*", *(f"{measure_expr} AS {name}" for name, measure_expr in MEASURES.items())
    )


def _sum_measures() -> list[Column]:
    return [
        expr(f"sum({measure_expr}) AS {name}")
        for name, measure_expr in MEASURES.items()
    ]


def aggregate_totals(trips: DataFrame, *keys: str) -> DataFrame:
    """Sum all ``MEASURES`` of valid trips by ``keys``. Spark prunes any that are unused downstream."""
    return trips.groupBy(*keys).agg(*_sum_measures())


def aggregate_by_pickup(trips: DataFrame, zones: DataFrame, *keys: str) -> DataFrame:
    """Aggregate totals by pickup location and ``keys``, and add the pickup zone attributes."""
    return enrich_with_zones(
        aggregate_totals(trips, "pickup_location_id", *keys), zones, "pickup"
    )


def aggregate_by_route(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate totals by pickup and dropoff location, and add the zone attributes of both."""
    return enrich_with_zones(aggregate_totals(trips, *ROUTE_IDS), zones)


def daily_revenue_by_zone(trip_totals: DataFrame) -> DataFrame:
    """Return trips, revenue, passengers and mean fare per pickup date, borough and non-null zone name."""
    return (
        trip_totals.filter("pickup_zone IS NOT NULL")
        .groupBy("pickup_date", "pickup_borough", "pickup_zone")
        .agg(
            expr("sum(trips) AS total_trips"),
            expr("sum(revenue) AS total_revenue"),
            expr("sum(passengers) AS total_passengers"),
            expr(f"{mean_of('fares')} AS avg_fare"),
        )
    )


def hourly_performance(trip_totals: DataFrame) -> DataFrame:
    """Return trips, mean duration and mean distance per hour of the day. Speed is the ratio of the two means."""
    hourly_metrics = trip_totals.groupBy("pickup_hour").agg(
        expr("sum(trips) AS total_trips"),
        expr(f"{mean_of('minutes')} AS avg_duration_minutes"),
        expr(f"{mean_of('miles')} AS avg_distance_miles"),
    )
    return hourly_metrics.selectExpr(
        "*",
        f"{speed_mph('avg_distance_miles', 'avg_duration_minutes')} AS avg_speed_mph",
    )


def route_summary(trip_totals: DataFrame) -> DataFrame:
    """Return trips, mean distance and mean fare per ordered pair of non-null zone names."""
    return (
        trip_totals.filter("pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL")
        .groupBy("pickup_zone", "dropoff_zone")
        .agg(
            expr("sum(trips) AS total_trips"),
            expr(f"{mean_of('miles')} AS avg_distance"),
            expr(f"{mean_of('fares')} AS avg_fare"),
        )
    )


def aggregate_outcomes(
    bronze: DataFrame, *keys: str, rules: quality.Rules = quality.TRIP_RULES
) -> DataFrame:
    """Count valid ``trips`` by ``pickup_date`` and rejects by ``dq_fail_reason``, per ``keys``, in one scan."""
    outcomes = bronze.filter(
        f"{quality.meets_all_rules(rules)} IS NOT NULL"
    ).selectExpr(
        *keys,
        f"{quality.fail_reason(rules)} AS dq_fail_reason",
        "IF(dq_fail_reason IS NULL, CAST(tpep_pickup_datetime AS DATE), NULL) AS pickup_date",
    )
    return outcomes.groupBy(*outcomes.columns).agg(expr("count(*) AS trips"))


def data_quality_summary(outcomes: DataFrame) -> DataFrame:
    """Return reject counts per ingestion date and reason, with the count of valid trips picked up on that date.

    ``outcomes`` counts ``trips`` by ``pickup_date`` where ``dq_fail_reason`` is null, and by
    ``ingestion_date`` otherwise. A date's valid count repeats for each reason; a missing count is null.
    """
    counts = outcomes.groupBy(
        expr("IF(dq_fail_reason IS NULL, pickup_date, ingestion_date) AS dq_date"),
        "dq_fail_reason",
    ).agg(expr("sum(trips) AS records"))
    daily_summary = counts.selectExpr(
        "dq_date",
        "dq_fail_reason",
        "IF(dq_fail_reason IS NULL, NULL, records) AS invalid_records",
        "max(IF(dq_fail_reason IS NULL, records, NULL)) OVER (PARTITION BY dq_date) AS valid_records",
        "count(dq_fail_reason) OVER (PARTITION BY dq_date) AS reasons",
    )
    return daily_summary.filter("dq_fail_reason IS NOT NULL OR reasons = 0").drop(
        "reasons"
    )


# Grouping columns of the stored totals, keyed by the value of their ``grain`` column.
GRAINS = {
    "zone_day": ("pickup_date", "pickup_borough", "pickup_zone"),
    "hour": ("pickup_hour",),
    "route": ("pickup_zone", "dropoff_zone"),
}

# Measures that each grain's mart requires in addition to ``trips``.
_GRAIN_MEASURES = {
    "zone_day": ("revenue", "passengers", "fares", "fares_known"),
    "hour": ("miles", "miles_known", "minutes", "minutes_known"),
    "route": ("miles", "miles_known", "fares", "fares_known"),
}


def aggregate_at_grains(
    trips: DataFrame, grains: Mapping[str, Sequence[str]], *keys: str
) -> DataFrame:
    """Aggregate totals by ``keys`` at each named ``grain`` in one scan. Columns outside a row's grain are null."""
    columns = list(
        dict.fromkeys(column for grain in grains.values() for column in grain)
    )
    when_clauses = " ".join(
        f"WHEN {' AND '.join(f'grouping({column}) = {int(column not in grain)}' for column in columns)} THEN '{name}'"
        for name, grain in grains.items()
    )
    grouped = trips.groupingSets(
        [[*keys, *grain] for grain in grains.values()], *keys, *columns
    )
    return grouped.agg(expr(f"CASE {when_clauses} END AS grain"), *_sum_measures())


def aggregate_with_zone_names(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate valid, unenriched trips at all ``GRAINS`` using location ids, then add the zone attributes."""
    id_grains = {
        "zone_day": ("pickup_date", "pickup_location_id"),
        "hour": ("pickup_hour",),
        "route": ROUTE_IDS,
    }
    return enrich_with_zones(aggregate_at_grains(trips, id_grains), zones)


def build_mart_totals(
    silver: DataFrame, quarantine: DataFrame, *keys: str
) -> DataFrame:
    """Aggregate Silver and Quarantine into the totals that the four marts require, also grouped by ``keys``.

    Each grain scans only the stored columns it needs, which is faster than expanding whole rows for grouping sets.
    """
    grain_totals = [
        aggregate_totals(silver, *keys, *grain).selectExpr(
            *keys, *grain, f"'{name}' AS grain", "trips", *_GRAIN_MEASURES[name]
        )
        for name, grain in GRAINS.items()
    ]
    reject_counts = quarantine.groupBy(
        *keys, expr("CAST(ingested_at AS DATE) AS ingestion_date"), "dq_fail_reason"
    ).agg(expr("'reject' AS grain"), expr("count(*) AS trips"))
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        [*grain_totals, reject_counts],
    )


def build_trip_marts(grain_totals: DataFrame) -> dict[str, DataFrame]:
    """Build the three valid-trip marts, keyed by name, from totals at all ``GRAINS``."""
    return {
        "daily_revenue_by_zone": daily_revenue_by_zone(
            grain_totals.filter("grain = 'zone_day'")
        ),
        "hourly_performance": hourly_performance(grain_totals.filter("grain = 'hour'")),
        "route_summary": route_summary(grain_totals.filter("grain = 'route'")),
    }


def build_all_marts(stored_totals: DataFrame) -> dict[str, DataFrame]:
    """Build all four marts, keyed by name, from the output of ``build_mart_totals``."""
    outcomes = stored_totals.filter("grain IN ('zone_day', 'reject')")
    return {
        **build_trip_marts(stored_totals),
        "data_quality_summary": data_quality_summary(outcomes),
    }
