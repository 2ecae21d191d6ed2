"""Fare audits for valid trips: total reconciliation, refund matching and outlier detection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmart.functions.numbers import to_cents, double
from tripmart.operators import quality
from tripmart.operators.audits import PICKUP_DATE
from tripmart.operators.joins import broadcast_if_small, bloom_prefilter
from tripmart.operators.quantiles import compute_weighted_medians
from tripmart.operators.trips import HAS_ROUTE, ROUTE_IDS
from tripmart.schemas import DELIVERED_TRIPS
from tripmart.sources.scratch import checkpoint, materialise

# The charges that make up ``total_amount``.
CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

# The total minus its charges, in cents. Null charges count as 0; any non-finite amount makes the result null.
GAP_CENTS = " - ".join(
    [
        to_cents("total_amount"),
        *(to_cents(f"coalesce({charge}, 0D)") for charge in CHARGES),
    ]
)

# Key columns that match a refund to the trip it reverses.
_REFUND_KEYS = (
    "vendorid",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "pulocationid",
    "dolocationid",
)


def audit_fare_components(trips: DataFrame) -> DataFrame:
    """Report how often and by how much totals differ from the sum of their charges, per vendor and payment type."""
    return (
        trips.selectExpr("vendor_id", "payment_type", f"{GAP_CENTS} AS gap")
        .groupBy("vendor_id", "payment_type")
        .agg(
            expr("count(gap) AS trips"),
            expr("count_if(gap > 0) AS over_trips"),
            expr("count_if(gap < 0) AS under_trips"),
            expr("sum(gap) AS gap_cents"),
            expr("max(abs(gap)) AS max_abs_gap_cents"),
        )
        .filter("trips > 0")
    )


def match_reversals(
    raw_trips: DataFrame, rules: quality.Rules = quality.TRIP_RULES
) -> DataFrame:
    """Report refunds, those matching a valid trip, and the resulting overstated mart revenue, per pickup date.

    Matching is one-to-one. Refunds and trips with the same key and amount are counted rather than paired,
    and the smaller count is the number of matches.
    """
    match_keys = [*_REFUND_KEYS, "amount"]
    refunds = materialise(
        raw_trips.filter("total_amount < 0")
        .groupBy(*_REFUND_KEYS, expr("-total_amount AS amount"))
        .agg(expr("count(*) AS refunds"), expr("0L AS trips"))
    )
    valid_trips = quality.filter_valid_rows(raw_trips, rules).dropna(
        subset=_REFUND_KEYS
    )
    valid_trips = valid_trips.selectExpr(
        *_REFUND_KEYS, "total_amount AS amount", "0L AS refunds", "1L AS trips"
    )
    match_counts = (
        refunds.union(bloom_prefilter(valid_trips, refunds, match_keys))
        .groupBy(*match_keys)
        .agg(
            expr("sum(refunds) AS reversals"),
            expr("least(sum(refunds), sum(trips)) AS matched"),
        )
    )
    return (
        match_counts.filter("reversals > 0")
        .groupBy(expr(PICKUP_DATE))
        .agg(
            expr("sum(reversals) AS reversals"),
            expr("sum(matched) AS matched"),
            expr("sum(IF(matched > 0, matched * amount, 0)) AS overstated_revenue"),
        )
    )


def net_daily_revenue(
    raw_trips: DataFrame, rules: quality.Rules = quality.TRIP_RULES
) -> DataFrame:
    """Compute gross revenue from valid rows, and revenue net of duplicate and refunded trips, per pickup date.

    Rows are deduplicated first, so a duplicate refund cannot reverse a second trip. Refunds are then matched as in
    ``match_reversals``.
    """
    columns = DELIVERED_TRIPS.names
    flagged = raw_trips.selectExpr(
        *columns, f"{quality.meets_all_rules(rules)} IS TRUE AS valid"
    )
    deduplicated = (
        flagged.filter("valid OR total_amount < 0")
        .groupBy(*columns, "valid")
        .agg(expr("count(*) AS copies"))
    )
    trip_counts = deduplicated.groupBy(
        *_REFUND_KEYS, expr("IF(valid, total_amount, -total_amount) AS amount")
    ).agg(
        expr("sum(IF(valid, copies, 0)) AS gross"),
        expr("sum(IF(valid, copies - 1, 0)) AS resent"),
        expr(
            f"least(count_if(valid), count({', '.join(_REFUND_KEYS)}) FILTER (WHERE NOT valid)) AS refunded"
        ),
    )
    aggregates = [
        expr(agg_sql)
        for name in ("gross", "resent", "refunded", "net")
        for agg_sql in (
            f"sum({name}) AS {name}_trips",
            f"sum(IF({name} > 0, {name} * amount, 0)) AS {name}_revenue",
        )
    ]
    net_counts = trip_counts.filter("gross > 0").selectExpr(
        "*", "gross - resent - refunded AS net"
    )
    return net_counts.groupBy(expr(PICKUP_DATE)).agg(*aggregates)


def find_fare_outliers(
    trips: DataFrame,
    min_trips: int = 5,
    mad_multiplier: float = 6,
    min_deviation_cents: int = 1000,
) -> DataFrame:
    """Return trips with outlier fares, along with their route's median and median absolute deviation (MAD).

    An outlier differs from the median by more than both ``mad_multiplier`` MADs and ``min_deviation_cents``. Both
    medians are exact and computed from counts per route and fare, so their cost scales with distinct fares.
    """
    fares = (
        trips.filter(HAS_ROUTE)
        .selectExpr(
            *ROUTE_IDS, "pickup_datetime", f"{to_cents('fare_amount')} AS fare_cents"
        )
        .filter("fare_cents IS NOT NULL")
    )
    deviation = "abs(fare_cents - median_cents)"
    threshold = f"greatest({double(mad_multiplier)} * mad_cents, {min_deviation_cents})"

    counts = checkpoint(fares.groupBy(*ROUTE_IDS, "fare_cents").count())
    medians = compute_weighted_medians(
        counts, ROUTE_IDS, "fare_cents", "count", "median_cents"
    ).filter(f"size >= {min_trips}")
    counts_with_median = checkpoint(counts.join(medians, list(ROUTE_IDS)))
    outlier_routes = (
        compute_weighted_medians(
            counts_with_median,
            [*ROUTE_IDS, "median_cents"],
            deviation,
            "count",
            "mad_cents",
        )
        .join(
            counts_with_median.groupBy(*ROUTE_IDS).agg(
                expr(f"max({deviation}) AS farthest")
            ),
            list(ROUTE_IDS),
        )
        .filter(f"farthest > {threshold}")
        .drop("size", "farthest")
    )
    return fares.join(
        broadcast_if_small(checkpoint(outlier_routes)), list(ROUTE_IDS)
    ).filter(f"{deviation} > {threshold}")
