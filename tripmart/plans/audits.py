"""Data quality audits of raw trips: rejected rows, missing values, late deliveries and fare discrepancies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tripmart.operators import audits, fares, quality
from tripmart.operators.zones import audit_zone_coverage
from tripmart.plans.common import (
    bronze_trips,
    create_temp_lake,
    raw_trips,
    read_raw_trips_in_small_splits,
    trips,
    zones,
)
from tripmart.plans.sql import CHECKS, LAYER_CTES, trip_layer_ctes
from tripmart.schemas import DELIVERED_TRIPS, STRING, WALL_CLOCK
from tripmart.sources.inputs import read_input


def dq_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows by their first failed rule, most frequent first."""
    return audits.count_rejects_by_reason(
        quality.rejected_rows(raw_trips(spark, data_dir))
    )


DQ_REASON_COUNTS_SQL = f"""
WITH {LAYER_CTES}
SELECT reason AS dq_fail_reason, count(*) AS count FROM judged WHERE NOT valid GROUP BY ALL ORDER BY 2 DESC, 1
"""


def dq_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a run's reject rate and its total, valid, rejected and unclassified (silently dropped) row counts."""
    return audits.compute_run_stats(raw_trips(spark, data_dir))


DQ_RUN_STATS_SQL = f"""
WITH {LAYER_CTES}
SELECT count(*) AS total_bronze_records, count(*) FILTER (valid) AS valid_records, count(reason) AS quarantined_records,
       count(*) FILTER (valid IS NULL) AS unclassified_records,
       100 * count(reason) / greatest(count(*), 1) AS invalid_rate_pct
FROM judged
"""


def dq_strict_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every row that isn't valid, so none are silently dropped, and count outcomes per source file."""
    bronze_df = bronze_trips(spark, data_dir)
    quarantine_table = create_temp_lake(spark).quarantine_trips
    quarantine_table.overwrite(quality.rejected_rows(bronze_df, strict=True))
    valid_df = quality.filter_valid_rows(bronze_df).selectExpr(
        "source_file", "'valid' AS outcome"
    )
    outcomes_df = valid_df.union(
        quarantine_table.read().select("source_file", "dq_fail_reason")
    )
    return outcomes_df.groupBy("source_file", "outcome").agg(
        expr("count(*) AS row_count")
    )


DQ_STRICT_QUARANTINE_SQL = f"""
WITH {LAYER_CTES}
SELECT source_file,
       CASE WHEN valid THEN 'valid' WHEN NOT valid THEN reason
            WHEN trip_distance IS NULL THEN 'null_trip_distance' WHEN fare_amount IS NULL THEN 'null_fare_amount'
            WHEN total_amount IS NULL THEN 'null_total_amount' ELSE 'null_passenger_count' END AS outcome,
       count(*) AS row_count
FROM judged GROUP BY ALL
"""


def dq_rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows for each combination of failed quality rules."""
    return audits.compute_rule_overlap(raw_trips(spark, data_dir))


_BROKEN = ", ".join(
    f"if(NOT ({check}), '{reason}', NULL)" for reason, check in CHECKS.items()
)

DQ_RULE_OVERLAP_SQL = f"""
SELECT concat_ws('+', {_BROKEN}) AS reasons, len(split(reasons, '+'))::INT AS rule_count, count(*) AS row_count
FROM raw_trips WHERE reasons != '' GROUP BY reasons
"""


def dq_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily reject rates by reason, grouping both rejected and valid trips by pickup date."""
    return audits.compute_daily_reject_rates(raw_trips(spark, data_dir))


DQ_DAILY_RATES_SQL = f"""
WITH {LAYER_CTES},
dates AS (
    SELECT pickup_date AS d, count(*) FILTER (valid) AS valid_records, count(*) AS day_records FROM judged GROUP BY 1
)
SELECT pickup_date, reason AS dq_fail_reason, count(*) AS invalid_records, valid_records, day_records,
       100 * count(*) / day_records AS invalid_rate_pct
FROM judged JOIN dates ON d IS NOT DISTINCT FROM pickup_date WHERE NOT valid
GROUP BY pickup_date, reason, valid_records, day_records
"""


def dq_delivery_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reject rate and status per source file and meter vendor."""
    return audits.build_delivery_scorecard(raw_trips(spark, data_dir))


DQ_DELIVERY_SCORECARD_SQL = f"""
WITH {LAYER_CTES}
SELECT source_file, vendorid, count(*) AS row_count, count(*) FILTER (valid) AS valid_rows,
       count(reason) AS rejected_rows, count(*) FILTER (valid IS NULL) AS unclassified_rows,
       100 * rejected_rows / row_count AS invalid_rate_pct,
       CASE WHEN 10 * rejected_rows >= row_count THEN 'red' WHEN 20 * rejected_rows >= row_count THEN 'yellow'
            ELSE 'green' END AS status,
       10 * rejected_rows > row_count AS alert
FROM judged GROUP BY source_file, vendorid
"""


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column per source file: null count, distinct count and value range."""
    return audits.profile_columns(raw_trips(spark, data_dir))


_NUMBER_PROFILE = """min({0}::DOUBLE) FILTER (isfinite({0}::DOUBLE)) AS min_value,
    max({0}::DOUBLE) FILTER (isfinite({0}::DOUBLE)) AS max_value, count(*) FILTER ({0} < 0) AS negative_count"""

BRONZE_COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT source_file, '{column.name}' AS column_name, count(*) AS row_count,
           count(*) - count({column.name}) AS null_count, count(DISTINCT {column.name}) AS distinct_count,
           {"NULL, NULL, NULL" if column.dataType in (STRING, WALL_CLOCK) else _NUMBER_PROFILE.format(column.name)}
    FROM raw_trips GROUP BY source_file
    """ for column in DELIVERED_TRIPS)


def zone_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per location ID, flagging IDs that are missing from the lookup or have a null or duplicate name."""
    return audit_zone_coverage(raw_trips(spark, data_dir), zones(spark, data_dir))


ZONE_COVERAGE_AUDIT_SQL = """
WITH uses AS (
    SELECT pulocationid AS location_id, 1 AS pickup, 0 AS dropoff FROM raw_trips
    UNION ALL SELECT dolocationid, 0, 1 FROM raw_trips
    UNION ALL SELECT locationid, 0, 0 FROM zone_lookup
),
ids AS (SELECT location_id, sum(pickup)::BIGINT AS pickups, sum(dropoff)::BIGINT AS dropoffs FROM uses GROUP BY ALL)
SELECT location_id, zone,
       CASE WHEN location_id IS NULL THEN 'null_id' WHEN locationid IS NULL THEN 'unmatched'
            WHEN zone IS NULL THEN 'unnamed' WHEN zone = 'Unknown' THEN 'unknown'
            WHEN zone IN (SELECT zone FROM zone_lookup GROUP BY zone HAVING count(*) > 1) THEN 'shared_name'
            ELSE 'ok' END AS status,
       pickups, dropoffs
FROM ids LEFT JOIN zone_lookup ON locationid = location_id
"""


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-period trip counts and arrival lag in days for each source file."""
    return audits.compute_delivery_lateness(
        raw_trips(spark, data_dir), read_input(spark, data_dir, "trip_files")
    )


DELIVERY_LATENESS_SQL = f"""
WITH {LAYER_CTES}
SELECT source_file, count(judged.source_file) AS row_count, row_count - count(pickup_date) AS undated_rows,
       if(landed_at IS NULL, NULL, count(*) FILTER (pickup_date < period_start)) AS before_period_rows,
       if(landed_at IS NULL, NULL, count(*) FILTER (pickup_date > period_end)) AS after_period_rows,
       median(landed_at::DATE - pickup_date) AS median_lag_days, max(landed_at::DATE - pickup_date)::INT AS max_lag_days
FROM judged FULL JOIN trip_files USING (source_file) GROUP BY source_file, landed_at
"""


def fare_component_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile trip totals against the sum of their fare components, by vendor and payment type."""
    return fares.audit_fare_components(trips(spark, data_dir))


# Convert an amount to whole cents via its decimal string, rounding half away from zero; NaN if it isn't finite.
_CENTS = "if(isfinite({0}) IS FALSE, 'nan'::DOUBLE, round(try_cast({0}::VARCHAR AS DECIMAL(36, 17)) * 100))".format

FARE_COMPONENT_AUDIT_SQL = f"""
WITH {LAYER_CTES},
gaps AS (
    SELECT *, {_CENTS("total_amount")} - list_sum([{_CENTS("charge")} FOR charge IN [
        fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge, airport_fee
    ]]) AS gap
    FROM trips
)
SELECT vendorid AS vendor_id, payment_type, count(*) AS trips, count(*) FILTER (gap > 0) AS over_trips,
       count(*) FILTER (gap < 0) AS under_trips, sum(gap)::BIGINT AS gap_cents,
       max(abs(gap))::BIGINT AS max_abs_gap_cents
FROM gaps WHERE isfinite(gap) GROUP BY ALL
"""


def reversed_trip_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match refund rows to the valid trips they reverse, and compute the revenue overstated in the marts."""
    return fares.match_reversals(raw_trips(spark, data_dir))


_REFUND_KEYS = "vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, amount"
_NUMBERED = f"""
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY {_REFUND_KEYS}, total_amount < 0) AS copy_no
    FROM (SELECT *, abs(total_amount) AS amount FROM judged WHERE valid OR total_amount < 0)
)"""

REVERSED_TRIP_MATCHES_SQL = f"""
WITH {LAYER_CTES}, {_NUMBERED}
SELECT refund.pickup_date, count(*) AS reversals, count(paid.valid) AS matched,
       coalesce(sum(paid.total_amount), 0) AS overstated_revenue
FROM (FROM numbered WHERE total_amount < 0) refund
LEFT JOIN (FROM numbered WHERE valid) paid USING ({_REFUND_KEYS}, copy_no)
GROUP BY refund.pickup_date
"""


def net_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily gross revenue in Silver, and net revenue after removing duplicate and refunded trips."""
    return fares.net_daily_revenue(read_raw_trips_in_small_splits(spark, data_dir))


NET_DAILY_REVENUE_SQL = f"""
WITH once AS (SELECT * EXCLUDE (source_file), count(*) AS copies FROM raw_trips GROUP BY ALL), {trip_layer_ctes("once")},
{_NUMBERED},
paid AS (
    SELECT trip.*, refund.copies IS NOT NULL AS refunded
    FROM (FROM numbered WHERE valid) trip
    LEFT JOIN (FROM numbered WHERE total_amount < 0) refund USING ({_REFUND_KEYS}, copy_no)
)
SELECT pickup_date, sum(copies)::BIGINT AS gross_trips, sum(copies * amount) AS gross_revenue,
       sum(copies - 1)::BIGINT AS resent_trips, sum(if(copies > 1, (copies - 1) * amount, 0)) AS resent_revenue,
       count(*) FILTER (refunded) AS refunded_trips, sum(if(refunded, amount, 0)) AS refunded_revenue,
       count(*) FILTER (NOT refunded) AS net_trips, sum(if(refunded, 0, amount)) AS net_revenue
FROM paid GROUP BY pickup_date
"""


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid trips whose fare is an outlier for their route, using median absolute deviation (MAD)."""
    return fares.find_fare_outliers(trips(spark, data_dir))


ROUTE_FARE_OUTLIERS_SQL = f"""
WITH {LAYER_CTES},
fares AS (
    SELECT pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
           tpep_pickup_datetime AS pickup_datetime, {_CENTS("fare_amount")}::BIGINT AS fare_cents,
           median({_CENTS("fare_amount")}) OVER route AS median_cents
    FROM trips WHERE isfinite(fare_amount) AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    WINDOW route AS (PARTITION BY pulocationid, dolocationid) QUALIFY count(*) OVER route >= 5
)
SELECT *,
       median(abs(fare_cents - median_cents)) OVER (PARTITION BY pickup_location_id, dropoff_location_id) AS mad_cents
FROM fares QUALIFY abs(fare_cents - median_cents) > greatest(6 * mad_cents, 1000)
"""
