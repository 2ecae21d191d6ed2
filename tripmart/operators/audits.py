"""Data quality audits of raw trips: reject counts and rates by reason, date, delivery and vendor.

Each audit is a single scan with partial aggregation before the shuffle, so a delivery or vendor of any size
shuffles only a few rows per task.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr
from pyspark.sql.types import DataType, NumericType

from tripmart.functions.numbers import double, is_finite, percent
from tripmart.functions.text import quote_identifier, literal
from tripmart.operators.gauges import REJECT_RATE_LIGHT
from tripmart.operators.quality import TRIP_RULES, Rules, fail_reason, meets_all_rules
from tripmart.operators.quantiles import compute_weighted_medians

PICKUP_DATE = "CAST(tpep_pickup_datetime AS DATE) AS pickup_date"


def count_rejects_by_reason(quarantine: DataFrame) -> DataFrame:
    """Count rejected rows per failure reason, most frequent first."""
    return (
        quarantine.groupBy("dq_fail_reason")
        .count()
        .orderBy(desc("count"), "dq_fail_reason")
    )


def _count_outcomes(df: DataFrame, rules: Rules, *group_cols: str) -> DataFrame:
    return (
        df.selectExpr(*group_cols, f"{meets_all_rules(rules)} AS valid")
        .groupBy(*group_cols)
        .agg(
            expr("count(*) AS row_count"),
            expr("count_if(valid) AS valid_rows"),
            expr("count_if(NOT valid) AS rejected_rows"),
            expr("count_if(valid IS NULL) AS unclassified_rows"),
            expr(
                f"coalesce({percent('count_if(NOT valid)', 'count(*)')}, 0) AS invalid_rate_pct"
            ),
        )
    )


def compute_run_stats(df: DataFrame, rules: Rules = TRIP_RULES) -> DataFrame:
    """Return one row with the total, valid, rejected and unclassified row counts and the reject percentage."""
    return _count_outcomes(df, rules).toDF(
        "total_bronze_records",
        "valid_records",
        "quarantined_records",
        "unclassified_records",
        "invalid_rate_pct",
    )


def build_delivery_scorecard(df: DataFrame, rules: Rules = TRIP_RULES) -> DataFrame:
    """Compute the reject rate per delivery and vendor, and check it against the run-level thresholds."""
    return _count_outcomes(df, rules, "source_file", "vendorid").selectExpr(
        "*",
        f"{REJECT_RATE_LIGHT.status('invalid_rate_pct')} AS status",
        f"invalid_rate_pct > {double(REJECT_RATE_LIGHT.red)} AS alert",
    )


def compute_rule_overlap(df: DataFrame, rules: Rules = TRIP_RULES) -> DataFrame:
    """Count rejected rows per combination of failed rules, since ``dq_fail_reason`` only records the first failure."""
    failure_flags = [
        expr(f"({rule.condition}) IS FALSE AS broke_{index}")
        for index, rule in enumerate(rules)
    ]
    reasons = ", ".join(
        f"IF(broke_{index}, {literal(rule.reason)}, NULL)"
        for index, rule in enumerate(rules)
    )
    combinations = (
        df.filter(f"NOT {meets_all_rules(rules)}").groupBy(*failure_flags).count()
    )
    return combinations.selectExpr(
        f"concat_ws('+', {reasons}) AS reasons",
        f"size(array_compact(array({reasons}))) AS rule_count",
        "count AS row_count",
    )


def compute_daily_reject_rates(df: DataFrame, rules: Rules = TRIP_RULES) -> DataFrame:
    """Count rejected rows per pickup date and reason, with their percentage of that day's total rows."""
    outcome_counts = df.groupBy(
        expr(PICKUP_DATE), expr(f"{fail_reason(rules)} AS dq_fail_reason")
    ).agg(
        expr("count(*) AS records"),
        expr(f"count_if({meets_all_rules(rules)}) AS valid"),
    )
    with_daily_totals = outcome_counts.selectExpr(
        "pickup_date",
        "dq_fail_reason",
        "records AS invalid_records",
        "sum(valid) OVER (PARTITION BY pickup_date) AS valid_records",
        "sum(records) OVER (PARTITION BY pickup_date) AS day_records",
    )
    return with_daily_totals.filter("dq_fail_reason IS NOT NULL").selectExpr(
        "*", f"{percent('invalid_records', 'day_records')} AS invalid_rate_pct"
    )


def compute_delivery_lateness(df: DataFrame, manifest: DataFrame) -> DataFrame:
    """Compute each delivery's out-of-period row counts and its lag in days from pickup to landing.

    Includes deliveries in ``manifest`` that have no rows, and deliveries that have rows but no manifest entry.
    """
    daily_counts = df.groupBy("source_file", expr(PICKUP_DATE)).agg(
        expr("count(*) AS trips")
    )
    lags = daily_counts.join(manifest, "source_file", "full").selectExpr(
        "*", "datediff(landed_at, pickup_date) AS lag"
    )
    delivery_stats = lags.groupBy("source_file").agg(
        expr("coalesce(sum(trips), 0) AS row_count"),
        expr(
            "coalesce(sum(trips) FILTER (WHERE pickup_date IS NULL), 0) AS undated_rows"
        ),
        expr(
            "sum(nvl2(landed_at, IF(pickup_date < period_start, trips, 0), NULL)) AS before_period_rows"
        ),
        expr(
            "sum(nvl2(landed_at, IF(pickup_date > period_end, trips, 0), NULL)) AS after_period_rows"
        ),
        expr("max(lag) AS max_lag_days"),
    )
    medians = compute_weighted_medians(
        lags, ["source_file"], "lag", "trips", "median"
    ).selectExpr("source_file AS delivery", "median")
    return delivery_stats.join(medians, expr("source_file <=> delivery")).selectExpr(
        "* EXCEPT (max_lag_days, delivery, median)",
        "median AS median_lag_days",
        "max_lag_days",
    )


def profile_columns(df: DataFrame, key: str = "source_file") -> DataFrame:
    """Compute null counts and exact distinct counts for every non-key column, grouped by ``key``.

    Numeric columns also get their finite minimum and maximum and a count of negative values.

    Columns of the same type are unpivoted together and counted per value. The shuffle key includes the value, which
    avoids skew from large deliveries. Values keep their original type, so casting never merges distinct values.
    """
    cols_by_type: dict[DataType, list[str]] = {}
    for field in df.drop(key).schema:
        cols_by_type.setdefault(field.dataType, []).append(field.name)
    return reduce(
        DataFrame.union,
        (
            _profile_columns_of_type(df, key, cols, dtype)
            for dtype, cols in cols_by_type.items()
        ),
    )


def _profile_columns_of_type(
    df: DataFrame, key: str, cols: list[str], dtype: DataType
) -> DataFrame:
    stack_args = ", ".join(
        f"{position}, {quote_identifier(name)}"
        for position, name in enumerate(cols, start=1)
    )
    unpivoted = df.selectExpr(
        key, f"stack({len(cols)}, {stack_args}) AS (position, value)"
    )
    is_numeric = isinstance(dtype, NumericType)
    finite_value = (
        f"IF({is_finite('double(value)')}, double(value), NULL)"
        if is_numeric
        else "double(NULL)"
    )
    negative_count = "IF(value < 0, count, 0)" if is_numeric else "bigint(NULL)"
    return (
        unpivoted.groupBy(key, "position", "value")
        .count()
        .groupBy(
            key, expr(f"elt(position, {', '.join(map(literal, cols))}) AS column_name")
        )
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(IF(value IS NULL, count, 0)) AS null_count"),
            expr("count(value) AS distinct_count"),
            expr(f"min({finite_value}) AS min_value"),
            expr(f"max({finite_value}) AS max_value"),
            expr(f"sum({negative_count}) AS negative_count"),
        )
    )
