"""Dry runs that show the impact of a restatement or rule change before it is applied."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmart.functions.numbers import is_finite
from tripmart.operators.duplicates import union_old_and_reissued
from tripmart.operators.quality import TRIP_RULES, Rules, fail_reason, meets_all_rules
from tripmart.operators.trips import prepare_valid_trips


def preview_restatement(
    raw_trips: DataFrame, reissued_trips: DataFrame, rules: Rules = TRIP_RULES
) -> DataFrame:
    """Compare valid trip counts and revenue before and after restatement, per reissued file and pickup date."""
    daily_comparison = (
        prepare_valid_trips(union_old_and_reissued(raw_trips, reissued_trips), rules)
        .groupBy("source_file", "pickup_date")
        .agg(
            expr("count_if(is_old) AS old_trips"),
            expr("count_if(NOT is_old) AS new_trips"),
            expr("sum(IF(is_old, total_amount, 0)) AS old_revenue"),
            expr("sum(IF(is_old, 0, total_amount)) AS new_revenue"),
        )
    )
    return daily_comparison.selectExpr(
        "*", "round(new_revenue - old_revenue, 2) AS revenue_change"
    )


def _outcome(rules: Rules) -> str:
    return f"IF({meets_all_rules(rules)}, 'valid', coalesce({fail_reason(rules)}, 'unclassified'))"


def preview_rule_change(
    raw_trips: DataFrame, current_rules: Rules, proposed_rules: Rules
) -> DataFrame:
    """Count rows and sum finite billed amounts per pair of outcomes under ``current_rules`` and ``proposed_rules``.

    If no row moves out of 'valid' or 'unclassified', replaying Quarantine is enough to apply the change.
    Otherwise Silver must be rebuilt.
    """
    outcomes = (
        expr(f"{_outcome(current_rules)} AS old_outcome"),
        expr(f"{_outcome(proposed_rules)} AS new_outcome"),
    )
    return raw_trips.groupBy(*outcomes).agg(
        expr("count(*) AS row_count"),
        expr(f"sum(IF({is_finite('total_amount')}, total_amount, 0)) AS billed_amount"),
    )
