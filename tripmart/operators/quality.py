"""Data quality rules, and filters that split raw trips into valid and rejected rows.

A rule is a SQL condition, so it evaluates to true, false or null. A row is *valid* if all rules are true and
*rejected* if any is false. Any other row, such as a trip with a null passenger count, is *unclassified*: it is
written to neither Silver nor Quarantine, unless strict validation rejects it.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tripmart.functions.text import literal


@dataclass(frozen=True)
class Rule:
    """A SQL condition on Bronze columns. Rejects with ``reason`` if false, or in strict mode ``null_reason`` if null."""

    reason: str
    condition: str
    null_reason: str = "unclassified"


Rules = Sequence[Rule]

# Validation rules for raw trip records and their failure reasons, in priority order.
TRIP_RULES: Rules = (
    Rule("null_pickup_datetime", "tpep_pickup_datetime IS NOT NULL"),
    Rule("null_dropoff_datetime", "tpep_dropoff_datetime IS NOT NULL"),
    Rule("dropoff_before_pickup", "tpep_dropoff_datetime > tpep_pickup_datetime"),
    Rule("zero_or_negative_distance", "trip_distance > 0", "null_trip_distance"),
    Rule("negative_fare", "fare_amount >= 0", "null_fare_amount"),
    Rule("negative_total_amount", "total_amount >= 0", "null_total_amount"),
    Rule("zero_or_negative_passengers", "passenger_count > 0", "null_passenger_count"),
)


def parse_rules(rules_json: str) -> Rules:
    """Parse rules from a JSON list of objects with ``reason``, ``condition`` and optionally ``null_reason``."""
    return tuple(Rule(**entry) for entry in json.loads(rules_json))


def replace_rule_condition(rules: Rules, reason: str, condition: str) -> Rules:
    """Return a copy of ``rules`` with a new condition for the rule identified by ``reason``."""
    if all(rule.reason != reason for rule in rules):
        raise KeyError(f"no rule has the reason {reason!r}")
    return tuple(
        replace(rule, condition=condition) if rule.reason == reason else rule
        for rule in rules
    )


def meets_all_rules(rules: Rules = TRIP_RULES) -> str:
    """Return a SQL predicate that is true for valid rows, false for rejected rows and null for unclassified rows."""
    return "(" + (" AND ".join(f"({rule.condition})" for rule in rules) or "true") + ")"


def fail_reason(rules: Rules = TRIP_RULES, strict: bool = False) -> str:
    """Return SQL for the first failed rule's reason. Strict mode falls back to the first null rule's ``null_reason``."""
    when_clauses = [
        f"WHEN NOT ({rule.condition}) THEN {literal(rule.reason)}" for rule in rules
    ]
    if strict:
        when_clauses += [
            f"WHEN ({rule.condition}) IS NULL THEN {literal(rule.null_reason)}"
            for rule in rules
        ]
    return (
        f"CASE {' '.join(when_clauses)} END" if when_clauses else "CAST(NULL AS STRING)"
    )


def filter_valid_rows(df: DataFrame, rules: Rules = TRIP_RULES) -> DataFrame:
    """Return the rows that pass every rule."""
    return df.filter(meets_all_rules(rules))


def rejected_rows(
    df: DataFrame, rules: Rules = TRIP_RULES, strict: bool = False
) -> DataFrame:
    """Return rejected rows with ``dq_fail_reason``. Strict mode includes unclassified rows, so that none are lost."""
    is_rejected = (
        f"{meets_all_rules(rules)} IS NOT TRUE"
        if strict
        else f"NOT {meets_all_rules(rules)}"
    )
    return df.filter(is_rejected).selectExpr(
        "*", f"{fail_reason(rules, strict)} AS dq_fail_reason"
    )
