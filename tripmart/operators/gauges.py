"""Health checks, alerts and audits over the pipeline stages' gauge metrics. Null and NaN readings are ignored."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmart.functions.numbers import StatusThresholds, double
from tripmart.functions.text import literal, is_in


@dataclass(frozen=True)
class AlertRule:
    """A rule that fires when a run reports a ``metric`` value strictly above ``threshold``."""

    alert: str
    metric: str
    threshold: float


# Dashboard status thresholds and alert rules for a daily run.
REJECT_RATE_LIGHT = StatusThresholds(yellow=5, red=10)
GAUGE_LIGHTS = {
    "silver_invalid_rate_pct": REJECT_RATE_LIGHT,
    "silver_invalid_rows": StatusThresholds(red=1000),
}
ALERT_RULES = (
    AlertRule("SilverHighDQFailureRate", "silver_invalid_rate_pct", 10),
    AlertRule("PipelineStageTooSlow", "silver_duration_seconds", 3600),
)

GAUGE_KEYS = ("site_id", "job", "metric")
STAGE_DURATIONS = (
    "bronze_duration_seconds",
    "silver_duration_seconds",
    "gold_duration_seconds",
)

_HAS_READING = "value IS NOT NULL AND NOT isnan(value)"


def latest_health(
    gauges: DataFrame, lights: Mapping[str, StatusThresholds] = GAUGE_LIGHTS
) -> DataFrame:
    """Return the latest reading per site, job and metric, with a status where the metric has thresholds.

    Readings are ordered by ``ts``, with ties going to the highest value, so arrival order doesn't matter and
    ``gauges`` may be a streaming DataFrame.
    """
    latest = (
        gauges.filter(_HAS_READING)
        .groupBy(*GAUGE_KEYS)
        .agg(expr("max(struct(ts, value)) AS push"))
    )
    cases = " ".join(
        f"WHEN {literal(metric)} THEN {thresholds.status('push.value')}"
        for metric, thresholds in lights.items()
    )
    status = f"CASE metric {cases} END" if lights else "string(NULL)"
    return latest.selectExpr(*GAUGE_KEYS, "push.*", f"{status} AS status")


def evaluate_alerts(
    gauges: DataFrame, rules: Sequence[AlertRule] = ALERT_RULES
) -> DataFrame:
    """Return one row per run and triggered rule, with the run's highest reading."""
    if not rules:
        raise ValueError("at least one alert rule is needed")
    rule_structs = ", ".join(
        f"named_struct('alert', {literal(rule.alert)}, 'metric', {literal(rule.metric)}, "
        f"'threshold', {double(rule.threshold)})"
        for rule in rules
    )
    return (
        gauges.filter(
            f"{_HAS_READING} AND {is_in('metric', {rule.metric for rule in rules})}"
        )
        .selectExpr("*", f"explode(array({rule_structs})) AS rule")
        .filter("metric = rule.metric AND value > rule.threshold")
        .groupBy("site_id", "run_id", "rule.alert", "metric", "rule.threshold")
        .agg(expr("max(value) AS value"))
        .selectExpr("* EXCEPT (threshold)", "threshold")
    )


def audit_runs(gauges: DataFrame) -> DataFrame:
    """Return one row per run with its row counts, rows unaccounted for in Silver, and number of reporting stages."""
    readings = gauges.groupBy("site_id", "run_id", "metric").agg(
        expr(f"max_by(value, struct(ts, value)) FILTER (WHERE {_HAS_READING}) AS value")
    )
    is_duration = is_in("metric", STAGE_DURATIONS)
    runs = readings.groupBy("site_id", "run_id").agg(
        expr("max(value) FILTER (WHERE metric = 'bronze_rows_written') AS bronze_rows"),
        expr("max(value) FILTER (WHERE metric = 'silver_valid_rows') AS valid_rows"),
        expr(
            "max(value) FILTER (WHERE metric = 'silver_invalid_rows') AS invalid_rows"
        ),
        expr(f"int(count(value) FILTER (WHERE {is_duration})) AS stages_reported"),
        expr(f"sum(value) FILTER (WHERE {is_duration}) AS total_seconds"),
    )
    return runs.selectExpr(
        "* EXCEPT (stages_reported, total_seconds)",
        "bronze_rows - valid_rows - invalid_rows AS vanished_rows",
        "stages_reported",
        "total_seconds",
    )
