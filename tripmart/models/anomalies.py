"""Anomaly scoring for raw trips, used to detect meter faults and fraud.

The quality rules only catch impossible values. This model uses valid trips to fit a baseline for each signal
per peer group: trips with the same rate code, pickup borough and dropoff borough. A row's score is the largest
deviation of any signal from its median, scaled by the spread on that side of the median. Medians and
percentiles are used for robustness, because the training data also contains the anomalies being detected.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmart.functions.numbers import double, is_finite
from tripmart.operators import quality
from tripmart.operators.fares import CHARGES
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.trips import with_silver_names, with_time_features
from tripmart.operators.zones import with_borough_codes
from tripmart.sources.scratch import checkpoint


@dataclass(frozen=True)
class Signal:
    """A numeric trip feature, with a minimum spread that applies to low-variance peer groups."""

    name: str
    formula: str
    min_spread: float


SIGNALS = (
    Signal("distance", "log_miles", 0.25),
    Signal("duration", "log_minutes", 0.25),
    Signal("fare", "log_fare", 0.25),
    Signal("speed", "log_miles - log_minutes", 0.15),
    Signal("fare_per_mile", "log_fare - log_miles", 0.15),
    Signal("fare_per_minute", "log_fare - log_minutes", 0.15),
    Signal("tip_share", "tip_amount / (abs(fare_amount) + 5)", 0.1),
    Signal(
        "unexplained_total",
        " - ".join(["total_amount", *(f"nvl({charge}, 0D)" for charge in CHARGES)]),
        1.0,
    ),
    Signal("passengers", "passenger_count", 1.0),
)

# Signals are scaled to steps of min_spread / _STEPS_PER_SPREAD. Histogram bins are about one step wide up to
# _MAX_NARROW_STEPS and then widen in proportion to the value, so that every finite value maps to a bin.
_STEPS_PER_SPREAD = 5
_MAX_NARROW_STEPS = 256

# In a normal distribution, these quantiles are two standard deviations below and above the median.
_LOW_SHARE, _HIGH_SHARE = 0.023, 0.977

_OUTPUT_COLUMNS = (
    "source_file",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "outcome",
)


def _safe_log(column: str) -> str:
    """Return SQL for a signed log transform, which handles the zero and negative values found in rejected rows."""
    return f"signum({column}) * log1p(abs({column}) * 10)"


def with_signals(
    raw_trips: DataFrame, zones: DataFrame, rules: quality.Rules = quality.TRIP_RULES
) -> DataFrame:
    """Return each raw trip with its validation ``outcome``, peer group key (``peers``) and signals scaled to steps."""
    labeled = raw_trips.selectExpr(
        "*", f"coalesce({quality.fail_reason(rules, strict=True)}, 'valid') AS outcome"
    )
    features = with_borough_codes(
        with_time_features(with_silver_names(labeled)), zones
    ).selectExpr(
        "*",
        f"{_safe_log('trip_distance')} AS log_miles",
        f"{_safe_log('trip_duration_minutes')} AS log_minutes",
        f"{_safe_log('fare_amount')} AS log_fare",
    )
    scaled = [
        f"({s.formula}) * {double(_STEPS_PER_SPREAD / s.min_spread)} AS {s.name}"
        for s in SIGNALS
    ]
    return features.selectExpr(
        *_OUTPUT_COLUMNS,
        "xxhash64(rate_code_id, pickup_area, dropoff_area) AS peers",
        *scaled,
    )


def fit_baselines(signals: DataFrame, min_group_size: int = 200) -> DataFrame:
    """Return one row per peer group with each signal's median and lower and upper spreads, fitted on valid trips.

    A single scan builds a histogram per group and signal. Groups with fewer than ``min_group_size`` valid values
    for a signal fall back to the global baseline. Each spread is at least the width of the median's bin.
    """
    stack_args = ", ".join(
        f"{index}, {signal.name}" for index, signal in enumerate(SIGNALS)
    )
    bin_index = f"int(signum(steps) * rint({_MAX_NARROW_STEPS} * ln(1 + abs(steps) / {_MAX_NARROW_STEPS})))"
    bin_midpoint = (
        f"signum(bin) * {_MAX_NARROW_STEPS} * expm1(abs(bin) / {_MAX_NARROW_STEPS})"
    )
    histograms = (
        signals.selectExpr(
            "peers",
            "outcome",
            f"stack({len(SIGNALS)}, {stack_args}) AS (signal, steps)",
        )
        .groupBy(
            "peers",
            "signal",
            expr(
                f"IF(outcome = 'valid' AND {is_finite('steps')}, {bin_index}, NULL) AS bin"
            ),
        )
        .count()
        .selectExpr(
            "explode(array(peers, NULL)) AS peers",
            "signal",
            f"{bin_midpoint} AS step",
            "count",
        )
        .groupBy("peers", "signal", "step")
        .agg(expr("sum(IF(step IS NULL, 0, count)) AS trips"))
    )
    window = "PARTITION BY peers, signal"
    cumulative_share = f"try_divide(sum(trips) OVER ({window} ORDER BY step), sum(trips) OVER ({window})) AS share"
    low, median, high = (
        f"min(IF(share >= {double(q)}, step, NULL))"
        for q in (_LOW_SHARE, 0.5, _HIGH_SHARE)
    )
    min_spreads = f"{_STEPS_PER_SPREAD}, abs({median}) / {_MAX_NARROW_STEPS}"
    below, above = (
        f"greatest(abs({median} - {tail}) / 2, {min_spreads})" for tail in (low, high)
    )
    global_baseline = "max(IF(peers IS NULL, norm, NULL)) OVER (PARTITION BY signal)"
    baselines = (
        histograms.selectExpr("*", cumulative_share)
        .groupBy("peers", "signal")
        .agg(
            expr(
                f"struct({median} AS median, {below} AS below, {above} AS above) AS norm"
            ),
            expr("sum(trips) AS n"),
        )
        .selectExpr(
            "peers",
            "signal",
            f"IF(n >= {min_group_size}, norm, {global_baseline}) AS norm",
        )
        .filter("peers IS NOT NULL")
    )
    return baselines.groupBy("peers").agg(
        *(
            expr(
                f"max(IF(signal = {index}, double(norm.{stat}), NULL)) AS {signal.name}_{stat}"
            )
            for index, signal in enumerate(SIGNALS)
            for stat in ("median", "below", "above")
        )
    )


def score_signals(
    signals: DataFrame, baselines: DataFrame, threshold: float = 6
) -> DataFrame:
    """Add ``anomaly_score``, the ``top_signal`` that produced it, and ``is_anomaly`` for scores above ``threshold``.

    For a normally distributed signal, the score is in standard deviations. A row whose signals are all null scores 0.
    A NaN or infinite signal is excluded from the score, but it sets ``has_non_finite``, becomes the top signal, and
    always flags the row as an anomaly.
    """
    names = [signal.name for signal in SIGNALS]
    scores = [
        f"greatest(({s} - {s}_median) / {s}_above, ({s}_median - {s}) / {s}_below) AS {s}"
        for s in names
    ]
    finite_scores = ", ".join(f"IF({is_finite(name)}, {name}, NULL)" for name in names)
    non_finite_cases = " ".join(
        f"WHEN NOT {is_finite(name)} THEN '{name}'" for name in names
    )
    top_signal_cases = " ".join(f"WHEN {name} THEN '{name}'" for name in names)
    # This coalesce merges no partitions. It adds a whole-stage codegen boundary, without which the generated method
    # would be too large for the JVM to compile.
    signals = signals.coalesce(2**31 - 1)
    return (
        signals.join(broadcast_if_small(baselines), "peers", "left")
        .selectExpr(*_OUTPUT_COLUMNS, *scores)
        .selectExpr(
            "*",
            f"greatest(0D, {finite_scores}) AS highest",
            f"CASE {non_finite_cases} END AS broken",
        )
        .selectExpr(
            *_OUTPUT_COLUMNS,
            "highest AS anomaly_score",
            f"coalesce(broken, IF(highest > 0, CASE highest {top_signal_cases} END, NULL)) AS top_signal",
            "broken IS NOT NULL AS has_non_finite",
            f"broken IS NOT NULL OR highest > {double(threshold)} AS is_anomaly",
        )
    )


def compute_anomaly_scores(
    raw_trips: DataFrame, zones: DataFrame, rules: quality.Rules = quality.TRIP_RULES
) -> DataFrame:
    """Fit baselines on the valid rows and score all rows. Only the histograms are shuffled."""
    signals = with_signals(raw_trips, zones, rules)
    return score_signals(signals, checkpoint(fit_baselines(signals)))
