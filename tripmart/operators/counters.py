"""Request rates and latency quantiles from cumulative counters, handling counter resets and missed scrapes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmart.functions import clock
from tripmart.functions.numbers import double, is_finite
from tripmart.operators.requests import QUANTILES

# Names of the counter metrics exposed by the API processes.
REQUEST_COUNTER = "http_requests_total"
LATENCY_BUCKETS = "http_request_duration_seconds_bucket"


def _counter_increase(previous: str, current: str) -> str:
    """Return SQL for a counter's increase, treating a decrease as a reset to zero. Null without a previous sample."""
    return f"IF({current} < {previous}, {current}, {current} - {previous})"


def compute_counter_increases(
    samples: DataFrame, series_keys: Sequence[str], period_seconds: int
) -> DataFrame:
    """Compute each counter's increase per clock-aligned ``period``; null if it holds only the counter's first sample.

    Samples are deduplicated on ``ts``, keeping the maximum value. Deltas are computed within each period
    first, then across period boundaries. The window over a whole series therefore processes only one row
    per period, regardless of the scrape frequency.
    """
    keys_sql = ", ".join(series_keys)
    period_window = f"OVER (PARTITION BY {keys_sql}, period ORDER BY ts)"
    periods = (
        samples.filter(is_finite("value"))
        .groupBy(*series_keys, "ts")
        .agg(expr("max(value) AS value"))
        .selectExpr("*", f"{clock.period_number('ts', period_seconds)} AS period")
        .selectExpr(
            "*",
            f"lag(value) {period_window} AS previous",
            f"lead(value) {period_window} AS following",
        )
        .groupBy(*series_keys, "period")
        .agg(
            expr(f"sum({_counter_increase('previous', 'value')}) AS inside"),
            expr("max(IF(previous IS NULL, value, NULL)) AS opening"),
            expr("max(IF(following IS NULL, value, NULL)) AS closing"),
        )
    )
    lagged = periods.selectExpr(
        "*", f"lag(closing) OVER (PARTITION BY {keys_sql} ORDER BY period) AS previous"
    )
    boundary_delta = _counter_increase("previous", "opening")
    return lagged.selectExpr(
        *series_keys,
        "period",
        f"coalesce(inside + {boundary_delta}, inside, {boundary_delta}) AS increase",
    )


def request_rate(scrapes: DataFrame) -> DataFrame:
    """Compute request counts and per-second rates by clock minute, method, handler and status across processes."""
    label_cols = ("method", "handler", "status_code")
    minute_counts = (
        compute_counter_increases(
            scrapes.filter(f"metric = '{REQUEST_COUNTER}'"),
            ["target_id", *label_cols],
            60,
        )
        .filter("increase IS NOT NULL")
        .groupBy("period", *label_cols)
        .agg(expr("sum(increase) AS requests"))
    )
    return minute_counts.selectExpr(
        f"{clock.from_epoch_seconds('period * 60')} AS minute_start",
        *label_cols,
        "requests",
        "requests / 60 AS requests_per_second",
    )


def latency_quantiles(scrapes: DataFrame, window_seconds: int = 300) -> DataFrame:
    """Estimate each handler's p50 and p95 latency per clock-aligned window from the histograms of all processes.

    A quantile is interpolated linearly within the first bucket whose cumulative count reaches its rank. If that
    is the ``+Inf`` bucket, the highest finite bound is returned.
    """
    samples = (
        scrapes.filter(f"metric = '{LATENCY_BUCKETS}'")
        .selectExpr("*", "try_cast(le AS DOUBLE) AS bound")
        .filter(f"le = '+Inf' OR {is_finite('bound')}")
    )
    histogram_partition = "PARTITION BY period, handler"
    buckets = (
        compute_counter_increases(
            samples, ["target_id", "method", "handler", "bound"], window_seconds
        )
        .filter("increase IS NOT NULL")
        .groupBy("period", "handler", "bound")
        .agg(expr("sum(increase) AS reached"))
        .selectExpr(
            "*",
            f"lag(bound, 1, 0D) OVER ({histogram_partition} ORDER BY bound) AS lower_bound",
            f"lag(reached, 1, 0D) OVER ({histogram_partition} ORDER BY bound) AS below",
            f"max(IF({is_finite('bound')}, NULL, reached)) OVER ({histogram_partition}) AS requests",
        )
    )
    window_quantiles = (
        buckets.filter("requests > 0")
        .groupBy("period", "handler", "requests")
        .agg(
            *(
                expr(f"{_bucket_quantile(quantile)} AS {name}")
                for name, quantile in QUANTILES.items()
            )
        )
    )
    window_end = clock.from_epoch_seconds(f"(period + 1) * {window_seconds}")
    return window_quantiles.selectExpr(
        f"{window_end} AS window_end", "* EXCEPT (period)"
    )


def _bucket_quantile(quantile: float) -> str:
    rank = f"{double(quantile)} * requests"
    interpolated = f"lower_bound + try_divide((bound - lower_bound) * ({rank} - below), reached - below)"
    return f"min_by(IF({is_finite('bound')}, {interpolated}, lower_bound), bound) FILTER (WHERE reached >= {rank})"
