"""Monitoring queries for the daily pipeline runs and the reporting API."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import counters, gauges, requests
from tripmart.plans.sql import BREACH_CTES, request_window_ctes
from tripmart.sources.inputs import read_input
from tripmart.sources.scratch import materialise


def stage_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row counts, durations and reject rate per site and stage, with a red/yellow/green status."""
    return gauges.latest_health(read_input(spark, data_dir, "stage_gauges"))


STAGE_HEALTH_SQL = """
SELECT site_id, job, metric, ts, value,
       CASE metric WHEN 'silver_invalid_rate_pct' THEN if(value >= 10, 'red', if(value >= 5, 'yellow', 'green'))
                   WHEN 'silver_invalid_rows' THEN if(value >= 1000, 'red', 'green') END AS status
FROM stage_gauges WHERE NOT isnan(value)
QUALIFY row_number() OVER (PARTITION BY site_id, job, metric ORDER BY ts DESC, value DESC) = 1
"""


def stage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for runs whose reject rate exceeded 10% or whose Silver stage took over an hour."""
    return gauges.evaluate_alerts(read_input(spark, data_dir, "stage_gauges"))


STAGE_ALERTS_SQL = """
WITH rules(alert, metric, threshold) AS (VALUES
    ('SilverHighDQFailureRate', 'silver_invalid_rate_pct', 10::DOUBLE),
    ('PipelineStageTooSlow', 'silver_duration_seconds', 3600)
)
SELECT site_id, run_id, alert, metric, max(value) AS value, threshold
FROM stage_gauges JOIN rules USING (metric) WHERE value > threshold AND NOT isnan(value) GROUP BY ALL
"""


def stage_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot gauges to one row per run to identify incomplete runs and rows silently dropped in Silver."""
    return gauges.audit_runs(read_input(spark, data_dir, "stage_gauges"))


_LATEST = "first(value ORDER BY ts DESC, value DESC) FILTER (metric = '{}' AND NOT isnan(value))".format

STAGE_RUN_AUDIT_SQL = f"""
WITH runs AS (
    SELECT site_id, run_id, {_LATEST("bronze_rows_written")} AS bronze_rows,
           {_LATEST("silver_valid_rows")} AS valid_rows, {_LATEST("silver_invalid_rows")} AS invalid_rows,
           [{_LATEST("bronze_duration_seconds")}, {_LATEST("silver_duration_seconds")},
            {_LATEST("gold_duration_seconds")}] AS durations
    FROM stage_gauges GROUP BY site_id, run_id
)
SELECT * EXCLUDE (durations), bronze_rows - valid_rows - invalid_rows AS vanished_rows,
       list_count(durations)::INT AS stages_reported, list_sum(durations) AS total_seconds
FROM runs
"""


def request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute requests per second by method, handler and status over a one-minute window sliding every 15 seconds."""
    request_log = read_input(spark, data_dir, "api_requests")
    return requests.request_rate(
        requests.slot_counts(request_log, requests.LAST_MINUTE)
    )


RATES_OF_WINDOWED = """
SELECT window_end, method, handler, status_code, count(*) / 60 AS requests_per_second FROM windowed GROUP BY ALL
"""
REQUEST_RATE_SQL = f"WITH {request_window_ctes(60)} {RATES_OF_WINDOWED}"


def error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5xx error rate per handler over a five-minute sliding window, with a red/yellow/green status."""
    request_log = read_input(spark, data_dir, "api_requests")
    return requests.error_rate(
        requests.slot_counts(request_log, requests.LAST_FIVE_MINUTES)
    )


ERRORS_OF_WINDOWED = """
SELECT window_end, handler, count(*) AS requests, count(*) FILTER (status_code BETWEEN 500 AND 599) AS errors,
       100 * errors / requests AS error_rate_pct,
       CASE WHEN 20 * errors >= requests THEN 'red' WHEN 100 * errors >= requests THEN 'yellow'
            ELSE 'green' END AS status
FROM windowed GROUP BY window_end, handler
"""
ERROR_RATE_SQL = f"WITH {request_window_ctes(300)} {ERRORS_OF_WINDOWED}"


def _load_request_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialise(
        requests.slot_durations(
            read_input(spark, data_dir, "api_requests"), requests.LAST_FIVE_MINUTES
        )
    )


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact p50 and p95 latency per handler over a five-minute sliding window."""
    return requests.latency_quantiles(_load_request_durations(spark, data_dir))


LATENCY_QUANTILES_SQL = f"""
WITH {request_window_ctes(300)}
SELECT window_end, handler, quantile_cont(duration_seconds, 0.5) AS p50, quantile_cont(duration_seconds, 0.95) AS p95
FROM windowed WHERE isfinite(duration_seconds) GROUP BY ALL
"""


def latency_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each evaluation at which a handler's p95 latency has exceeded two seconds for five consecutive minutes."""
    return requests.sustained_breaches(
        requests.latency_breaches(_load_request_durations(spark, data_dir))
    )


LATENCY_ALERT_SQL = f"""
WITH {request_window_ctes(300)}, {BREACH_CTES} FROM breaches WHERE window_end >= breach_start + INTERVAL 5 MINUTE
"""


def scraped_request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute requests per second from scraped cumulative counters, handling counter resets and missed scrapes."""
    return counters.request_rate(read_input(spark, data_dir, "metric_scrapes"))


_INCREASES = """
samples AS (
    SELECT target_id, method, handler, {label} AS label, ts, max(value) AS value
    FROM metric_scrapes WHERE metric = '{metric}' AND isfinite(value) AND ({condition}) GROUP BY ALL
),
increases AS (
    SELECT *, lag(value) OVER (PARTITION BY target_id, method, handler, label ORDER BY ts) AS previous,
           if(value < previous, value, value - previous) AS increase
    FROM samples QUALIFY previous IS NOT NULL
)""".format

SCRAPED_REQUEST_RATE_SQL = f"""
WITH {_INCREASES(metric="http_requests_total", label="status_code", condition="true")}
SELECT date_trunc('minute', ts) AS minute_start, method, handler, label AS status_code, sum(increase) AS requests,
       sum(increase) / 60 AS requests_per_second
FROM increases GROUP BY ALL
"""


def scraped_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50 and p95 latency from scraped histogram buckets, aggregated across servers."""
    return counters.latency_quantiles(read_input(spark, data_dir, "metric_scrapes"))


_BUCKET_INCREASES = _INCREASES(
    metric="http_request_duration_seconds_bucket",
    label="try_cast(le AS DOUBLE)",
    condition="le = '+Inf' OR isfinite(try_cast(le AS DOUBLE))",
)
_BUCKET_QUANTILE = """
first(if(isinf(b), a, a + (b - a) * ({0} * requests - d) / (c - d)) ORDER BY b) FILTER (c >= {0} * requests)""".format

SCRAPED_LATENCY_QUANTILES_SQL = f"""
WITH {_BUCKET_INCREASES},
sums AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, ts) + INTERVAL 5 MINUTE AS window_end, handler, label AS b, sum(increase) AS c
    FROM increases GROUP BY ALL
),
buckets AS (
    SELECT *, lag(b, 1, 0) OVER bounds AS a, lag(c, 1, 0) OVER bounds AS d,
           max(if(isinf(b), c, NULL)) OVER (PARTITION BY window_end, handler) AS requests
    FROM sums WINDOW bounds AS (PARTITION BY window_end, handler ORDER BY b)
)
SELECT window_end, handler, requests, {_BUCKET_QUANTILE(0.5)} AS p50, {_BUCKET_QUANTILE(0.95)} AS p95
FROM buckets WHERE requests > 0 GROUP BY window_end, handler, requests
"""
