"""Test exact window quantiles, latency alerts and scraped counters on synthetic metric samples."""

import random
import statistics
from collections import defaultdict
from datetime import timedelta

import numpy
import pytest

from tests import rows
from tests.comparison import collect_tuples
from tripmart import schemas
from tripmart.operators import counters, gauges
from tripmart.operators.quantiles import compute_weighted_medians
from tripmart.sources.inputs import create_dataframe


def timestamp_after(seconds):
    return rows.MONDAY + timedelta(seconds=seconds)


def test_weighted_medians_match_medians_of_expanded_values(spark):
    rng = random.Random(3)
    keys = [*range(30), None]
    counts = [
        (key, rng.randrange(9), rng.randrange(1, 4))
        for key in keys
        for _ in range(rng.randrange(1, 5))
    ]
    expanded_values = defaultdict(list)
    for key, value, n in counts:
        expanded_values[key] += [value] * n
    counts_df = create_dataframe(
        spark, [*counts, (0, None, 50), (99, None, 2)], "key int, value int, n long"
    )
    medians_df = compute_weighted_medians(
        counts_df, ["key"], "value", "n", "median"
    ).select("key", "median")
    assert dict(collect_tuples(medians_df)) == {
        key: numpy.median(expanded_values[key]) for key in keys
    } | {99: None}


def test_medians_are_exact_within_and_across_buckets(spark):
    rng = random.Random(4)
    groups = {
        "one band": [10**6 + rng.randrange(500) for _ in range(300)],
        "many bands": [
            round(rng.lognormvariate(8, 3)) * rng.choice([-1, 1, 1]) for _ in range(301)
        ],
        "far apart": [-(2**63), -7, 10**12, 2**63 - 1],
        "around zero": [-1, 0, 0, 1, 1, 1],
    }
    counts = [(key, value, 1) for key, values in groups.items() for value in values]
    medians_df = compute_weighted_medians(
        create_dataframe(spark, counts, "key string, cents long, n long"),
        ["key"],
        "cents",
        "n",
        "median",
    )
    assert set(collect_tuples(medians_df)) == {
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    }


def test_request_rate_handles_scrape_gaps_counter_resets_and_duplicate_samples(spark):
    samples = [
        (50, 100.0),
        (65, 110.0),
        (65, 130.0),
        (80, 4.0),
        (95, None),
        (600, 10.0),
        (660, 10.0),
    ]
    scrapes = [
        (
            1,
            timestamp_after(second),
            counters.REQUEST_COUNTER,
            "GET",
            "/a",
            200,
            None,
            value,
        )
        for second, value in samples
    ]
    rates_df = counters.request_rate(
        create_dataframe(spark, scrapes, schemas.METRIC_SCRAPES)
    )
    assert dict(collect_tuples(rates_df.select("minute_start", "requests"))) == {
        timestamp_after(60): 34,
        timestamp_after(600): 6,
        timestamp_after(660): 0,
    }


def test_latency_quantiles_sort_buckets_numerically_and_cap_at_highest_finite_bound(
    spark,
):
    buckets = {"2.5": 20.0, "10.0": 80.0, "+Inf": 100.0}
    scrapes = [
        (
            1,
            timestamp_after(15 * step),
            counters.LATENCY_BUCKETS,
            "GET",
            "/a",
            None,
            bound,
            step * count,
        )
        for bound, count in buckets.items()
        for step in (0, 1)
    ]
    quantiles_df = counters.latency_quantiles(
        create_dataframe(spark, scrapes, schemas.METRIC_SCRAPES)
    )
    assert collect_tuples(quantiles_df) == [(timestamp_after(300), "/a", 100, 6.25, 10)]


def test_supports_multiple_alert_rules_per_metric(spark):
    samples = [
        ("run", 1, rows.MONDAY, "job", "rows", value)
        for value in (5.0, 20.0, float("nan"))
    ]
    rules = [
        gauges.AlertRule("many", "rows", 10),
        gauges.AlertRule("too many", "rows", 20),
    ]
    alerts_df = gauges.evaluate_alerts(
        create_dataframe(spark, samples, schemas.STAGE_GAUGES), rules
    )
    assert collect_tuples(alerts_df) == [(1, "run", "many", "rows", 20, 10)]
