"""Tests for the physical plan properties that queries need to scale."""

import re

import pytest

from tests import rows
from tests.comparison import assert_same_rows
from tripmart.operators import joins
from tripmart.operators.zones import enrich_with_zones
from tripmart.plans import (
    analytics,
    audits,
    loads,
    marts,
    models,
    monitoring,
    steps,
    upkeep,
)
from tripmart.session import child_session, run_in_parallel


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def plain(spark):
    """Return a session with untruncated plan output, and with AQE and automatic broadcast joins disabled."""
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "10000",
    }
    return child_session(spark, conf)


@pytest.mark.parametrize(
    "query",
    [
        steps.silver_projection,
        audits.route_fare_outliers,
        models.trip_duration_model,
        models.trip_anomaly_scores,
    ],
)
def test_trip_level_queries_do_not_shuffle_trips(plain, small_dir, capsys, query):
    plan = get_query_plan(query(plain, small_dir), capsys)
    assert "BroadcastHashJoin" in plan
    assert not re.search(r"\bExchange |Python", plan)


def test_mart_scan_uses_column_pruning_and_predicate_pushdown(plain, small_dir, capsys):
    plan = get_query_plan(marts.daily_revenue_by_zone(plain, small_dir), capsys)
    assert "GreaterThan(trip_distance,0.0)" in plan
    assert "tip_amount" not in plan and "dolocationid" not in plan


@pytest.mark.parametrize(
    "query",
    [
        marts.route_summary,
        marts.dq_health,
        audits.dq_daily_rates,
        audits.zone_coverage_audit,
        audits.delivery_lateness,
        audits.net_daily_revenue,
        analytics.zone_net_flow,
        analytics.zone_revenue_trend,
        analytics.zone_demand_anomalies,
        analytics.approx_heavy_routes,
        models.fare_model,
        monitoring.stage_run_audit,
        monitoring.error_rate,
        monitoring.scraped_latency_quantiles,
        upkeep.rule_change_impact,
    ],
)
def test_large_input_is_scanned_once_and_aggregated_before_shuffle(
    plain, small_dir, capsys, query
):
    plan_lines = get_query_plan(query(plain, small_dir), capsys).splitlines()
    large_scan_pattern = re.compile(
        r"FileScan.*(raw_trips|api_requests|stage_gauges|metric_scrapes)"
    )
    [scan_index] = [
        i for i, line in enumerate(plan_lines) if large_scan_pattern.search(line)
    ]
    pre_shuffle_plan = "".join(plan_lines[:scan_index]).rpartition("Exchange")[2]
    assert "Aggregate" in pre_shuffle_plan
    assert not re.search("CartesianProduct|NestedLoopJoin|Python", "".join(plan_lines))


@pytest.mark.parametrize(
    "query", [marts.top_routes, marts.top_revenue_zone_days, marts.peak_hour]
)
def test_top_n_queries_avoid_global_sort(plain, small_dir, capsys, query):
    plan = get_query_plan(query(plain, small_dir), capsys)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_lookup_over_broadcast_limit_uses_shuffle_join_with_same_result(plain, capsys):
    trips_df = rows.create_valid_trips_df(
        plain, [rows.make_trip(1, 3), rows.make_trip(None, 99)]
    )
    zones_df = rows.zones(plain)
    broadcast_df, shuffle_df = (
        enrich_with_zones(trips_df, joins.broadcast_if_small(zones_df, limit))
        for limit in (6, 5)
    )
    assert "Broadcast" in get_query_plan(
        broadcast_df, capsys
    ) and "Broadcast" not in get_query_plan(shuffle_df, capsys)
    assert_same_rows(broadcast_df, shuffle_df)


def test_table_with_few_oversized_rows_is_not_broadcast(spark):
    assert not joins.fits_broadcast(
        spark.range(100).selectExpr("repeat(string(id), 1000000) AS name")
    )


@pytest.mark.parametrize(
    ("words", "most"), [(joins.BLOOM_FILTER_WORDS, 1_000), (200, 1_400), (1, 20_000)]
)
def test_bloom_prefilter_has_no_false_negatives_or_shuffle_even_when_saturated(
    plain, capsys, words, most
):
    filtered_df = joins.bloom_prefilter(
        plain.range(20_000), plain.range(1_000), ["id"], words
    )
    assert (
        filtered_df.filter("id < 1000").count() == 1_000 and filtered_df.count() <= most
    )
    assert (
        "Exchange"
        not in get_query_plan(filtered_df, capsys).partition("Range (0, 20000")[0]
    )


@pytest.mark.parametrize("query", [loads.silver_job, models.zone_profile_clusters])
def test_query_preserves_session_config(spark, odd_dir, query):
    original_conf = spark.conf.getAll
    assert query(spark, odd_dir).sparkSession is spark
    assert spark.conf.getAll == original_conf


def test_parallel_actions_inherit_caller_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert run_in_parallel(
            spark, lambda: sc.getLocalProperty("spark.jobGroup.id"), lambda: 2
        ) == ["nightly", 2]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
