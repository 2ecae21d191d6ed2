"""Reconciliation of row counts and revenue across the stored layers, to account for every Bronze row."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmart.operators.audits import PICKUP_DATE


def _combine_layer_metrics(key: str, *layer_metrics: DataFrame) -> DataFrame:
    """Combine the layers' metrics into one row per ``key``, including a null key. Missing metrics default to 0."""
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        layer_metrics,
    )
    sum_exprs = [
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in combined_df.columns
        if name != key
    ]
    return combined_df.groupBy(key).agg(*sum_exprs)


def _aggregate_layers(
    key: str, bronze: DataFrame, silver: DataFrame, quarantine: DataFrame
) -> list[DataFrame]:
    return [
        bronze.groupBy(key).agg(expr("count(*) AS bronze_rows")),
        silver.groupBy(key).agg(
            expr("count(*) AS silver_rows"), expr("sum(total_amount) AS silver_revenue")
        ),
        quarantine.groupBy(key).agg(expr("count(*) AS quarantine_rows")),
    ]


def reconcile_by_delivery(
    bronze: DataFrame, silver: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Return each layer's row count and the Silver revenue per ``source_file``."""
    metrics = _combine_layer_metrics(
        "source_file", *_aggregate_layers("source_file", bronze, silver, quarantine)
    )
    return metrics.select(
        "source_file", "bronze_rows", "silver_rows", "quarantine_rows", "silver_revenue"
    )


def reconcile_by_pickup_date(
    bronze: DataFrame, silver: DataFrame, quarantine: DataFrame, daily_mart: DataFrame
) -> DataFrame:
    """Compare counts across the layers and the daily mart per pickup date, and report the rows dropped between them.

    ``vanished_rows`` were neither valid nor rejected; ``unzoned_trips`` are valid but have no pickup zone name.
    """
    bronze = bronze.selectExpr(PICKUP_DATE)
    quarantine = quarantine.selectExpr(PICKUP_DATE)
    mart = daily_mart.selectExpr(
        "pickup_date", "total_trips AS mart_trips", "total_revenue AS mart_revenue"
    )
    return _combine_layer_metrics(
        "pickup_date",
        *_aggregate_layers("pickup_date", bronze, silver, quarantine),
        mart,
    ).selectExpr(
        "pickup_date",
        "bronze_rows",
        "silver_rows",
        "quarantine_rows",
        "bronze_rows - silver_rows - quarantine_rows AS vanished_rows",
        "mart_trips",
        "silver_rows - mart_trips AS unzoned_trips",
        "silver_revenue",
        "mart_revenue",
    )


def count_outcomes_by_delivery(silver: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Count rows per source file and outcome ('valid' or the failure reason). ``zoned_rows`` have both zone names."""
    valid_counts = silver.groupBy("source_file").agg(
        expr("'valid' AS outcome"),
        expr("count(*) AS row_count"),
        expr("count(pickup_zone, dropoff_zone) AS zoned_rows"),
    )
    reject_counts = quarantine.groupBy(
        "source_file", expr("dq_fail_reason AS outcome")
    ).agg(expr("count(*) AS row_count"))
    return valid_counts.unionByName(reject_counts, allowMissingColumns=True)


def count_table_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table."""
    counts = (
        df.selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, counts)
