"""Deduplication of trips, which have no primary key.

Rows are duplicates if all their source columns are equal, with null matching null and NaN matching NaN. Grouping
on the values rather than a hash rules out collisions. The task count scales with the input to bound task size,
and heavily duplicated trips are aggregated before the shuffle to avoid skew.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, expr

from tripmart import schemas
from tripmart.functions.text import is_in
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.trips import collect_source_files
from tripmart.sources.scratch import checkpoint

TRIP_COLUMNS = schemas.DELIVERED_TRIPS.names
TRIPS_PER_TASK = 400_000
HASH_BUCKETS = 2**14


def estimate_num_partitions(spark: SparkSession, trips: int) -> int:
    """Return a partition count for ``trips`` full rows that uses the whole cluster and fits each task in memory."""
    return max(math.ceil(trips / TRIPS_PER_TASK), spark.sparkContext.defaultParallelism)


def merge_duplicates(df: DataFrame, keys: Sequence[str], *aggregates: str) -> DataFrame:
    """Return one row per distinct value of ``keys`` with its ``aggregates``, optimised for mostly unique rows.

    Map-side aggregation would make each task buffer its whole input for almost no reduction, so rows are
    repartitioned by key first. Only skewed hash buckets, at most a sixteenth of all buckets, are aggregated
    before the shuffle, which prevents a hot key's duplicates from overloading one task.
    """
    bucket_expr = f"pmod(xxhash64({', '.join(keys)}), {HASH_BUCKETS})"
    bucket_sizes = dict(df.groupBy(expr(bucket_expr)).count().collect())
    row_count = sum(bucket_sizes.values())
    skew_threshold = max(100, 16 * row_count / HASH_BUCKETS)
    skewed_buckets = ", ".join(
        str(bucket_id)
        for bucket_id, size in bucket_sizes.items()
        if size > skew_threshold
    )
    is_skewed = f"{bucket_expr} IN ({skewed_buckets})" if skewed_buckets else "false"

    def aggregate_by_keys(subset: DataFrame) -> DataFrame:
        return subset.groupBy(*keys).agg(*map(expr, aggregates))

    unskewed = df.filter(f"NOT ({is_skewed})").repartition(
        estimate_num_partitions(df.sparkSession, row_count), *keys
    )
    return aggregate_by_keys(unskewed).union(aggregate_by_keys(df.filter(is_skewed)))


def deduplicate_trips(raw_trips: DataFrame, trip_files: DataFrame) -> DataFrame:
    """Return each distinct trip with its number of ``copies`` and the ``source_file`` that landed first.

    Source files missing from ``trip_files`` sort last, and ties are broken by ascending file name.
    """
    # Number the source files first: min() uses a hash aggregate on numbers but needs a sort on strings.
    source_files = (
        raw_trips.select("source_file")
        .distinct()
        .join(trip_files, "source_file", "left")
    )
    sorted_files = source_files.orderBy(asc_nulls_last("landed_at"), "source_file")
    numbered_files = checkpoint(
        sorted_files.selectExpr(
            "source_file", "monotonically_increasing_id() AS arrival"
        )
    )
    arrival_lookup = broadcast_if_small(numbered_files)
    trips_with_arrival = raw_trips.join(arrival_lookup, "source_file")
    deduplicated = merge_duplicates(
        trips_with_arrival,
        TRIP_COLUMNS,
        "min(arrival) AS arrival",
        "count(*) AS copies",
    )
    return deduplicated.join(arrival_lookup, "arrival").selectExpr(
        "* EXCEPT (arrival, copies)", "copies"
    )


def union_old_and_reissued(
    raw_trips: DataFrame, reissued_trips: DataFrame
) -> DataFrame:
    """Union the old and new rows of reissued source files, distinguished by an ``is_old`` flag."""
    old = raw_trips.filter(
        is_in("source_file", collect_source_files(reissued_trips))
    ).selectExpr("*", "true AS is_old")
    return old.unionByName(reissued_trips.selectExpr("*", "false AS is_old"))


def diff_reissued_trips(raw_trips: DataFrame, reissued_trips: DataFrame) -> DataFrame:
    """Return the rows of reissued files whose occurrence count changed, with ``old_copies`` and ``new_copies``.

    A corrected trip appears twice: once as a deletion and once as an insertion.
    """
    versions = union_old_and_reissued(raw_trips, reissued_trips)
    count_exprs = (
        "count_if(is_old) AS old_copies",
        "count_if(NOT is_old) AS new_copies",
    )
    return merge_duplicates(
        versions, [*TRIP_COLUMNS, "source_file"], *count_exprs
    ).filter("old_copies != new_copies")
