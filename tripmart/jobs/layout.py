"""Jobs that change storage layout without changing data: table format migration and sorted Silver compaction."""

from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import broadcast, expr

from tripmart.functions.text import quote_identifier
from tripmart.operators.joins import broadcast_if_small
from tripmart.session import run_in_parallel
from tripmart.sources import files
from tripmart.sources.lake import Lake
from tripmart.sources.scratch import materialise
from tripmart.sources.tables import Table

RANGE_BUCKET_COLUMNS = ("pickup_month", "stretch")

_FILES_PER_RANGE_BUCKET = 8
_ROW_HASHES = {"_migration_xxhash64": "xxhash64", "_migration_hash": "hash"}


def _check_paths_disjoint(source: Table, target: Table) -> None:
    first_uri, second_uri = sorted(
        files.to_uri(table.spark, table.path).rstrip("/") + "/"
        for table in (source, target)
    )
    if second_uri.startswith(first_uri):
        raise ValueError(f"{target.path} would overwrite {source.path}")


def _with_row_hashes(df: DataFrame) -> DataFrame:
    """Add the ``_ROW_HASHES`` columns. Spark's hash functions skip nulls, so null positions are hashed too."""
    columns = [quote_identifier(name) for name in df.columns]
    null_positions = ", ".join(
        f"IF({name} IS NULL, {index}, NULL)" for index, name in enumerate(columns)
    )
    hash_args = ", ".join([f"xxhash64({null_positions})", *columns])
    return df.selectExpr(
        "*",
        *(f"{hash_fn}({hash_args}) AS {name}" for name, hash_fn in _ROW_HASHES.items()),
    )


def _checksum_aggregates() -> list[Column]:
    """Return row count and hash sum aggregates, which ignore row order but are sensitive to duplicates and nulls."""
    return [
        expr("count(*) AS rows"),
        *(
            expr(f"sum(CAST({name} AS DECIMAL(28, 0))) AS {name}")
            for name in _ROW_HASHES
        ),
    ]


def _migrate_table(name: str, source: Table, target: Table) -> int:
    source_df = source.read()
    observation = Observation()
    row_count = target.overwrite(
        _with_row_hashes(source_df)
        .observe(observation, *_checksum_aggregates())
        .drop(*_ROW_HASHES)
    )
    target_df = target.read()
    if (
        target_df.dtypes != source_df.dtypes
        or _with_row_hashes(target_df).agg(*_checksum_aggregates()).first().asDict()
        != observation.get
    ):
        raise ValueError(f"{name} differs after its migration to {target.table_format}")
    return row_count


def migrate_lake(source: Lake, target: Lake) -> dict[str, int]:
    """Copy a lake to another root and format, verify each table, and return the row count per table.

    The source is never modified. Its batch commit markers are copied once all tables pass verification, so
    ingestion can resume on the target. No rows are shuffled: tables are compared by sums of row hashes, computed
    for the source during the copy scan and for the target by reading its files back.
    """
    source_tables, target_tables = (
        lake.layer_tables()
        | {"delivery_totals": lake.delivery_totals, "stage_gauges": lake.stage_gauges}
        for lake in (source, target)
    )
    table_names = [
        name
        for name, table in source_tables.items()
        if name in source.layer_tables() or table.exists()
    ]
    for name in table_names:
        _check_paths_disjoint(source_tables[name], target_tables[name])
    if target.bronze_trips.finished() - source.bronze_trips.finished():
        raise ValueError(
            f"{target.root} holds loads of its own, which a migration would overwrite"
        )
    row_counts = run_in_parallel(
        source.spark,
        *(
            partial(_migrate_table, name, source_tables[name], target_tables[name])
            for name in table_names
        ),
    )
    for name in table_names:
        for step in source_tables[name].steps():
            target_tables[name].mark_finished(source_tables[name].finished(step), step)
    return dict(zip(table_names, row_counts, strict=True))


def compact_silver(lake: Lake, destination: str, max_rows: int) -> Table:
    """Overwrite ``destination`` with a copy of Silver, partitioned by ``pickup_month`` and sorted by pickup time.

    Files contain at most ``max_rows`` rows and don't overlap in time, so date range queries can skip most files.
    Each task writes a range bucket spanning several files, which limits small files and spreads a skewed month,
    or even a single skewed timestamp, across tasks. Silver itself is not modified.
    """
    if max_rows < 1:
        raise ValueError("a file must hold at least one row")
    target = Table(
        lake.spark,
        destination,
        RANGE_BUCKET_COLUMNS,
        lake.table_format,
        max_file_rows=max_rows,
    )
    for table in lake.layer_tables().values():
        _check_paths_disjoint(table, target)
    if not target.has_own_layout():
        raise FileExistsError(
            f"{destination} holds something other than a compacted copy"
        )
    trips_df = _with_range_buckets(
        lake.silver_trips.read_finished(), _FILES_PER_RANGE_BUCKET * max_rows
    )
    target.overwrite(
        trips_df.repartition(*RANGE_BUCKET_COLUMNS).sortWithinPartitions(
            *RANGE_BUCKET_COLUMNS, "pickup_datetime"
        )
    )
    return target


def _with_month_and_hour(df: DataFrame) -> DataFrame:
    pickup_date = "date(pickup_datetime)"
    return df.selectExpr(
        "*",
        f"year({pickup_date}) * 100 + month({pickup_date}) AS pickup_month",
        f"coalesce(24L * unix_date({pickup_date}) + hour(pickup_datetime), {2**62}) AS hour_no",
    )


def _compute_hourly_boundaries(trips_df: DataFrame, size: int) -> DataFrame:
    """Return the range bucket boundaries for each hour with pickups.

    ``cuts`` lists the hour's boundaries (null if none), and ``earlier_cuts`` counts those earlier in the month.
    Boundaries come from per-timestamp counts: each is a timestamp and the fraction of its trips before the boundary.
    Timestamps are sorted only for hours that contain a boundary, and there is at most one such hour per bucket.
    """
    timestamp_counts_df = _with_month_and_hour(
        trips_df.groupBy("pickup_datetime").count()
    )
    hourly_counts_df = (
        timestamp_counts_df.groupBy("pickup_month", "hour_no")
        .agg(expr("sum(count) AS trips"))
        .selectExpr(
            "*",
            "sum(trips) OVER (PARTITION BY pickup_month ORDER BY hour_no) - trips AS earlier",
        )
        .selectExpr("*", f"greatest(earlier - 1, 0) div {size} AS earlier_cuts")
    )
    has_boundary = f"(earlier + trips - 1) div {size} > earlier_cuts"
    row_offset = "earlier + sum(count) OVER (PARTITION BY hour_no ORDER BY pickup_datetime) - count AS before"
    first_index = f"(greatest(before, 1) + {size - 1}) div {size}"
    last_index = f"(before + count - 1) div {size}"
    to_boundary = f"number -> struct(pickup_datetime, (number * {size} - before) / count AS share)"
    boundaries_df = (
        timestamp_counts_df.join(
            broadcast(hourly_counts_df.filter(has_boundary)), "hour_no"
        )
        .selectExpr("*", row_offset)
        .filter(f"{first_index} <= {last_index}")
        .groupBy("hour_no", "earlier_cuts")
        .agg(
            expr(
                f"flatten(collect_list(transform(sequence({first_index}, {last_index}), {to_boundary}))) AS cuts"
            )
        )
    )
    unsplit_hours_df = hourly_counts_df.filter(f"NOT ({has_boundary})").select(
        "hour_no", "earlier_cuts"
    )
    return boundaries_df.unionByName(unsplit_hours_df, allowMissingColumns=True)


def _with_range_buckets(trips_df: DataFrame, size: int) -> DataFrame:
    """Add ``pickup_month`` and a per-month range bucket id (``stretch``) covering about ``size`` consecutive trips."""
    boundaries_df = materialise(_compute_hourly_boundaries(trips_df, size))
    trips_df = _with_month_and_hour(trips_df).selectExpr("*", "rand(0) AS share")
    bucket_offset = "IF(cuts IS NULL, 0, size(filter(cuts, cut -> struct(pickup_datetime, share) >= cut)))"
    return trips_df.join(broadcast_if_small(boundaries_df), "hour_no").selectExpr(
        "* EXCEPT (hour_no, share, earlier_cuts, cuts)",
        f"earlier_cuts + {bucket_offset} AS stretch",
    )


def with_file_numbers(compacted_table: Table) -> DataFrame:
    """Read a compacted table and add ``file_no``, the 1-based index of each row's file in pickup time order."""
    trips_df = compacted_table.read().selectExpr("*", "input_file_name() AS file")
    file_ranges_df = trips_df.groupBy("file").agg(
        expr("min(pickup_datetime) AS first"), expr("max(pickup_datetime) AS last")
    )
    file_numbers_df = materialise(
        file_ranges_df.selectExpr(
            "file", "bigint(row_number() OVER (ORDER BY first, last, file)) AS file_no"
        )
    )
    return trips_df.join(broadcast_if_small(file_numbers_df), "file").drop("file")
