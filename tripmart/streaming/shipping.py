"""Monitors request log shipping lag, since rows that arrive too late are excluded from the API metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions import clock
from tripmart.operators.windows import SlidingWindow
from tripmart.sources.lake import Lake
from tripmart.streaming.increments import INCREMENT_PARTITION_COLUMNS, IncrementalTable
from tripmart.streaming.requests import ALLOWED_LATENESS_SECONDS, is_on_time

_FIVE_MINUTES = SlidingWindow(300, 300)
_COUNT_COLUMNS = ("shipped_rows", "late_rows", "undated_rows")


def _merge_lag_stats(rows: DataFrame) -> DataFrame:
    sum_exprs = (
        expr(f"sum({name}) AS {name}") for name in (*_COUNT_COLUMNS, "lag_seconds")
    )
    return rows.groupBy("window_end").agg(
        *sum_exprs, expr("max(max_lag_seconds) AS max_lag_seconds")
    )


class LogLagStream:
    """Tracks lag and counts of shipped, late and undated rows per five-minute window of ``logged_at``.

    Every row is counted regardless of how late its file arrives, and redelivered rows are not deduplicated.
    """

    def __init__(
        self,
        lake: Lake,
        lateness_seconds: int = ALLOWED_LATENESS_SECONDS,
        max_parts: int = IncrementalTable.max_parts,
    ) -> None:
        self.sums = IncrementalTable(
            lake.table("monitoring", "log_lag", INCREMENT_PARTITION_COLUMNS),
            _merge_lag_stats,
            max_parts,
        )
        self._on_time = is_on_time(lateness_seconds)
        self._progress = lake.progress_folder("log_lag")

    def start(self, log_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Consume the request log stream."""
        lag_expr = clock.seconds_between("ts", "logged_at")
        row_metrics_df = log_df.selectExpr(
            f"{_FIVE_MINUTES.end_of(_FIVE_MINUTES.slot_of('logged_at') + ' + 1')} AS window_end",
            "1L AS shipped_rows",
            f"bigint({self._on_time} IS FALSE) AS late_rows",
            "bigint(ts IS NULL) AS undated_rows",
            f"double({lag_expr}) AS lag_seconds",
            f"{lag_expr} AS max_lag_seconds",
        )
        return self.sums.start(row_metrics_df, self._progress, interval)

    def read(self) -> DataFrame:
        """Return the row counts and lag statistics for every window so far."""
        avg_lag_expr = (
            "try_divide(lag_seconds, shipped_rows - undated_rows) AS avg_lag_seconds"
        )
        return self.sums.read().selectExpr(
            "window_end", *_COUNT_COLUMNS, avg_lag_expr, "max_lag_seconds"
        )
