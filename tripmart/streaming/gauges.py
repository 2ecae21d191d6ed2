"""Maintains each site's latest gauge values and statuses from pushes that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripmart.operators.gauges import GAUGE_KEYS, latest_health
from tripmart.sources.lake import Lake
from tripmart.streaming.increments import INCREMENT_PARTITION_COLUMNS, IncrementalTable


class StageHealthStream:
    """Writes one row per gauge in each micro-batch, and selects each gauge's latest row on read."""

    def __init__(self, lake: Lake, max_parts: int = IncrementalTable.max_parts) -> None:
        self.gauges = IncrementalTable(
            lake.table("metrics", "stage_health", INCREMENT_PARTITION_COLUMNS),
            latest_health,
            max_parts,
        )
        self._progress = lake.progress_folder("stage_health")

    def start(
        self, gauges_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Consume a stream of gauge pushes."""
        readings_df = gauges_df.selectExpr(
            *GAUGE_KEYS, "ts", "value", "string(NULL) AS status"
        )
        return self.gauges.start(readings_df, self._progress, interval)

    def read(self) -> DataFrame:
        """Return the latest reading and status of each gauge."""
        return self.gauges.read()
