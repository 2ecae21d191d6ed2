"""Helpers for starting streaming queries, and an upsert sink for streaming aggregations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripmart.operators.joins import anti_join
from tripmart.session import setting_changed
from tripmart.sources import files
from tripmart.sources.scratch import checkpoint
from tripmart.sources.tables import Table


def start(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None
) -> StreamingQuery:
    """Start or resume a query triggered every ``interval``. Without one, process the available data and stop."""
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", checkpoint_dir).start()


def check_resumable(checkpoint_dir: str, *tables: Table) -> None:
    """Raise if a table has streamed rows but the checkpoint is missing, since a new query would overwrite them."""
    for table in tables:
        if not files.exists(table.spark, checkpoint_dir) and table.partitions():
            raise FileNotFoundError(
                f"{table.path} holds streamed rows, but there is no progress at {checkpoint_dir}"
            )


def get_affected_partitions(df: DataFrame, partition_expr: str) -> list[int]:
    """Return the distinct partitions in ``df``. ``partition_expr`` yields one or more partition numbers per row."""
    return [row[0] for row in df.selectExpr(partition_expr).distinct().collect()]


class Upsert:
    """Upserts each micro-batch by ``keys``, rewriting only the affected partitions.

    The new partitions are first staged in the checkpoint directory. If the stream stops while they are being
    swapped in, the replayed micro-batch publishes the staged copy instead of reading a partially updated table.
    """

    def __init__(self, table: Table, keys: Sequence[str], checkpoint_dir: str) -> None:
        self._table = table
        self._keys = keys
        self._progress = checkpoint_dir
        self._staged = Table(table.spark, f"{checkpoint_dir}/staged")

    def start(
        self, aggregated_df: DataFrame, state_partitions: int, interval: str | None
    ) -> StreamingQuery:
        """Start a query that keeps the table in sync with a streaming aggregation.

        ``state_partitions`` is fixed on the first start. Every state partition is committed in every
        micro-batch, so choose the number based on the size of the table rather than the input.
        """
        check_resumable(self._progress, self._table)
        self._table.create_if_missing(aggregated_df.schema)
        writer = aggregated_df.writeStream.outputMode("update").foreachBatch(self.store)
        with setting_changed(
            aggregated_df.sparkSession,
            "spark.sql.shuffle.partitions",
            str(state_partitions),
        ):
            return start(writer, self._progress, interval)

    def store(self, updates_df: DataFrame, micro_batch_id: int) -> None:
        """Upsert one micro-batch."""
        updates_df, (partition_column,) = (
            checkpoint(updates_df),
            self._table.partition_by,
        )
        if str(micro_batch_id) not in self._staged.finished():
            existing_df = self._table.read_partitions(
                get_affected_partitions(updates_df, partition_column)
            )
            merged_df = anti_join(existing_df, updates_df, self._keys).unionByName(
                updates_df
            )
            self._staged.recreate(merged_df.hint("rebalance", partition_column))
            self._staged.mark_finished([str(micro_batch_id)])
        self._table.replace_partitions(self._staged.read())
