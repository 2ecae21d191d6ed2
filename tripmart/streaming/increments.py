"""Maintains a streaming aggregate as a base snapshot plus increments, without using Spark's state store.

Each micro-batch writes a partial aggregate of its own rows, and these are merged on read. Late data is therefore
never dropped, memory doesn't grow with the number of keys, and a small micro-batch is cheap regardless of table
size. Increments are periodically compacted into a new base snapshot.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripmart.sources.inputs import create_dataframe
from tripmart.sources.tables import Table
from tripmart.streaming.query import check_resumable, start

INCREMENT_PARTITION_COLUMNS = ("base", "micro_batch")


@dataclass(frozen=True)
class IncrementalTable:
    """A merge-on-read table partitioned by ``INCREMENT_PARTITION_COLUMNS``.

    ``base`` is the id of the micro-batch that wrote the base snapshot. ``merge`` is an aggregation that must
    preserve its input columns and give the same result when applied to partial aggregates as to the original rows.
    """

    table: Table
    merge: Callable[[DataFrame], DataFrame]
    max_parts: int = 50

    def start(
        self, stream_df: DataFrame, checkpoint_dir: str, interval: str | None
    ) -> StreamingQuery:
        """Start a query that keeps ``read`` equal to the aggregate of all rows in ``stream_df``."""
        check_resumable(checkpoint_dir, self.table)
        self.table.create_if_missing(
            self._part(
                create_dataframe(stream_df.sparkSession, [], stream_df.schema), 0, 0
            ).schema
        )
        return start(
            stream_df.writeStream.foreachBatch(self.store), checkpoint_dir, interval
        )

    def store(self, df: DataFrame, micro_batch_id: int) -> None:
        """Write one micro-batch. Compacted partitions are cleared only once the compaction can't be replayed."""
        base_ids = [
            int(base_id)
            for base_id, batch_id in self.table.partitions()
            if int(batch_id) < micro_batch_id
        ]
        base_id = max(base_ids, default=micro_batch_id)
        self.table.clear_partitions(
            {(str(old_id),) for old_id in base_ids if old_id < base_id}
        )
        if base_ids.count(base_id) >= self.max_parts:
            existing_df = self.table.read_partitions([base_id]).filter(
                f"micro_batch < {micro_batch_id}"
            )
            df, base_id = (
                df.unionByName(existing_df.drop(*INCREMENT_PARTITION_COLUMNS)),
                micro_batch_id,
            )
        self.table.replace_partitions(self._part(df, base_id, micro_batch_id))

    def read(self) -> DataFrame:
        """Return the aggregate of all rows streamed so far."""
        latest_base_id = max(
            (int(base_id) for base_id, _ in self.table.partitions()), default=0
        )
        return self.merge(
            self.table.read_partitions([latest_base_id]).drop(
                *INCREMENT_PARTITION_COLUMNS
            )
        )

    def _part(self, df: DataFrame, base_id: int, micro_batch_id: int) -> DataFrame:
        return self.merge(df).selectExpr(
            "*", f"{base_id}L AS base", f"{micro_batch_id}L AS micro_batch"
        )
