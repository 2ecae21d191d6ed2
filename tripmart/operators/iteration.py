"""Session tuning for iterative algorithms that run many small Spark jobs over aggregated trips."""

import math
import uuid

from pyspark.sql import DataFrame, SparkSession

from tripmart.session import child_session
from tripmart.sources.scratch import checkpoint

ROWS_PER_TASK = 250_000


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind the query plan of ``df`` to ``spark`` so that it runs with that session's settings."""
    view_name = f"handover_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def prepare_for_iteration(
    df: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Checkpoint ``df`` and bind it to a session with shuffle partitions sized for it rather than for all trips.

    The session disables adaptive query execution and automatic broadcast joins, which each add a job per iteration,
    and constraint propagation, which is slow on chained joins. Identical stages reuse their compiled code.
    """
    checkpointed = checkpoint(df)
    num_partitions = max(1, math.ceil(checkpointed.count() / rows_per_task))
    settings = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.constraintPropagation.enabled": "false",
        "spark.sql.codegen.useIdInClassName": "false",
    }
    return bind_to_session(
        checkpointed, child_session(df.sparkSession, settings)
    ).coalesce(num_partitions)
