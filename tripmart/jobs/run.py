"""Run metadata and per-stage gauge metrics."""

import logging
import secrets
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tripmart import schemas
from tripmart.operators.trips import with_audit_columns
from tripmart.sources.inputs import create_dataframe
from tripmart.sources.lake import Lake

log = logging.getLogger(__name__)

# A batch id is this prefix followed by six hexadecimal digits.
_BATCH_PREFIX = "batch_%Y%m%d_%H%M%S_"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class Run:
    """A single pipeline run. Rerunning with the same ``batch_id`` resumes the load instead of duplicating it."""

    batch_id: str
    ingested_at: datetime
    site_id: int = 1
    clock: Callable[[], datetime] = utc_now

    @classmethod
    def new(cls) -> "Run":
        """Create a run that starts now, with a batch id like ``batch_20240410_020000_a1b2c3``."""
        now = utc_now()
        return cls(now.strftime(_BATCH_PREFIX) + secrets.token_hex(3), now)

    @classmethod
    def named(cls, batch_id: str) -> "Run":
        """Create a run from ``batch_id``, parsing the ingestion time from the id."""
        return cls(batch_id, datetime.strptime(batch_id[:-6], _BATCH_PREFIX))

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add this run's audit columns to ``df``, which must have a ``source_file`` column."""
        return with_audit_columns(df, self.batch_id, self.ingested_at)

    def gauges(
        self,
        spark: SparkSession,
        job: str,
        recorded_at: datetime,
        metrics: Mapping[str, float],
    ) -> DataFrame:
        """Convert ``metrics`` to a DataFrame with the gauge table's schema."""
        rows = [
            (self.batch_id, self.site_id, recorded_at, job, metric, float(value))
            for metric, value in metrics.items()
        ]
        return create_dataframe(spark, rows, schemas.STAGE_GAUGES).coalesce(1)


@contextmanager
def stage(
    lake: Lake, run: Run, job: str, duration_metric: str
) -> Iterator[dict[str, float]]:
    """Time a stage and, on success, record its duration along with any metrics added to the yielded dict.

    Monitoring must not fail a load, so errors while writing the metrics are only logged.
    """
    metrics: dict[str, float] = {}
    started_at = run.clock()
    yield metrics
    ended_at = run.clock()
    metrics[duration_metric] = (ended_at - started_at).total_seconds()
    log.info("%s finished %s: %s", job, run.batch_id, metrics)
    try:
        lake.stage_gauges.append(run.gauges(lake.spark, job, ended_at, metrics))
    except Exception as error:
        log.warning("could not record the gauges of %s: %s", job, error)
