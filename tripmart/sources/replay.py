"""Replays archived tables as deliveries, to run batch and streaming ingestion over historical data."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tripmart.session import unsorted_writes
from tripmart.sources import files, scratch
from tripmart.sources.landing import CSV_FORMAT, ZONE_FILE, Landing


class DeliveryReplay:
    """Stages deliveries and moves them on demand into a dedicated landing folder under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.landing = Landing(spark, f"{folder}/landing")
        self._spark, self._folder = spark, folder
        self._waiting: dict[str, str] = {}
        self._landed: set[str] = set()
        files.make_folder(spark, self.landing.path)

    def add(self, rows: DataFrame, name_column: str = "source_file") -> None:
        """Stage one Parquet delivery per value of ``name_column``, containing the other columns, without a shuffle."""
        staging_path = f"{self._folder}/{uuid.uuid4().hex}"
        with unsorted_writes(self._spark):
            rows.write.partitionBy(name_column).parquet(staging_path)
        for partition in files.glob_paths(
            self._spark, staging_path, f"{name_column}=*"
        ):
            name = unquote(partition.partition("=")[2])
            if "/" in name or not name.endswith(".parquet"):
                raise ValueError(f"{name!r} is not the base name of a Parquet delivery")
            self._waiting[name] = f"{staging_path}/{partition}"

    def land(self, names: Iterable[str] | None = None) -> Landing:
        """Move staged deliveries into the landing folder, optionally filtered by ``names``.

        Each is moved with a single rename and replaces any earlier delivery of the same name.
        """
        for name in sorted(
            self._waiting if names is None else self._waiting.keys() & set(names)
        ):
            source = self._waiting.pop(name)
            target = f"{self.landing.path}/{name}"
            if name in self._landed:
                files.rename(self._spark, target, f"{source}.superseded")
            files.rename(self._spark, source, target)
            self._landed.add(name)
        return self.landing


@contextmanager
def replay(
    rows: DataFrame, name_column: str = "source_file"
) -> Iterator[DeliveryReplay]:
    """Yield a replay with ``rows`` staged as deliveries. Its temporary folder is deleted on exit."""
    with scratch.temporary_folder(rows.sparkSession, "replay") as folder:
        delivery_replay = DeliveryReplay(rows.sparkSession, folder)
        delivery_replay.add(rows, name_column)
        yield delivery_replay


def land_zones(zones_df: DataFrame, landing: Landing) -> None:
    """Write the zone lookup to the landing folder as CSV, with a header and nulls as empty fields."""
    zones_df.write.options(**CSV_FORMAT).csv(f"{landing.path}/{ZONE_FILE}")
