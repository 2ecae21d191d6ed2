"""Working storage under ``spark.checkpoint.dir``, which every executor can reach and which outlives any of them."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tripmart.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver JVM rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder configured for scratch data.

    It may be unset only in local mode, which falls back to a temporary folder deleted on application exit.
    """
    configured_folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_folder = Path(tempfile.mkdtemp(prefix="tripmart-")).as_uri()
    fs, hadoop_path = files.resolve_hadoop_path(spark, temp_folder)
    fs.deleteOnExit(hadoop_path)
    spark.sparkContext.setCheckpointDir(temp_folder)
    return spark.sparkContext.getCheckpointDir()


def create_temp_folder(spark: SparkSession, label: str) -> str:
    """Create an empty, uniquely named folder that is deleted on application exit."""
    path = f"{get_shared_folder(spark).rstrip('/')}/tripmart-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create an empty, uniquely named folder that is deleted when the context exits."""
    path = create_temp_folder(spark, label)
    try:
        yield path
    finally:
        fs, hadoop_path = files.resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, truncating the lineage."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def materialise(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as Parquet, which is smaller and faster to reread than a checkpoint for large data."""
    path = f"{create_temp_folder(rows.sparkSession, 'rows')}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(files.escape_glob(path))
