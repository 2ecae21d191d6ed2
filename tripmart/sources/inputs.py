"""Reads the input tables of an analysis, each stored as a Parquet file or folder in one data directory."""

from collections.abc import Iterable, Sequence

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmart import schemas

INPUT_SCHEMAS = {
    "raw_trips": schemas.RAW_TRIPS,
    "reissued_trips": schemas.RAW_TRIPS,
    "trip_files": schemas.TRIP_FILES,
    "zone_lookup": schemas.ZONES,
    "zone_updates": schemas.ZONE_UPDATES,
    "api_requests": schemas.API_REQUESTS,
    "stage_gauges": schemas.STAGE_GAUGES,
    "metric_scrapes": schemas.METRIC_SCRAPES,
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python rows via Arrow, so reading it needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
