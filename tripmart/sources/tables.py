"""File-based tables with schema-validated appends and idempotent partition writes.

A table is a plain Parquet or ORC directory that any engine can read. Metadata files are stored next to the data:
``_schema.json``, which keeps an empty table readable and is used to validate appends, and one completion marker
under ``_finished/`` for each fully written batch. An overwrite resets both.
"""

import json
import logging
import uuid
from collections.abc import Collection, Iterable
from contextlib import nullcontext
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from tripmart.functions.text import is_in
from tripmart.schemas import SchemaError
from tripmart.session import unsorted_writes
from tripmart.sources import files, scratch
from tripmart.sources.inputs import create_dataframe

log = logging.getLogger(__name__)

WRITE_MODES = ("overwrite", "append")
TABLE_FORMATS = ("parquet", "orc")

# The partition name that Spark uses for null and empty values.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class MissingTableError(FileNotFoundError):
    """Raised when a table was never written or its write did not complete."""


def check_mode(mode: str) -> None:
    """Raise ``ValueError`` unless ``mode`` is a supported write mode."""
    if mode not in WRITE_MODES:
        raise ValueError(f"write mode must be one of {WRITE_MODES}, not {mode!r}")


def _parse_partition_value(partition_folder: str) -> str:
    return unquote(partition_folder.partition("=")[2])


@dataclass(frozen=True)
class Table:
    """A table stored at ``path``. Every write method returns the number of rows written.

    With ``max_file_rows``, input already sorted by partition keeps its row order when it is split into files.
    """

    spark: SparkSession
    path: str
    partition_by: tuple[str, ...] = ()
    table_format: str = "parquet"
    max_file_rows: int | None = None

    def __post_init__(self) -> None:
        if self.table_format not in TABLE_FORMATS:
            raise ValueError(
                f"table format must be one of {TABLE_FORMATS}, not {self.table_format!r}"
            )

    @property
    def _reader(self) -> DataFrameReader:
        return self.spark.read.format(self.table_format)

    @property
    def _schema_file(self) -> str:
        return f"{self.path}/_schema.json"

    def exists(self) -> bool:
        """Return whether the table has a stored schema or a success marker."""
        return bool(files.read_text(self.spark, self._schema_file)) or files.exists(
            self.spark, f"{self.path}/_SUCCESS"
        )

    def schema(self) -> StructType:
        """Return the stored schema, or infer it from the data files if another Spark job wrote the table."""
        schema_json = files.read_text(self.spark, self._schema_file)
        if schema_json:
            return StructType.fromJson(json.loads(schema_json))
        if not self.exists():
            raise MissingTableError(f"no finished table at {self.path}")
        return self._reader.load(files.escape_glob(self.path)).schema

    def declare(self, schema: StructType) -> None:
        """Set the table's schema. Columns missing from a data file are read as null."""
        files.write_text(self.spark, self._schema_file, schema.toNullable().json())

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty, readable table if none exists."""
        if not self.exists():
            self.declare(schema)

    def read(self) -> DataFrame:
        """Read the whole table."""
        schema = self.schema()
        return self._reader.schema(schema).load(files.escape_glob(self.path)).to(schema)

    def read_partitions(self, values: Iterable[int | str]) -> DataFrame:
        """Read rows whose first partition column is in ``values``, without listing files in other partitions."""
        schema = self.schema()
        requested = set(map(str, values))
        names = [
            name
            for name in files.glob_paths(self.spark, self.path, "*=*")
            if _parse_partition_value(name) in requested
        ]
        if not names:
            return create_dataframe(self.spark, [], schema)
        partition_paths = [files.escape_glob(f"{self.path}/{name}") for name in names]
        return (
            self._reader.schema(schema)
            .option("basePath", self.path)
            .load(partition_paths)
            .to(schema)
        )

    def read_batches(self, batch_ids: Collection[str]) -> DataFrame:
        """Read the given batches. For a table written by batch jobs, only their partitions are listed."""
        if self._is_streamed():
            return self.read().filter(is_in("batch_id", batch_ids))
        return self.read_partitions(batch_ids)

    def partitions(self) -> set[tuple[str, ...]]:
        """Return the values of every stored partition as strings, without reading any data."""
        pattern = "/".join(f"{column}=*" for column in self.partition_by)
        return {
            tuple(map(_parse_partition_value, folder.split("/")))
            for folder in files.glob_paths(self.spark, self.path, pattern)
        }

    def batches(self) -> set[str]:
        """Return the ids of batches with data, finished or not, if the table is partitioned by ``batch_id``."""
        return {
            _parse_partition_value(name)
            for name in files.glob_paths(self.spark, self.path, "batch_id=*")
        }

    def read_finished(self) -> DataFrame:
        """Read the table, excluding batches whose write did not complete."""
        unfinished_batches = self.batches() - self.finished()
        if not unfinished_batches or not files.exists(self.spark, self._schema_file):
            return self.read()
        log.warning(
            "leaving out unfinished batches of %s: %s",
            self.path,
            sorted(unfinished_batches),
        )
        return self.read().filter(f"NOT {is_in('batch_id', unfinished_batches)}")

    def finished(self, step: str = "written") -> set[str]:
        """Return the ids of batches that have a completion marker for ``step``."""
        return {
            unquote(name)
            for name in files.glob_paths(self.spark, self._marker_folder(step), "*")
        }

    def mark_finished(self, batch_ids: Iterable[str], step: str = "written") -> None:
        """Mark ``step`` as complete for the given batches."""
        folder = self._marker_folder(step)
        for batch_id in batch_ids:
            files.write_text(self.spark, f"{folder}/{quote(batch_id, safe='')}", "")

    def steps(self) -> set[str]:
        """Return the steps that have completion markers in any generation of the table."""
        marker_paths = files.glob_paths(self.spark, f"{self.path}/_finished", "*/*")
        return {path.partition("/")[0].partition("-")[0] for path in marker_paths}

    def _marker_folder(self, step: str) -> str:
        """Return the marker folder for ``step`` in the current generation. An overwrite starts a new generation."""
        return f"{self.path}/_finished/{step}{files.read_text(self.spark, self._generation_file)}"

    @property
    def _generation_file(self) -> str:
        return f"{self.path}/_finished/generation"

    def write(self, df: DataFrame, mode: str) -> int:
        """Dispatch to ``overwrite`` or ``append`` according to ``mode``."""
        check_mode(mode)
        return self.overwrite(df) if mode == "overwrite" else self.append(df)

    def write_batches(
        self, df: DataFrame, mode: str, batch_ids: Collection[str]
    ) -> int:
        """Write complete batches and mark them finished, removing any partial output from failed attempts."""
        check_mode(mode)
        if mode == "append" and self.exists():
            unfinished_batches = (
                self.batches().intersection(batch_ids) - self.finished()
            )
            self.clear_partitions((batch_id,) for batch_id in unfinished_batches)
            row_count = self.replace_partitions(df)
        else:
            row_count = self.overwrite(df)
        self.mark_finished(batch_ids)
        return row_count

    def evolve_for(self, df: DataFrame) -> DataFrame:
        """Add new columns in ``df`` to the table schema, and return ``df`` with its missing columns set to null."""
        stored_schema = self.schema()
        stored_columns = {name.lower() for name in stored_schema.names}
        if new_fields := [
            field for field in df.schema if field.name.lower() not in stored_columns
        ]:
            self.declare(StructType([*stored_schema, *new_fields]))
        incoming_columns = {name.lower() for name in df.columns}
        missing_fields = [
            field
            for field in stored_schema
            if field.name.lower() not in incoming_columns
        ]
        return df.withColumns(
            {field.name: lit(None).cast(field.dataType) for field in missing_fields}
        )

    def overwrite(self, df: DataFrame) -> int:
        """Replace the table's data and schema, staging all new rows before modifying existing data.

        Unreadable input or a job failure during staging leaves the table unchanged. A directory with non-table
        content is rejected, so a mistyped path can't delete unrelated files.
        """
        self._check_folder()
        if not self.exists():
            return self.recreate(df)
        if self.partition_by and self.has_own_layout() and not self._is_streamed():
            return self._swap_all_partitions(df)
        with scratch.temporary_folder(self.spark, "overwrite") as folder:
            staging_table = Table(df.sparkSession, f"{folder}/rows")
            staging_table.recreate(df)
            return self.recreate(staging_table.read())

    def _swap_all_partitions(self, df: DataFrame) -> int:
        observation = Observation()
        values_sql = ", ".join(
            f"coalesce(nullif(string({name}), ''), '{_HIVE_DEFAULT_PARTITION}')"
            for name in self.partition_by
        )
        observed_df = df.observe(
            observation, expr(f"collect_set(array({values_sql})) AS partitions")
        )
        row_count = self._save(
            observed_df, "overwrite", partitionOverwriteMode="dynamic"
        )
        files.write_text(self.spark, self._generation_file, f"-{uuid.uuid4().hex}")
        self.declare(df.schema)
        new_partitions = set(map(tuple, observation.get["partitions"]))
        top_level_values = {partition[0] for partition in new_partitions}
        self.clear_partitions(
            {
                stale if stale[0] in top_level_values else stale[:1]
                for stale in self.partitions() - new_partitions
            }
        )
        return row_count

    def _check_folder(self) -> None:
        for name in files.glob_paths(self.spark, self.path, "*"):
            if not name.startswith(("_", ".", "part-")) and "=" not in name:
                raise FileExistsError(
                    f"{self.path} holds '{name}', which is not part of a table"
                )

    def recreate(self, df: DataFrame) -> int:
        """Overwrite without staging. Existing data is deleted first, so ``df`` must not read from this table."""
        self._check_folder()
        # Write the success marker last, so that an interruption can't leave a finished table without its schema.
        options = {
            "partitionOverwriteMode": "static",
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        }
        row_count = self._save(df, "overwrite", **options)
        self.declare(df.schema)
        files.write_text(self.spark, f"{self.path}/_SUCCESS", "")
        return row_count

    def append(self, df: DataFrame) -> int:
        """Append rows without deduplicating. A schema mismatch raises before anything is written."""
        if not self.exists():
            return self.overwrite(df)
        return self._save(self._matched(df), "append")

    def replace_partitions(self, df: DataFrame) -> int:
        """Overwrite only the partitions present in ``df``, so that retries are idempotent.

        Spark swaps the partitions in only after all are written, so ``df`` may read from this table.
        """
        if not self.exists():
            return self.overwrite(df)
        return self._save(
            self._matched(df), "overwrite", partitionOverwriteMode="dynamic"
        )

    def replace_contents(
        self, df: DataFrame, partition_scope: set[tuple[str, ...]] | None = None
    ) -> int:
        """Overwrite the partitions present in ``df`` and clear the others, or only those in ``partition_scope``.

        Unlike ``overwrite``, this keeps the table readable and its completion markers valid. ``df`` is evaluated twice.
        """
        new_partitions = (
            df.selectExpr(
                *(f"CAST({column} AS STRING)" for column in self.partition_by)
            )
            .distinct()
            .collect()
        )
        row_count = self.replace_partitions(df)
        stale_partitions = self.partitions() - set(map(tuple, new_partitions))
        self.clear_partitions(
            stale_partitions
            if partition_scope is None
            else stale_partitions & partition_scope
        )
        return row_count

    def clear_partitions(self, partitions: Iterable[tuple[str, ...]]) -> None:
        """Truncate the given partitions. A prefix of the partition values matches all partitions under it."""
        for values in partitions:
            static_values = dict(zip(self.partition_by, values, strict=False))
            reader = self._reader.schema(self._writable_schema()).option(
                "partitionOverwriteMode", "static"
            )
            target_df = reader.load(files.escape_glob(self.path))
            spec = ", ".join(
                f"{column} = :{column}" if column in static_values else column
                for column in self.partition_by
            )
            self.spark.sql(
                f"INSERT OVERWRITE {{target}} PARTITION ({spec}) SELECT * FROM {{nothing}}",
                args=static_values,
                target=target_df,
                nothing=create_dataframe(
                    self.spark, [], target_df.drop(*static_values).schema
                ),
            )

    def _is_streamed(self) -> bool:
        """Return whether the table is written by a streaming file sink, whose log determines the visible files."""
        return files.exists(self.spark, f"{self.path}/_spark_metadata")

    def _writable_schema(self) -> StructType:
        """Return the stored schema, or raise if writing to part of the table would leave it inconsistent."""
        if self._is_streamed():
            raise ValueError(
                f"{self.path} is written by a stream, whose readers would not see this change"
            )
        if not self.has_own_layout():
            layout = f"partitioned by {self.partition_by} in {self.table_format} files"
            raise ValueError(f"{self.path} is not {layout}; overwrite it first")
        return self.schema()

    def has_own_layout(self) -> bool:
        """Return whether stored data has the configured partitioning and format. Checks only the first partition."""
        folder = self.path
        for column in self.partition_by:
            names = files.glob_paths(self.spark, folder, "[!_.]*")
            if not names or not all(name.startswith(f"{column}=") for name in names):
                return not names
            folder = f"{folder}/{names[0]}"
        return all(
            name.endswith(f".{self.table_format}")
            for name in files.glob_paths(self.spark, folder, "[!_.]*")
        )

    def _matched(self, df: DataFrame) -> DataFrame:
        """Return ``df`` in the stored column order, or raise a ``SchemaError`` naming the mismatched column."""
        schema = self._writable_schema()
        stored_types = {
            field.name.lower(): field.dataType.simpleString() for field in schema
        }
        incoming_types = {name.lower(): dtype for name, dtype in df.dtypes}
        for name in stored_types | incoming_types:
            if name not in stored_types:
                raise SchemaError(f"{self.path}: column '{name}' is not in the table")
            if name not in incoming_types:
                raise SchemaError(
                    f"{self.path}: column '{name}' is missing from the batch"
                )
            if incoming_types[name] != stored_types[name]:
                raise SchemaError(
                    f"{self.path}: column '{name}' is {incoming_types[name]}, but stored as {stored_types[name]}"
                )
        return df.to(schema)

    def _save(self, df: DataFrame, mode: str, **options: str) -> int:
        observation = Observation()
        writer = (
            df.observe(observation, expr("count(*) AS written"))
            .write.mode(mode)
            .options(**options)
        )
        if self.max_file_rows:
            writer = writer.option("maxRecordsPerFile", self.max_file_rows)
        with nullcontext() if self.max_file_rows else unsorted_writes(df.sparkSession):
            writer.save(
                self.path,
                self.table_format,
                partitionBy=list(self.partition_by) or None,
            )
        return observation.get["written"]
