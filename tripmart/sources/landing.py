"""Reads raw trip deliveries and the zone lookup from the landing folder.

A delivery is a Parquet file or folder named ``*.parquet``. Anything else, such as an incomplete
``*.tmp`` download, is ignored.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmart import schemas
from tripmart.session import run_in_parallel
from tripmart.sources import files
from tripmart.sources.inputs import create_dataframe

ZONE_FILE = "zone_lookup.csv"

# RFC 4180 CSV, preserving leading and trailing whitespace in names.
CSV_FORMAT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

MAX_MICRO_BATCH_BYTES = 256 * 2**30


@dataclass(frozen=True)
class Landing:
    """Batch and streaming reader for the landing folder at ``path``."""

    spark: SparkSession
    path: str

    def deliveries(self) -> list[str]:
        """List completed deliveries by name, sorted by code point. Raise if Spark would skip one for its ``_`` prefix."""
        if not files.exists(self.spark, self.path):
            raise FileNotFoundError(f"there is no landing folder at {self.path}")
        self._check_names()
        return [
            name
            for name in files.glob_paths(self.spark, self.path, "*.parquet")
            if not name.startswith(".")
        ]

    def _check_names(self) -> None:
        if hidden_files := files.glob_paths(self.spark, self.path, "_*.parquet"):
            raise ValueError(
                f"Spark reads no file whose name starts with '_'; rename {hidden_files} in {self.path}"
            )

    def by_schema(self, names: Sequence[str]) -> dict[StructType, list[str]]:
        """Group the named deliveries by the schema in their Parquet footers."""
        groups = defaultdict(list)
        for name, schema in zip(
            names,
            run_in_parallel(
                self.spark, *(partial(self._schema_of, name) for name in names)
            ),
        ):
            groups[schema].append(name)
        return dict(groups)

    def _schema_of(self, name: str) -> StructType:
        reader = self.spark.read.options(mergeSchema="true", recursiveFileLookup="true")
        try:
            return reader.parquet(files.escape_glob(f"{self.path}/{name}")).schema
        except (PySparkException, Py4JJavaError) as error:
            raise schemas.SchemaError(
                f"delivery {name} in {self.path} can't be read as Parquet"
            ) from error

    def check_columns(self, names: Sequence[str], expected_schema: StructType) -> None:
        """Raise a ``SchemaError`` if a named delivery is missing an expected column or has an incompatible type."""
        for schema, group in self.by_schema(names).items():
            schemas.check_columns(
                schema, expected_schema, f"delivery {group[0]} in {self.path}"
            )

    def scan(self, names: Sequence[str], schema: StructType | None = None) -> DataFrame:
        """Read the named deliveries as is, adding ``source_file`` as the last column."""
        reader = self.spark.read.option("recursiveFileLookup", "true")
        if schema is not None:
            reader = reader.schema(schema)
        return self._with_source_file(
            reader.parquet(
                *(files.escape_glob(f"{self.path}/{name}") for name in names)
            )
        )

    def read_trips(self, names: Sequence[str] | None = None) -> DataFrame:
        """Read all deliveries, or the named ones, into one DataFrame of raw trips.

        A missing trip column fails the read with an error naming the delivery and column. Extra columns are
        preserved, and are null for deliveries without them.
        """
        names = self.deliveries() if names is None else names
        if not names:
            return create_dataframe(self.spark, [], schemas.RAW_TRIPS)
        scans, extra_types = [], {}
        for schema, group in self.by_schema(names).items():
            source = f"delivery {group[0]} in {self.path}"
            extra_fields = [
                field
                for field in schema
                if field.name.lower() not in schemas.RAW_TRIPS.names
            ]
            for field in extra_fields:
                if (
                    extra_types.setdefault(field.name.lower(), field.dataType)
                    != field.dataType
                ):
                    raise schemas.SchemaError(
                        f"{source}: column '{field.name}' has another type in an earlier one"
                    )
            scans.append(
                schemas.conform_to_schema(
                    self.scan(group, schema),
                    StructType([*schemas.RAW_TRIPS, *extra_fields]),
                    source,
                )
            )
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), scans
        )

    def stream(
        self, schema: StructType, max_batch_bytes: int = MAX_MICRO_BATCH_BYTES
    ) -> DataFrame:
        """Read the deliveries as a stream, processing any backlog in micro-batches of bounded size.

        Adds a ``source_file`` column unless the schema already has one.
        """
        self._check_names()
        reader = self.spark.readStream.schema(schema).options(
            recursiveFileLookup="true",
            maxBytesPerTrigger=max_batch_bytes,
            # By default Spark skips files over a week older than the newest, which could drop a copied late delivery.
            maxFileAge="36500d",
        )
        df = reader.parquet(f"{files.escape_glob(self.path)}/*.parquet")
        return df if "source_file" in schema.names else self._with_source_file(df)

    def read_zones(self, name: str = ZONE_FILE) -> DataFrame:
        """Read the zone lookup CSV and add ``source_file``. Columns are matched by header, in any order and case.

        IDs must be integers. Names remain strings even if they all look numeric; empty names become null.
        """
        path = f"{self.path}/{name}"
        header_schema = (
            self.spark.read.options(**CSV_FORMAT)
            .csv(files.escape_glob(path), multiLine=False)
            .schema
        )
        for column in schemas.ZONES.names:
            if column not in map(str.lower, header_schema.names):
                raise schemas.SchemaError(f"{path}: column '{column}' is missing")
        raw_df = self.spark.read.options(**CSV_FORMAT).csv(
            files.escape_glob(path), header_schema, mode="FAILFAST"
        )
        name_exprs = [
            f"nullif({column}, '') AS {column}" for column in schemas.ZONES.names[1:]
        ]
        location_id_expr = (
            "coalesce(try_cast(locationid AS BIGINT), "
            "raise_error(concat('zone lookup has no whole number as locationid: ', coalesce(locationid, 'null'))))"
        )
        return self._with_source_file(raw_df).selectExpr(
            f"{location_id_expr} AS locationid", *name_exprs, "source_file"
        )

    def _with_source_file(self, df: DataFrame) -> DataFrame:
        """Add ``source_file``, the name of the top-level file or folder that each row was read from."""
        prefix_length = len(files.to_uri(self.spark, self.path).rstrip("/")) + 1
        encoded_name = f"substring_index(substring(_metadata.file_path, {prefix_length + 1}), '/', 1)"
        # Paths are URL-encoded, but a plus sign is literal and must not be decoded as a space.
        decoded_name = f"IF(contains({encoded_name}, '%'), url_decode(replace({encoded_name}, '+', '%2B')), {encoded_name})"
        return df.selectExpr("*", f"{decoded_name} AS source_file")
