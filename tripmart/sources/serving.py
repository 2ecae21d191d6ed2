"""JDBC access to the dashboard's serving database (PostgreSQL or Derby)."""

import os
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    FractionalType,
    IntegralType,
    MapType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tripmart.functions.numbers import is_finite
from tripmart.functions.text import quote_identifier
from tripmart.schemas import SchemaError
from tripmart.sources import files, scratch
from tripmart.sources.tables import check_mode

URL_VARIABLE = "TRIPMART_JDBC_URL"
USER_VARIABLE = "TRIPMART_JDBC_USER"
PASSWORD_VARIABLE = "TRIPMART_JDBC_PASSWORD"

# SQLSTATE codes that PostgreSQL and Derby return for a missing table or schema.
_TABLE_NOT_FOUND_SQLSTATES = ("42P01", "42X05", "42Y07")
_STAGING_ATTEMPTS = 3


def to_serving_types(df: DataFrame) -> DataFrame:
    """Cast columns to serving types based only on the schema, without inspecting values.

    Integers become BIGINT and other numbers DOUBLE. Timestamps, dates and booleans are unchanged. Nested
    values become JSON strings, binary values hex strings and everything else plain strings.
    """
    return df.selectExpr(
        *(
            f"{_cast_to_serving_type(column)} AS {quote_identifier(column.name)}"
            for column in df.schema
        )
    )


def _cast_to_serving_type(column: StructField) -> str:
    name = quote_identifier(column.name)
    match column.dataType:
        case IntegralType():
            return f"CAST({name} AS BIGINT)"
        case FractionalType():
            return f"CAST({name} AS DOUBLE)"
        case TimestampType() | TimestampNTZType() | DateType() | BooleanType():
            return name
        case ArrayType() | MapType() | StructType():
            return f"to_json({name})"
        case BinaryType():
            return f"hex({name})"
        case _:
            return f"CAST({name} AS STRING)"


def _validate_table_name(table: str) -> str:
    if not re.fullmatch(r"\w+(\.\w+)?", table):
        raise ValueError(f"{table!r} is not a plain table name")
    return table


@dataclass(frozen=True)
class ServingDatabase:
    """JDBC client for the serving database. A user and password are required."""

    spark: SparkSession
    url: str
    user: str | None
    password: str | None = field(repr=False)
    max_connections: int = 4
    rows_per_insert: int = 500

    def __post_init__(self) -> None:
        if not self.user or not self.password:
            raise ValueError(
                f"the serving database needs a user and a password ({USER_VARIABLE}, {PASSWORD_VARIABLE})"
            )

    @classmethod
    def from_environment(
        cls,
        spark: SparkSession,
        url: str | None = None,
        environment: Mapping[str, str] = os.environ,
    ) -> "ServingDatabase | None":
        """Create a client from environment variables, with ``url`` as an override. Return None if no URL is set."""
        url = url or environment.get(URL_VARIABLE)
        return (
            cls(
                spark,
                url,
                environment.get(USER_VARIABLE),
                environment.get(PASSWORD_VARIABLE),
            )
            if url
            else None
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> "ServingDatabase":
        """Create an empty in-memory Derby database. It requires local mode and opens no port."""
        if not scratch.is_local_mode(spark):
            raise RuntimeError(
                "executors can't see an embedded database; give the address of a shared one"
            )
        files.get_java_class(spark, "java.lang.System").setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(
            spark,
            f"jdbc:derby:memory:serving_{uuid.uuid4().hex};create=true",
            "app",
            uuid.uuid4().hex,
        )

    def write(self, df: DataFrame, table: str, mode: str = "overwrite") -> int:
        """Write ``df`` using serving types and return the row count. Overwriting drops and recreates the table.

        Executors load a staging table, and one transaction then swaps it in or appends its rows, so unreadable
        input or a lost executor never leaves partial or duplicate data in the target table. An append must
        match the table's schema, or it raises a ``SchemaError`` naming the mismatched column.
        """
        check_mode(mode)
        staging_table = f"{_validate_table_name(table)}_staged"
        df = scratch.checkpoint(to_serving_types(df))
        table_exists = self.row_count(table) is not None
        is_append = table_exists and mode == "append"
        rows_written = self._stage(
            self._appendable(df, table) if is_append else self._storable(df),
            staging_table,
        )
        if is_append:
            columns = ", ".join(f'"{name}"' for name in df.columns)
            statements = [
                f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}",
                f"DROP TABLE {staging_table}",
            ]
        else:
            rename_sql = (
                f"RENAME TABLE {staging_table} TO"
                if self._is_derby
                else f"ALTER TABLE {staging_table} RENAME TO"
            )
            statements = [f"DROP TABLE {table}"] * table_exists + [
                f"{rename_sql} {table.rpartition('.')[2]}"
            ]
        with self._transaction() as cursor:
            for statement in statements:
                cursor.execute(statement)
        return rows_written

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read a table, casting it to ``schema`` if one is given."""
        df = (
            self.spark.read.format("jdbc")
            .options(**self._options(dbtable=table))
            .load()
        )
        if schema is None:
            return df
        target_types = {
            quote_identifier(column.name): column.dataType.simpleString()
            for column in schema
        }
        return df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in target_types.items()
            )
        )

    def row_count(self, table: str) -> int | None:
        """Return a table's row count, computed in the database, or None if the table doesn't exist."""
        try:
            with self._transaction() as cursor:
                result = cursor.executeQuery(
                    f"SELECT COUNT(*) FROM {_validate_table_name(table)}"
                )
                result.next()
                return result.getLong(1)
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() not in _TABLE_NOT_FOUND_SQLSTATES:
                raise
            return None

    def _stage(self, df: DataFrame, staging_table: str) -> int:
        """Load the staging table and verify its row count, since a task retried after committing inserts duplicates."""
        expected_count = df.count()
        options = self._options(
            dbtable=staging_table,
            numPartitions=self.max_connections,
            batchsize=self.rows_per_insert,
        )
        for _ in range(_STAGING_ATTEMPTS):
            df.write.format("jdbc").options(**options).mode("overwrite").save()
            if self.row_count(staging_table) == expected_count:
                return expected_count
        raise RuntimeError(
            f"{staging_table} never came to hold exactly {expected_count} rows"
        )

    @contextmanager
    def _transaction(self) -> Iterator[Any]:
        """Yield a JDBC statement in a transaction that commits on success and rolls back on failure."""
        driver_manager = files.get_java_class(self.spark, "java.sql.DriverManager")
        with closing(
            driver_manager.getConnection(self.url, self.user, self.password)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as cursor:
                    yield cursor
                connection.commit()
            finally:
                connection.rollback()

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _options(self, **options: object) -> dict[str, object]:
        if self.url.startswith("jdbc:postgresql:"):
            options.update(driver="org.postgresql.Driver", stringtype="unspecified")
        if self._is_derby:
            # Derby stores strings as CLOB, which it can neither compare nor sort.
            options["pushDownPredicate"] = "false"
        return {
            "url": self.url,
            "user": self.user,
            "password": self.password,
            **options,
        }

    def _storable(self, df: DataFrame) -> DataFrame:
        """Cast double columns containing NaN or infinity to string for Derby, which supports neither value."""
        double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
        if not self._is_derby or not double_columns:
            return df
        non_finite_flags = df.selectExpr(
            *(
                f"any(NOT {is_finite(quote_identifier(name))})"
                for name in double_columns
            )
        ).first()
        return df.withColumns(
            {
                name: df[quote_identifier(name)].cast("string")
                for name, has_non_finite in zip(
                    double_columns, non_finite_flags, strict=True
                )
                if has_non_finite
            }
        )

    def _appendable(self, df: DataFrame, table: str) -> DataFrame:
        """Align ``df`` with the table's schema or raise. JDBC doesn't distinguish TIMESTAMP from TIMESTAMP_NTZ."""
        target_types = {
            name: dtype.removesuffix("_ntz") for name, dtype in self.read(table).dtypes
        }
        if self._is_derby:
            columns_to_cast = [
                name
                for name, dtype in df.dtypes
                if dtype == "double" and target_types.get(name) == "string"
            ]
            df = self._storable(
                df.withColumns(
                    {
                        name: df[quote_identifier(name)].cast("string")
                        for name in columns_to_cast
                    }
                )
            )
        source_types = {name: dtype.removesuffix("_ntz") for name, dtype in df.dtypes}
        for name in source_types | target_types:
            if target_types.get(name) != source_types.get(name):
                source_type = source_types.get(name, "absent")
                target_type = target_types.get(name, "absent")
                raise SchemaError(
                    f"{table}: column '{name}' would have to be {source_type} for this batch, but is {target_type}"
                )
        return df
