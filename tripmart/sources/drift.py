"""Reads deliveries with schema drift: changes in column name case, data types and column sets."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    NullType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tripmart import schemas
from tripmart.functions.text import quote_identifier, literal
from tripmart.sources.landing import Landing

_CONVERTIBLE_FAMILIES = (
    (NumericType, StringType),
    (TimestampType, TimestampNTZType, DateType, StringType),
)


def read_drifting_trips(
    landing: Landing, names: Sequence[str] | None = None
) -> DataFrame:
    """Read all deliveries, or the named ones, cast to the declared trip schema with any new columns appended.

    Column matching is case-insensitive, missing columns are null, and a new column takes its type from the
    first delivery that has it. A lossy cast, such as 1.5 passengers, fails the read with an error naming
    the delivery and column. Deliveries with the same schema share one scan.
    """
    names = landing.deliveries() if names is None else names
    if not names:
        return landing.read_trips([])
    by_schema = landing.by_schema(names)
    target_types = {field.name: field.dataType for field in schemas.RAW_TRIPS}
    for schema in by_schema:
        for field in schema:
            target_types.setdefault(field.name.lower(), field.dataType)
    scans = [
        _cast_to_schema(landing.scan(group, schema), target_types, group[0])
        for schema, group in by_schema.items()
    ]
    return reduce(DataFrame.union, scans)


def _cast_to_schema(
    df: DataFrame, target_types: dict[str, DataType], delivery: str
) -> DataFrame:
    source_fields = {field.name.lower(): field for field in df.schema}
    return df.selectExpr(
        *(
            f"{_checked_cast(source_fields.get(name), dtype, delivery)} AS {quote_identifier(name)}"
            for name, dtype in target_types.items()
        )
    )


def _checked_cast(
    field: StructField | None, target_type: DataType, delivery: str
) -> str:
    """Build a SQL expression that casts a source column to its target type, raising on an invalid or lossy cast."""
    target_ddl = target_type.simpleString()
    if field is None or field.dataType == NullType():
        return f"CAST(NULL AS {target_ddl})"
    column = quote_identifier(field.name)
    source_ddl = field.dataType.simpleString()
    if source_ddl == target_ddl:
        return column
    error_suffix = f": column '{field.name.lower()}' can't be stored as {target_ddl}"
    if not any(
        isinstance(field.dataType, family) and isinstance(target_type, family)
        for family in _CONVERTIBLE_FAMILIES
    ):
        raise schemas.SchemaError(f"{delivery}{error_suffix}, being {source_ddl}")
    cast_expr = f"try_cast({column} AS {target_ddl})"
    round_trip_check = f"try_cast({cast_expr} AS {source_ddl}) = {column}"
    is_valid_cast = (
        f"{cast_expr} IS NOT NULL" if source_ddl == "string" else round_trip_check
    )
    error_expr = f"raise_error(concat(source_file, {literal(error_suffix)}, ': ', CAST({column} AS STRING)))"
    return f"IF({column} IS NULL OR {is_valid_cast}, {cast_expr}, {error_expr})"
