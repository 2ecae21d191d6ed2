"""Quoting and escaping for SQL identifiers and literals."""

from collections.abc import Iterable


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks, escaping any embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in(column: str, values: Iterable[str]) -> str:
    """Return an IN predicate on ``column``, or ``false`` if ``values`` is empty."""
    in_list = ", ".join(literal(value) for value in sorted(values))
    return f"({column} IN ({in_list}))" if in_list else "false"
