"""Reporting periods and gap filling for daily time series."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the period ends on {self.last}, before its start on {self.first}"
            )

    def holds(self, date_col: str = "pickup_date") -> str:
        """Return a SQL predicate that checks whether ``date_col`` is within the range."""
        return f"{date_col} BETWEEN DATE '{self.first}' AND DATE '{self.last}'"


def fill_missing_dates(
    daily_df: DataFrame, key_col: str, value_col: str, period: DateRange
) -> DataFrame:
    """Return a row per key for every date in the period, with ``value_col`` set to 0 on missing dates.

    ``daily_df`` must have at most one row per key and ``pickup_date``, all within the period. Each row is exploded
    into the dates up to the next row, which avoids a join against a calendar table.
    """
    window = f"OVER (PARTITION BY {key_col} ORDER BY pickup_date)"
    date_ranges = daily_df.selectExpr(
        key_col,
        value_col,
        "pickup_date AS observed",
        f"IF(lag(pickup_date) {window} IS NULL, DATE '{period.first}', pickup_date) AS first_day",
        f"coalesce(lead(pickup_date) {window} - 1, DATE '{period.last}') AS last_day",
    )
    exploded = date_ranges.selectExpr(
        "*", "explode(sequence(first_day, last_day)) AS pickup_date"
    )
    return exploded.selectExpr(
        key_col,
        "pickup_date",
        f"IF(pickup_date = observed, {value_col}, 0) AS {value_col}",
    )
