"""SQL expressions for currency, ratios and thresholds. None of them fails on zero, NaN or infinite input."""

from dataclasses import dataclass


def double(value: float) -> str:
    """Format a DOUBLE literal; Spark SQL would parse a bare ``0.85`` as a DECIMAL."""
    return f"{float(value)!r}D"


def is_finite(value: str) -> str:
    """Return a predicate that is true for finite numbers, false for NaN and infinities, and null for null."""
    return f"(abs({value}) < double('inf'))"


def zero_if_missing(value: str) -> str:
    """Replace null and NaN with 0."""
    return f"coalesce(nanvl({value}, 0D), 0D)"


def to_cents(dollars: str) -> str:
    """Convert dollars to integer cents, rounding half away from zero; null if non-finite or on BIGINT overflow.

    Rounding uses DECIMAL because a double such as 1.005 is stored slightly below its decimal value.
    Amounts that are already whole cents skip the decimal cast.
    """
    double_cents = f"rint({dollars} * 100)"
    decimal_cents = f"try_cast(try_cast({dollars} AS DECIMAL(20, 2)) * 100 AS BIGINT)"
    return f"IF({double_cents} / 100 = {dollars} AND abs({dollars}) < 1E12D, bigint({double_cents}), {decimal_cents})"


def percent(numerator: str, denominator: str) -> str:
    """Return a percentage, or null if ``denominator`` is 0. Multiplying first keeps exact percentages exact."""
    return f"try_divide(100D * ({numerator}), {denominator})"


def speed_mph(miles: str, minutes: str) -> str:
    """Return the speed in miles per hour, or 0 if the duration is not positive."""
    return f"IF({minutes} > 0, {miles} / ({minutes} / 60), 0D)"


@dataclass(frozen=True)
class StatusThresholds:
    """Inclusive lower bounds for a metric's red and yellow statuses."""

    red: float
    yellow: float | None = None

    def status(self, metric: str) -> str:
        """Return a CASE expression that classifies ``metric`` as 'red', 'yellow' or 'green'."""
        yellow_clause = (
            ""
            if self.yellow is None
            else f"WHEN {metric} >= {double(self.yellow)} THEN 'yellow'"
        )
        return f"CASE WHEN {metric} >= {double(self.red)} THEN 'red' {yellow_clause} ELSE 'green' END"
