"""Estimates of each vendor's meter tariff, fitted by ordinary least squares."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

STANDARD_RATE = 1

# Trips outside these ranges are meter faults and would dominate the squared error. The filters also exclude NaN.
PLAUSIBLE_TRIP = "trip_distance <= 100 AND trip_duration_minutes BETWEEN 1 AND 180"
PLAUSIBLE_FARE = "fare_amount <= 500"

# Miles and minutes are treated as collinear when 1 - R^2 between them is at or below this tolerance.
_COLLINEARITY_TOLERANCE = "1E-12D"


def fit_vendor_tariffs(trips: DataFrame, min_trips: int = 30) -> DataFrame:
    """Fit ``fare = base_fare + per_mile * miles + per_minute * minutes`` per vendor and report its ``rmse``.

    Uses valid standard-rate trips, excluding outliers. A single scan computes the means and covariances,
    from which the coefficients are solved in closed form. Coefficients are null if the solution is not unique.
    """
    samples = trips.filter(
        f"rate_code_id = {STANDARD_RATE} AND {PLAUSIBLE_TRIP} AND {PLAUSIBLE_FARE}"
    ).selectExpr(
        "vendor_id",
        "trip_distance AS miles",
        "trip_duration_minutes AS minutes",
        "fare_amount AS fare",
    )
    moments = samples.groupBy("vendor_id").agg(
        expr("count(*) AS trips"),
        *(expr(f"avg({name}) AS mean_{name}") for name in ("miles", "minutes", "fare")),
        *(
            expr(f"var_pop({name}) AS var_{name}")
            for name in ("miles", "minutes", "fare")
        ),
        expr("covar_pop(miles, minutes) AS miles_minutes"),
        expr("covar_pop(miles, fare) AS miles_fare"),
        expr("covar_pop(minutes, fare) AS minutes_fare"),
        expr("min(miles) < max(miles) AND min(minutes) < max(minutes) AS both_vary"),
    )
    coefficients = moments.filter(f"trips >= {min_trips}").selectExpr(
        "vendor_id",
        "trips",
        "var_miles * var_minutes - miles_minutes * miles_minutes AS determinant",
        f"IF(both_vary AND determinant > {_COLLINEARITY_TOLERANCE} * var_miles * var_minutes, determinant, NULL) AS divisor",
        "(miles_fare * var_minutes - minutes_fare * miles_minutes) / divisor AS per_mile",
        "(minutes_fare * var_miles - miles_fare * miles_minutes) / divisor AS per_minute",
        "mean_fare - per_mile * mean_miles - per_minute * mean_minutes AS base_fare",
        "sqrt(abs(var_fare - per_mile * miles_fare - per_minute * minutes_fare)) AS rmse",
    )
    return coefficients.select(
        "vendor_id", "trips", "base_fare", "per_mile", "per_minute", "rmse"
    )
