"""Trip duration prediction from distance, boroughs and pickup time.

Log duration is a linear function of log distance and categorical effects for the distance band, the hour
on a weekday or weekend, and the pickup and dropoff boroughs. The effects are fitted jointly by ridge
regression. One scan aggregates the trips to sufficient statistics per combination of levels, and a second
aggregation reduces those to the normal equations. Boroughs are hashed to a fixed number of levels, so the
size of the system is bounded regardless of the trips or the zone lookup.
"""

from dataclasses import dataclass

import numpy
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmart.functions.numbers import double
from tripmart.models.tariff import PLAUSIBLE_TRIP
from tripmart.operators.zones import with_borough_codes
from tripmart.sources.inputs import create_dataframe
from tripmart.sources.tables import Table

# Clamp to at least 0.05 miles: lower readings indicate an odometer fault and say nothing about the duration.
_LOG_MILES = "ln(greatest(trip_distance, 0.05D))"

# Effect name -> (integer SQL expression that determines a trip's level, number of levels).
EFFECTS = {
    "distance_band": (f"floor({_LOG_MILES})", 16),
    "hour_of_day": ("bigint(pickup_hour)", 24),
    "hour_of_day_type": (
        "bigint(pickup_hour + IF(day_of_week_num IN (1, 7), 24, 0))",
        48,
    ),
    "origin": ("pickup_area", 256),
    "destination": ("dropoff_area", 256),
    "corridor": ("xxhash64(pickup_area, dropoff_area)", 1024),
}

_TERMS = [("intercept", 0), ("log_miles", 0)]
_TERMS += [
    (effect, level)
    for effect, (_, num_levels) in EFFECTS.items()
    for level in range(num_levels)
]
_SCHEMA = "effect string, level bigint, weight double"


def filter_duration_outliers(trips: DataFrame) -> DataFrame:
    """Filter valid trips to those with a plausible distance and duration."""
    return trips.filter(PLAUSIBLE_TRIP)


def _with_effect_levels(trips: DataFrame, zones: DataFrame) -> DataFrame:
    level_exprs = [
        f"pmod({formula}, {num_levels}) AS {effect}"
        for effect, (formula, num_levels) in EFFECTS.items()
    ]
    return with_borough_codes(trips, zones).selectExpr(
        "*", f"{_LOG_MILES} AS log_miles", *level_exprs
    )


@dataclass(frozen=True)
class DurationModel:
    """Regression weights by effect and level, including 'intercept' and 'log_miles'. Unseen levels have weight 0."""

    weights: dict[tuple[str, int], float]

    @classmethod
    def fit(
        cls, trips: DataFrame, zones: DataFrame, l2_penalty: float = 3.0
    ) -> "DurationModel":
        """Fit on trips with outliers removed. ``l2_penalty`` acts like that many zero-effect trips per level."""
        sufficient_stats = (
            _with_effect_levels(trips, zones)
            .selectExpr(*EFFECTS, "log_miles AS x", "ln(trip_duration_minutes) AS y")
            .groupBy(*EFFECTS)
            .agg(
                expr("array(count(*), sum(x), sum(x * x)) AS moments"),
                expr("array(sum(y), sum(x * y)) AS targets"),
            )
        )
        # Every term of the model is x to the power 0 or 1, so a product of two terms is one of the moments.
        effect_terms = ", ".join(
            f"{_TERMS.index((effect, 0))} + {effect}, 0" for effect in EFFECTS
        )
        stacked_terms = f"stack({len(EFFECTS) + 2}, 0L, 0, 1L, 1, {effect_terms})"
        equations = (
            sufficient_stats.selectExpr("*", f"{stacked_terms} AS (term, power)")
            .selectExpr("*", f"{stacked_terms} AS (other_term, other_power)")
            .groupBy("term", "other_term")
            .agg(
                expr("sum(moments[power + other_power]) AS product"),
                expr("sum(targets[power]) AS target"),
            )
        )
        return cls(_solve_normal_equations(equations, l2_penalty))

    def save(self, table: Table) -> None:
        """Overwrite ``table`` with the model weights, one per row."""
        rows = [(*term, weight) for term, weight in self.weights.items()]
        table.overwrite(create_dataframe(table.spark, rows, _SCHEMA).coalesce(1))

    @classmethod
    def load(cls, table: Table) -> "DurationModel":
        """Load a saved model from ``table``."""
        return cls(
            {
                (effect, level): weight
                for effect, level, weight in table.read().collect()
            }
        )

    def predict(self, trips: DataFrame, zones: DataFrame) -> DataFrame:
        """Add ``predicted_minutes``, clamped to [1, 180], without shuffling the trips."""
        input_cols = trips.columns
        trips = _with_effect_levels(trips, zones)
        for effect in EFFECTS:
            rows = [
                (level, weight)
                for (name, level), weight in self.weights.items()
                if name == effect
            ]
            # At most one row per level of the effect, so this is small enough to broadcast.
            level_weights = create_dataframe(
                trips.sparkSession, rows, f"{effect} bigint, {effect}_weight double"
            )
            trips = trips.join(level_weights.hint("broadcast"), effect, "left")
        log_minutes = " + ".join(
            [
                double(self.weights.get(("intercept", 0), 0)),
                f"{double(self.weights.get(('log_miles', 0), 0))} * log_miles",
                *(f"coalesce({effect}_weight, 0)" for effect in EFFECTS),
            ]
        )
        return trips.selectExpr(
            *input_cols,
            f"least(greatest(exp({log_minutes}), 1), 180) AS predicted_minutes",
        )


def _solve_normal_equations(
    equations: DataFrame, l2_penalty: float
) -> dict[tuple[str, int], float]:
    """Solve the ridge normal equations, given as one row per non-zero entry of the Gram matrix."""
    row_terms, col_terms, products, targets = (
        column.to_numpy() for column in equations.toArrow().columns
    )
    seen_terms = numpy.unique(row_terms)
    rows = numpy.searchsorted(seen_terms, row_terms)
    columns = numpy.searchsorted(seen_terms, col_terms)
    gram = numpy.diag(
        [l2_penalty if _TERMS[term][0] in EFFECTS else 1e-6 for term in seen_terms]
    )
    gram[rows, columns] += products
    intercept_mask = col_terms == 0
    weights = numpy.linalg.solve(
        gram,
        numpy.bincount(rows[intercept_mask], targets[intercept_mask], len(seen_terms)),
    )
    return {
        _TERMS[term]: weight
        for term, weight in zip(seen_terms, weights.tolist(), strict=True)
    }
