"""Mean trip durations with outliers, such as meters left running, removed by iterative sigma clipping.

Each iteration removes all of a route's remaining trips that lie more than ``sigmas`` sample standard deviations
from their mean, until none are removed. Trips are pre-aggregated by route and duration in whole seconds.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.trips import DURATION_SECONDS, HAS_ROUTE, ROUTE_IDS
from tripmart.sources.scratch import checkpoint, materialise

_OUTPUT_COLUMNS = (
    *ROUTE_IDS,
    "total_trips",
    "kept_trips",
    "rounds",
    "raw_mean_minutes",
    "clipped_mean_minutes",
)


def sigma_clip_route_durations(trips: DataFrame, sigmas: int = 3) -> DataFrame:
    """Return each route's trip count and mean minutes before and after clipping, and its number of rounds.

    Expects valid trips. Each iteration is one aggregation, and tracks a route's remaining trips only by their
    duration bounds. A route has converged once its bounds stop changing, and is skipped in later iterations.
    """
    durations = trips.filter(HAS_ROUTE).groupBy(
        *ROUTE_IDS, expr(f"{DURATION_SECONDS} AS seconds")
    )
    duration_counts = materialise(durations.agg(expr("count(*) AS trips")))
    active_routes = checkpoint(
        duration_counts.groupBy(*ROUTE_IDS).agg(
            expr("sum(trips) AS total_trips"),
            expr("sum(double(seconds) * trips) / sum(trips) / 60 AS raw_mean_minutes"),
            expr("0 AS rounds"),
            expr("sum(double(seconds) * trips) / sum(trips) AS mean"),
            expr("double(min(seconds)) AS shortest"),
            expr("double(max(seconds)) AS longest"),
        )
    )
    converged_dfs = []
    while not (converged_dfs and active_routes.isEmpty()):
        routes = checkpoint(_clip_once(duration_counts, active_routes, sigmas))
        converged_dfs.append(routes.filter("NOT narrowed").select(*_OUTPUT_COLUMNS))
        active_routes = routes.filter("narrowed")
    return reduce(DataFrame.union, converged_dfs)


def _clip_once(duration_counts: DataFrame, routes: DataFrame, sigmas: int) -> DataFrame:
    # Centre durations on the rounded mean so that the sums stay small enough to be exact.
    route_stats = (
        duration_counts.join(broadcast_if_small(routes), list(ROUTE_IDS))
        .filter("seconds BETWEEN shortest AND longest")
        .selectExpr("*", "rint(mean) AS centre", "seconds - rint(mean) AS offset")
        .groupBy(*ROUTE_IDS, "total_trips", "raw_mean_minutes", "rounds", "centre")
        .agg(
            expr("sum(trips) AS kept_trips"),
            expr("sum(offset * trips) AS total"),
            expr("sum(offset * offset * trips) AS square"),
            expr("min(seconds) AS least"),
            expr("max(seconds) AS greatest"),
        )
    )
    scaled_variance = "greatest(kept_trips * square - total * total, 0)"
    scaled_margin = f"sqrt({sigmas**2}D * kept_trips * {scaled_variance} / greatest(kept_trips - 1, 1))"
    return route_stats.selectExpr(
        "* EXCEPT (rounds, centre)",
        "centre + total / kept_trips AS mean",
        "mean / 60 AS clipped_mean_minutes",
        f"greatest(least, centre + (total - {scaled_margin}) / kept_trips) AS shortest",
        f"least(greatest, centre + (total + {scaled_margin}) / kept_trips) AS longest",
        "shortest > least OR longest < greatest AS narrowed",
        "rounds + int(narrowed) AS rounds",
    ).select(*_OUTPUT_COLUMNS, "mean", "shortest", "longest", "narrowed")
