"""K-means clustering of zones by hourly demand profile.

A single k-means run can converge to a poor local optimum, so multiple initializations run in parallel. Each
iteration is one Spark job that assigns every zone for every run, and only the centroids are collected to the driver.
"""

import numpy
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tripmart.operators.demand import count_zone_pickups
from tripmart.operators.iteration import prepare_for_iteration, bind_to_session
from tripmart.sources.inputs import create_dataframe

HOURS = range(24)

# The centroids of each k-means run, keyed by run ID (the ``start`` column).
Centroids = dict[int, list[list[float]]]


def build_hourly_profiles(
    trips: DataFrame, zones: DataFrame, min_trips: int
) -> DataFrame:
    """Return ``total_trips`` and a ``profile`` of 24 hourly shares per zone name with enough valid trips."""
    hourly_shares = ", ".join(
        f"sum(IF(pickup_hour = {hour}, trips, 0)) / sum(trips)" for hour in HOURS
    )
    return (
        count_zone_pickups(trips, zones, "pickup_hour")
        .groupBy("pickup_zone")
        .agg(
            expr("sum(trips) AS total_trips"),
            expr(f"array({hourly_shares}) AS profile"),
        )
        .filter(f"total_trips >= {min_trips}")
    )


def cluster_zone_profiles(
    trips: DataFrame,
    zones: DataFrame,
    num_clusters: int = 4,
    min_trips: int = 20,
    num_runs: int = 24,
) -> DataFrame:
    """Return each zone's ``cluster_no`` and Euclidean ``centre_distance`` from the run with the lowest squared error.

    Clusters are numbered from 0 in order of their alphabetically first zone. There are fewer than ``num_clusters``
    only if there are fewer distinct profiles.
    """
    profiles = prepare_for_iteration(
        build_hourly_profiles(trips, zones, min_trips), rows_per_task=2_000
    )
    best_centroids = _run_kmeans(
        profiles, _init_centroids(profiles, num_clusters, num_runs)
    )
    assigned = _assign_clusters(profiles, best_centroids)
    clusters = (
        assigned.groupBy("nearest")
        .agg(expr("min(pickup_zone) AS first_zone"))
        .orderBy("first_zone")
        .collect()
    )
    cluster_order = ", ".join(str(row["nearest"]) for row in clusters) or "0"
    labeled = assigned.selectExpr(
        "pickup_zone",
        "total_trips",
        f"int(array_position(array({cluster_order}), nearest) - 1) AS cluster_no",
        "sqrt(error) AS centre_distance",
    )
    return bind_to_session(labeled, trips.sparkSession)


def _assign_clusters(profiles: DataFrame, centroids: Centroids) -> DataFrame:
    """Return the ``nearest`` centroid index and its squared distance (``error``) for each zone and run (``start``)."""
    # One row per run regardless of input size, so this is always small enough to broadcast.
    lookup = create_dataframe(
        profiles.sparkSession,
        centroids.items(),
        "start int, centres array<array<double>>",
    )
    sq_dist = "aggregate(zip_with(profile, centre, (a, b) -> (a - b) * (a - b)), 0D, (total, term) -> total + term)"
    return (
        profiles.selectExpr(
            "*",
            f"explode(CAST(array({', '.join(map(str, centroids))}) AS ARRAY<INT>)) AS start",
        )
        .join(broadcast(lookup), "start")
        .selectExpr("*", f"transform(centres, centre -> {sq_dist}) AS errors")
        .selectExpr(
            "*",
            "array_min(errors) AS error",
            "array_position(errors, array_min(errors)) - 1 AS nearest",
        )
    )


def _init_centroids(profiles: DataFrame, num_clusters: int, num_runs: int) -> Centroids:
    """Initialize centroids with k-means++, sampling zones weighted by squared distance to the nearest centroid.

    Weighted sampling picks the smallest exponentially distributed key. Keys are derived from a hash, so the result
    is deterministic.
    """
    centroids: Centroids = {run_id: [] for run_id in range(num_runs)}
    for draw in range(num_clusters):
        key = f"-ln((pmod(xxhash64(pickup_zone, start, {draw}), {2**40}L) + 1) / {2**40 + 1}L) / coalesce(error, 1)"
        candidates = _assign_clusters(profiles, centroids).filter(
            "error IS NULL OR error > 0"
        )
        for run_id, profile in (
            candidates.groupBy("start").agg(expr(f"min_by(profile, {key})")).collect()
        ):
            centroids[run_id].append(profile)
    return {run_id: sampled for run_id, sampled in centroids.items() if sampled}


def _run_kmeans(profiles: DataFrame, active_runs: Centroids) -> Centroids:
    """Iterate Lloyd's algorithm until every run converges, and return the run with the lowest squared error."""
    hourly_means = ", ".join(f"avg(profile[{hour}])" for hour in HOURS)
    converged = []
    while active_runs:
        all_stats = (
            _assign_clusters(profiles, active_runs)
            .groupBy("start", "nearest")
            .agg(
                expr(f"array({hourly_means}) AS centre"),
                expr("sum(error) AS error"),
                expr("max(struct(error, profile)) AS farthest"),
            )
            .collect()
        )
        for run_id, previous in list(active_runs.items()):
            stats = {row["nearest"]: row for row in all_stats if row["start"] == run_id}
            # Reinitialize empty clusters at the zone that is farthest from its assigned centroid.
            farthest = max(row["farthest"] for row in stats.values())["profile"]
            active_runs[run_id] = [
                stats[i]["centre"] if i in stats else farthest
                for i in range(len(previous))
            ]
            if numpy.allclose(active_runs[run_id], previous, rtol=0, atol=1e-12):
                converged.append(
                    (
                        round(sum(row["error"] for row in stats.values()), 12),
                        run_id,
                        active_runs.pop(run_id),
                    )
                )
    return {run_id: centroids for _, run_id, centroids in sorted(converged)[:1]}
