"""Graph algorithms over taxi zones: PageRank, shortest paths and community detection.

Trips are scanned once and reduced to one edge per pair of zones. The algorithms then iterate joins and
aggregations over those edges until they converge, checkpointing periodically.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from tripmart.functions.numbers import double
from tripmart.operators.iteration import prepare_for_iteration, bind_to_session
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.quantiles import compute_weighted_medians
from tripmart.operators.trips import DURATION_SECONDS, ROUTE_IDS
from tripmart.operators.zones import filter_known_routes, is_known_zone
from tripmart.sources.scratch import checkpoint

STEPS_PER_CHECKPOINT = 8

# ID of the virtual node through which PageRank teleports to a random zone.
_TELEPORT_NODE = "-1L"

# Communities seeded from boroughs can't outnumber them. Below this modularity, singleton seeds are also tried.
WEAK_MODULARITY = 0.1


def compute_pagerank(
    routes: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the trip-weighted PageRank ``score`` of every known ``zone`` in the route mart. Scores sum to 1.

    Iteration stops once the total absolute change in scores between two checkpoints is below ``tolerance``.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie between 0 and 1")
    edges = prepare_for_iteration(
        filter_known_routes(routes).select("pickup_zone", "dropoff_zone", "total_trips")
    )
    endpoints = edges.selectExpr(
        "stack(2, pickup_zone, true, dropoff_zone, false) AS (zone, departs)"
    )
    node_id_expr = "monotonically_increasing_id() AS node"
    zones = checkpoint(
        endpoints.groupBy("zone")
        .agg(expr("any(departs) AS departs"))
        .selectExpr("*", node_id_expr)
    )
    uniform_prob = 1 / max(zones.count(), 1)
    transitions = checkpoint(
        _build_transitions(edges, zones, damping, uniform_prob)
        .repartition("node")
        .sortWithinPartitions("node")
    )

    scores = zones.selectExpr("node", f"{double(uniform_prob)} AS score")
    delta = 1.0
    total_zone_score = 1.0
    while delta >= tolerance:
        updated = scores
        for _ in range(STEPS_PER_CHECKPOINT):
            updated = (
                transitions.join(updated, "node")
                .groupBy("next")
                .agg(expr("sum(share * score)"))
                .toDF("node", "score")
            )
        updated = checkpoint(
            updated.join(scores.toDF("node", "earlier"), "node", "left")
        )
        totals = updated.filter(f"node != {_TELEPORT_NODE}").selectExpr(
            "nvl(sum(abs(score - earlier)), 0)", "nvl(sum(score), 1)"
        )
        scores, (delta, total_zone_score) = updated.drop("earlier"), totals.first()
    normalised = zones.join(scores, "node").selectExpr(
        "zone", f"score / {double(total_zone_score)} AS score"
    )
    return bind_to_session(normalised, routes.sparkSession)


def _build_transitions(
    edges: DataFrame, zones: DataFrame, damping: float, uniform_prob: float
) -> DataFrame:
    """Build the transition probabilities (``share``) from each ``node`` to ``next``.

    Random jumps, and the whole score of dangling nodes (zones without departures), pass through a teleport node.
    This needs a few rows per zone instead of one per pair, and preserves the ratios between zone scores. The
    teleport node has a self-loop with probability 1/3 to prevent oscillation.
    """
    route_transitions = (
        edges.join(zones.selectExpr("zone AS pickup_zone", "node"), "pickup_zone")
        .join(zones.selectExpr("zone AS dropoff_zone", "node AS next"), "dropoff_zone")
        .selectExpr(
            "node",
            "next",
            f"{double(damping)} * total_trips / sum(total_trips) OVER (PARTITION BY node)",
        )
    )
    teleport_transitions = zones.selectExpr(
        f"""stack(3, node, {_TELEPORT_NODE}, IF(departs, 1 - {double(damping)}, 1),
                     {_TELEPORT_NODE}, node, {double(uniform_prob)} * 2 / 3,
                     {_TELEPORT_NODE}, {_TELEPORT_NODE}, {double(uniform_prob)} / 3) AS (node, next, share)"""
    )
    return teleport_transitions.union(route_transitions)


def _build_travel_time_edges(
    trips: DataFrame, node_lookup: DataFrame, min_trips: int
) -> DataFrame:
    """Return the median ``seconds`` from ``origin`` to ``destination`` for pairs with at least ``min_trips`` trips."""
    node_lookup = broadcast_if_small(node_lookup.select("locationid", "place"))
    duration_counts = (
        trips.join(
            node_lookup.toDF("pickup_location_id", "origin"), "pickup_location_id"
        )
        .join(
            node_lookup.toDF("dropoff_location_id", "destination"),
            "dropoff_location_id",
        )
        .filter("origin != destination")
        .groupBy("origin", "destination", expr(f"{DURATION_SECONDS} AS duration"))
        .count()
    )
    edges = compute_weighted_medians(
        duration_counts, ["origin", "destination"], "duration", "count", "seconds"
    )
    return edges.filter(f"size >= {min_trips}").drop("size")


def find_fastest_paths(
    trips: DataFrame, zones: DataFrame, min_trips: int = 5
) -> DataFrame:
    """Find the shortest paths by travel time between all connected pairs of known zone names.

    An edge is weighted by the median duration of its valid trips and requires at least ``min_trips`` of them.
    Ties go to the path with the fewest hops (``legs``).

    Each iteration doubles the maximum path length: a shortest path with more than ``hops`` edges starts with
    a shortest path of exactly that many, so only those are extended.
    """
    node_lookup = zones.filter(is_known_zone("zone")).selectExpr(
        "*", "min(locationid) OVER (PARTITION BY zone) AS place"
    )
    # The join fans each edge out to all paths from its destination, so use far fewer rows per task than usual.
    edges = prepare_for_iteration(
        _build_travel_time_edges(trips, node_lookup, min_trips), rows_per_task=5_000
    )

    # Pack the duration in half seconds and the hop count into one integer, so that min() orders paths by both.
    hop_limit = 2 * node_lookup.count() + 1
    paths = edges.selectExpr(
        "origin", "destination", f"bigint(2 * seconds) * {hop_limit} + 1 AS cost"
    )
    hops = 1
    while not (frontier := paths.filter(f"cost % {hop_limit} = {hops}")).isEmpty():
        extended = frontier.toDF("origin", "via", "so_far").join(
            paths.toDF("via", "destination", "onward"), "via"
        )
        candidates = extended.filter("origin != destination").selectExpr(
            "origin", "destination", "so_far + onward"
        )
        paths = checkpoint(
            paths.union(candidates)
            .groupBy("origin", "destination")
            .agg(expr("min(cost) AS cost"))
        )
        hops *= 2

    zone_names = node_lookup.filter("locationid = place").select("place", "zone")
    return (
        bind_to_session(
            paths.join(edges, ["origin", "destination"], "left"), trips.sparkSession
        )
        .join(zone_names.toDF("origin", "from_zone"), "origin")
        .join(zone_names.toDF("destination", "to_zone"), "destination")
        .selectExpr(
            "from_zone",
            "to_zone",
            f"(cost div {hop_limit}) / 2 AS best_seconds",
            f"int(cost % {hop_limit}) AS legs",
            "seconds AS direct_seconds",
        )
    )


def detect_communities(
    trips: DataFrame, zones: DataFrame, tolerance: float = 0.0005
) -> DataFrame:
    """Group locations into communities by greedily maximising trip-weighted modularity.

    Starting from the boroughs, locations are reassigned and communities merged until no single move would
    raise modularity by more than ``tolerance``. All improving moves are tried at once; if they conflict, the
    batch is repeatedly halved, keeping the highest gains. Modularity therefore increases monotonically.
    Returns each ``location_id`` with its ``trips`` and ``community_id``, the lowest ID in its community.
    """
    edges = prepare_for_iteration(_build_undirected_edges(trips, zones))
    nodes = checkpoint(
        edges.groupBy("node", "borough").agg(expr("sum(trips) AS trips"))
    )
    total_degree = nodes.selectExpr("coalesce(sum(trips), 1)").first()[0]
    weights = edges.selectExpr("node", "neighbour", f"trips / {total_degree} AS weight")

    def optimise_modularity(initial_label_expr: str) -> _Division:
        clustering = _Division(
            weights, nodes.selectExpr("node", f"{initial_label_expr} AS district")
        )
        while next_clustering := clustering.improved(tolerance):
            clustering = next_clustering
        return clustering

    clustering = optimise_modularity("min(node) OVER (PARTITION BY borough)")
    if clustering.modularity < WEAK_MODULARITY:
        clustering = max(
            clustering,
            optimise_modularity("node"),
            key=lambda candidate: candidate.modularity,
        )

    # Fall back to a single community, which has modularity 0, if the best result is negative.
    community_key = "district" if clustering.modularity >= 0 else "node IS NULL"
    result = nodes.join(clustering.labels, "node").selectExpr(
        "node AS location_id",
        "trips",
        f"min(node) OVER (PARTITION BY {community_key}) AS community_id",
    )
    return bind_to_session(result, trips.sparkSession)


def _build_undirected_edges(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build symmetric edges between distinct locations in ``zones``, summing the trips in both directions."""
    pairs = (
        trips.filter("pickup_location_id != dropoff_location_id")
        .groupBy(*ROUTE_IDS)
        .count()
        .toDF("a", "b", "trips")
    )
    return (
        pairs.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)", "trips")
        .join(zones.selectExpr("locationid AS node", "borough"), "node")
        .join(zones.selectExpr("locationid AS neighbour"), "neighbour", "left_semi")
        .groupBy("node", "borough", "neighbour")
        .agg(expr("sum(trips) AS trips"))
    )


# The best target community for each ``mover``, and the modularity gain if nothing else changes. A mover is a
# location or, where ``merges`` is true, a whole community. Communities only merge into lower IDs to prevent swaps.
_BEST_MOVES_SQL = """
    WITH volumes AS (SELECT district, sum(weight) AS volume FROM {links} GROUP BY district),
    ties AS (
        SELECT false AS merges, node AS mover, district, target, weight FROM {links}
        UNION ALL
        SELECT true, district, district, target, sum(weight) FROM {links} GROUP BY district, target
    ),
    movers AS (
        SELECT *, sum(weight) OVER same AS size, sum(IF(target = district AND NOT merges, weight, 0)) OVER same AS held
        FROM ties WINDOW same AS (PARTITION BY merges, mover)
    ),
    changes AS (
        SELECT merges, mover, target, 2 * (weight - held) - 2 * size * (joined.volume - home.volume + size) AS gain
        FROM movers
        JOIN volumes home ON home.district = movers.district
        JOIN volumes joined ON joined.district = target
        WHERE IF(merges, target < movers.district, target != movers.district)
    )
    SELECT merges, mover, max_by(target, struct(gain, -target)) AS target, max(gain) AS gain
    FROM changes WHERE gain > 0 GROUP BY merges, mover
"""


class _Division:
    """A community assignment (``district``) for every node of a graph whose edge weights sum to 1."""

    def __init__(self, weights: DataFrame, labels: DataFrame) -> None:
        self._weights = weights
        self._links = checkpoint(
            weights.join(labels, "node")
            .join(labels.toDF("neighbour", "target"), "neighbour")
            .groupBy("node", "district", "target")
            .agg(expr("sum(weight) AS weight"))
        )
        self.labels = self._links.select("node", "district").distinct()
        modularity_terms = self._links.groupBy("district").agg(
            expr(
                "sum(IF(target = district, weight, 0)) - pow(sum(weight), 2) AS surplus"
            )
        )
        self.modularity = modularity_terms.selectExpr(
            "coalesce(sum(surplus), 0)"
        ).first()[0]

    def improved(self, tolerance: float) -> "_Division | None":
        """Return an assignment with higher modularity, or None if no move would gain more than ``tolerance``."""
        moves = checkpoint(
            self._links.sparkSession.sql(_BEST_MOVES_SQL, links=self._links)
        )
        move_types = moves.groupBy("merges").agg(
            expr("count(*) AS movers"), expr("max(gain) AS gain")
        )
        move_type = (
            move_types.filter(f"gain > {double(tolerance)}").orderBy("merges").first()
        )
        batch_size = move_type["movers"] if move_type else 0
        while batch_size:
            batch = (
                moves.filter(f"merges = {move_type['merges']}")
                .orderBy(desc("gain"), "mover")
                .limit(batch_size)
            )
            moved = self.labels.join(
                batch,
                expr(f"mover = {'district' if move_type['merges'] else 'node'}"),
                "left",
            )
            candidate = _Division(
                self._weights,
                moved.selectExpr("node", "coalesce(target, district) AS district"),
            )
            if candidate.modularity > self.modularity + tolerance / 2:
                return candidate
            batch_size //= 2
        return None
