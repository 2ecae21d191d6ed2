"""Zone lookup operations: enriching trips, applying published updates, and auditing coverage."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmart.operators.joins import broadcast_if_small

ZONE_COLUMNS = ("borough", "zone", "service_zone")
TRIP_ENDS = ("pickup", "dropoff")

# The lookup's placeholder name for unidentified locations. Other spellings are treated as regular zone names.
PLACEHOLDER_ZONE = "Unknown"


def is_known_zone(zone_col: str) -> str:
    """Return a SQL predicate that is true only if the zone name is neither null nor the placeholder."""
    return f"{zone_col} != '{PLACEHOLDER_ZONE}'"


def filter_known_routes(df: DataFrame) -> DataFrame:
    """Return the rows where both ``pickup_zone`` and ``dropoff_zone`` are known zones."""
    return df.filter(
        f"{is_known_zone('pickup_zone')} AND {is_known_zone('dropoff_zone')}"
    )


def enrich_with_zones(df: DataFrame, zones: DataFrame, *trip_ends: str) -> DataFrame:
    """Add ``<end>_borough``, ``<end>_zone`` and ``<end>_service_zone`` for each ``<end>_location_id``.

    All rows are kept: a null or unmatched id gets null attributes. Reports call this after aggregating by id, to
    avoid joining trips or grouping them by strings. To enrich individual trips, pass ``broadcast_if_small(zones)``.
    """
    for end in trip_ends or TRIP_ENDS:
        zone_lookup = zones.selectExpr(
            "locationid", *(f"{column} AS {end}_{column}" for column in ZONE_COLUMNS)
        )
        df = df.join(zone_lookup, expr(f"{end}_location_id = locationid"), "left").drop(
            "locationid"
        )
    return df


def with_borough_codes(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the model features ``pickup_area`` and ``dropoff_area``: a hash of each borough, or 0 if it is missing."""
    borough_codes = broadcast_if_small(
        zones.filter("borough IS NOT NULL").selectExpr(
            "locationid", "xxhash64(borough) AS area"
        )
    )
    for end in TRIP_ENDS:
        joined_df = trips.join(
            borough_codes, expr(f"{end}_location_id = locationid"), "left"
        )
        trips = joined_df.selectExpr(
            "* EXCEPT (locationid, area)", f"coalesce(area, 0) AS {end}_area"
        )
    return trips


def count_trip_ends(silver: DataFrame, *keys: str) -> DataFrame:
    """Count Silver ``trips`` by ``keys``, ``trip_end`` ('pickup' or 'dropoff'), ``locationid`` and stored zone columns."""
    pickups, dropoffs = (
        silver.groupBy(
            *keys, f"{end}_location_id", *(f"{end}_{column}" for column in ZONE_COLUMNS)
        )
        .agg(expr(f"'{end}'"), expr("count(*)"))
        .toDF(*keys, "locationid", *ZONE_COLUMNS, "trip_end", "trips")
        for end in TRIP_ENDS
    )
    return pickups.union(dropoffs)


def _get_latest_per_location(df: DataFrame, order_by: str) -> DataFrame:
    value_cols = ", ".join(column for column in df.columns if column != "locationid")
    latest_df = df.groupBy("locationid").agg(
        expr(f"max_by(struct({value_cols}), struct({order_by})) AS latest")
    )
    return latest_df.select("locationid", "latest.*")


def get_current_zones(bronze_zones: DataFrame) -> DataFrame:
    """Deduplicate to the most recently loaded row per location. Appended loads would otherwise cause join fan-out."""
    return _get_latest_per_location(bronze_zones, "ingested_at, batch_id")


def check_unique_locations(zones: DataFrame) -> None:
    """Raise ``ValueError`` if any ``locationid`` is duplicated."""
    duplicate = zones.groupBy("locationid").count().filter("count > 1").first()
    if duplicate:
        raise ValueError(
            f"the zone lookup holds locationid {duplicate['locationid']} {duplicate['count']} times"
        )


def upsert_zones(zones: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the lookup and add ``change_kind``: 'added', 'changed' or 'unchanged'.

    For each location, the update with the latest ``published_at``, then the highest ``update_id``, overwrites all
    three zone attributes, even with nulls. No rows are deleted.
    """
    zone_struct = f"struct({', '.join(ZONE_COLUMNS)})"
    current_zones = zones.selectExpr("locationid", f"{zone_struct} AS old")
    latest_updates = _get_latest_per_location(
        updates, "published_at, update_id"
    ).selectExpr("locationid", f"{zone_struct} AS new")
    merged_df = current_zones.join(latest_updates, "locationid", "full").selectExpr(
        "locationid",
        "coalesce(new, old) AS place",
        "CASE WHEN old IS NULL THEN 'added' WHEN new != old THEN 'changed' ELSE 'unchanged' END AS change_kind",
    )
    return merged_df.select("locationid", "place.*", "change_kind")


def build_zone_history(zones: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 zone history. A version is valid in ``[version_from, version_to)``; null is unbounded.

    The lookup row is a location's first version. Updates published at the same time are deduplicated to the highest
    ``update_id``, and an update that changes no attribute creates no new version.
    """
    zone_struct = f"struct({', '.join(ZONE_COLUMNS)})"
    deduplicated_updates = updates.groupBy(
        "locationid", expr("published_at AS version_from")
    ).agg(expr(f"max_by({zone_struct}, update_id) AS place"))
    versions = deduplicated_updates.unionByName(
        zones.selectExpr("locationid", f"{zone_struct} AS place"),
        allowMissingColumns=True,
    )
    over_clause = "OVER (PARTITION BY locationid ORDER BY version_from NULLS FIRST)"
    return (
        versions.selectExpr("*", f"lag(place) {over_clause} AS previous")
        .filter("place IS DISTINCT FROM previous")
        .selectExpr(
            "locationid",
            "place.*",
            "version_from",
            f"lead(version_from) {over_clause} AS version_to",
        )
    )


def enrich_with_zones_as_of(trips: DataFrame, history: DataFrame) -> DataFrame:
    """Add zone attributes and ``<end>_version_from`` from ``build_zone_history`` output, as of each end's timestamp."""
    history = broadcast_if_small(history)
    for end in TRIP_ENDS:
        prefixed_cols = (
            f"{column} AS {end}_{column}" for column in (*ZONE_COLUMNS, "version_from")
        )
        is_effective = f"({end}_version_from <= {end}_datetime AND {end}_datetime < version_to) IS NOT FALSE"
        versions = history.selectExpr("locationid", "version_to", *prefixed_cols)
        trips = trips.join(
            versions, expr(f"{end}_location_id = locationid AND {is_effective}"), "left"
        )
        trips = trips.drop("locationid", "version_to")
    return trips


def audit_zone_coverage(raw_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the coverage status and the pickup and dropoff counts for every location id in the lookup or in a trip."""
    location_counts = (
        raw_trips.selectExpr(
            "stack(2, pulocationid, true, dolocationid, false) AS (location_id, is_pickup)"
        )
        .groupBy("location_id")
        .agg(
            expr("count_if(is_pickup) AS pickups"),
            expr("count_if(NOT is_pickup) AS dropoffs"),
        )
    )
    zone_lookup = zones.selectExpr(
        "locationid AS location_id",
        "zone",
        "count(*) OVER (PARTITION BY zone) AS namesakes",
    )
    return location_counts.join(zone_lookup, "location_id", "full").selectExpr(
        "location_id",
        "zone",
        f"""CASE WHEN location_id IS NULL THEN 'null_id'
                 WHEN namesakes IS NULL THEN 'unmatched'
                 WHEN zone IS NULL THEN 'unnamed'
                 WHEN NOT {is_known_zone('zone')} THEN 'unknown'
                 WHEN namesakes > 1 THEN 'shared_name'
                 ELSE 'ok' END AS status""",
        "coalesce(pickups, 0) AS pickups",
        "coalesce(dropoffs, 0) AS dropoffs",
    )
