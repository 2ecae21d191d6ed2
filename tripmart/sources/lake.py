"""Data lake layout: each table is stored at ``<root>/<layer>/<table>``."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tripmart.sources.tables import Table

MARTS = (
    "daily_revenue_by_zone",
    "hourly_performance",
    "route_summary",
    "data_quality_summary",
)

# A load appends, retries, restates or rolls back whole deliveries, so it only has to write their partitions.
# A partition can contain many files, so a large delivery is still written and read in parallel.
DELIVERY_KEYS = ("batch_id", "source_file")


@dataclass(frozen=True)
class Lake:
    """Tables that share one format and storage root. The root may be any URI that Spark can write to."""

    spark: SparkSession
    root: str
    table_format: str = "parquet"

    def table(self, layer: str, name: str, partition_by: tuple[str, ...] = ()) -> Table:
        """Return the table with the given layer and name."""
        return Table(
            self.spark,
            f"{self.root.rstrip('/')}/{layer}/{name}",
            partition_by,
            self.table_format,
        )

    @property
    def bronze_trips(self) -> Table:
        """All raw trip records, with audit columns."""
        return self.table("bronze", "bronze_trips", DELIVERY_KEYS)

    @property
    def bronze_zones(self) -> Table:
        """A snapshot of the zone lookup for each load, with audit columns."""
        return self.table("bronze", "bronze_zones", ("batch_id",))

    @property
    def silver_trips(self) -> Table:
        """Valid trips, enriched with time features and location names."""
        return self.table("silver", "silver_trips", DELIVERY_KEYS)

    @property
    def quarantine_trips(self) -> Table:
        """Rejected Bronze rows, each with its rejection reason."""
        return self.table("quarantine", "quarantine_trips", DELIVERY_KEYS)

    @property
    def distinct_trips(self) -> Table:
        """Deduplicated trips, each with its occurrence count."""
        return self.table("silver", "distinct_trips")

    @property
    def delivery_totals(self) -> Table:
        """Additive partial aggregates of the marts, per delivery."""
        return self.table("gold", "delivery_totals", DELIVERY_KEYS)

    @property
    def stage_gauges(self) -> Table:
        """Row counts and durations recorded by the pipeline stages."""
        return self.table("metrics", "stage_gauges")

    def mart(self, name: str) -> Table:
        """Return one of the four Gold marts by name."""
        if name not in MARTS:
            raise ValueError(f"mart must be one of {MARTS}, not {name!r}")
        return self.table("gold", name)

    def layer_tables(self) -> dict[str, Table]:
        """Return the eight tables that analysts query, keyed by name."""
        return {
            "bronze_trips": self.bronze_trips,
            "bronze_zones": self.bronze_zones,
            "silver_trips": self.silver_trips,
            "quarantine_trips": self.quarantine_trips,
            **{name: self.mart(name) for name in MARTS},
        }

    def progress_folder(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream's offsets and state."""
        return f"{self.root.rstrip('/')}/progress/{stream_name}"
