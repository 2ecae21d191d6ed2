"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tripmart import schemas
from tripmart.jobs import (
    bronze,
    corrections,
    daily,
    gold,
    layout,
    lookup,
    publish,
    reporting,
    silver,
)
from tripmart.jobs.run import Run
from tripmart.operators import gauges, quality
from tripmart.plans import (
    analytics,
    audits,
    loads,
    marts,
    models,
    monitoring,
    steps,
    streams,
    upkeep,
)
from tripmart.session import build_session
from tripmart.sources import files
from tripmart.sources.lake import Lake
from tripmart.sources.landing import Landing
from tripmart.sources.serving import URL_VARIABLE, ServingDatabase
from tripmart.sources.tables import TABLE_FORMATS, WRITE_MODES
from tripmart.streaming import requests, trips
from tripmart.streaming.gauges import StageHealthStream
from tripmart.streaming.shipping import LogLagStream

QUERIES = {
    name: query
    for module in (
        analytics,
        audits,
        loads,
        marts,
        models,
        monitoring,
        steps,
        streams,
        upkeep,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
REQUEST_STREAMS = {
    stream_cls.name: stream_cls
    for stream_cls in requests.RequestStream.__subclasses__()
}
STREAMS = [
    "bronze",
    "silver",
    "daily_revenue",
    "distinct_trips",
    "stage_health",
    "log_lag",
    *REQUEST_STREAMS,
]

OPTIONS = {
    "--root": {
        "required": True,
        "help": "storage root of the lake: a folder, or an hdfs:// or s3a:// URI",
    },
    "--format": {
        "choices": TABLE_FORMATS,
        "default": "parquet",
        "help": "format of the lake's tables",
    },
    "--to-root": {"required": True, "help": "storage root of the new lake"},
    "--to-format": {
        "choices": TABLE_FORMATS,
        "required": True,
        "help": "format of the new lake's tables",
    },
    "--max-rows": {"type": int, "default": 5_000_000, "help": "most rows in one file"},
    "--landing": {"required": True, "help": "folder in which deliveries arrive"},
    "--mode": {
        "choices": WRITE_MODES,
        "default": "overwrite",
        "help": "replace the tables (default) or add to them",
    },
    "--batch-id": {
        "help": "id of the run, like batch_20240410_020000_a1b2c3; repeat it to finish a stopped run"
    },
    "--site-id": {
        "type": int,
        "default": 1,
        "help": "number of this installation in the recorded gauges",
    },
    "--only-new": {
        "action": "store_true",
        "help": "skip deliveries whose name Bronze already holds",
    },
    "--evolve": {
        "action": "store_true",
        "help": "accept deliveries whose columns differ",
    },
    "--rules": {
        "help": "JSON file of quality rules to apply instead of the built-in ones"
    },
    "--strict": {
        "action": "store_true",
        "help": "also quarantine rows that only a null keeps out of Silver",
    },
    "--jdbc-url": {
        "help": f"address of the serving database (default: ${URL_VARIABLE})"
    },
    "--retry-delay": {
        "type": float,
        "default": daily.RETRY_DELAY_SECONDS,
        "help": "seconds before a stage's retry",
    },
    "--interval": {
        "help": "keep running and poll this often, like '1 minute'; by default stop once caught up"
    },
    "--data-dir": {"required": True, "help": "folder of the input tables"},
    "--output": {
        "help": "new Parquet folder for the whole result; by default its first rows are printed"
    },
    "folder": {"help": "folder for the JSON documents"},
    "destination": {"help": "folder for the copy"},
    "statement": {"help": "Spark SQL text"},
    "batch": {"help": "id of the batch"},
    "updates": {"help": "Parquet table of published zone changes"},
    "stream": {"choices": STREAMS},
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}


class Invocation:
    """Builds job inputs from a command's parsed options."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace) -> None:
        self.spark, self.options = spark, options

    @property
    def lake(self) -> Lake:
        return Lake(self.spark, self.options.root, self.options.format)

    @property
    def landing(self) -> Landing:
        return Landing(self.spark, self.options.landing)

    @cached_property
    def run(self) -> Run:
        run = Run.named(self.options.batch_id) if self.options.batch_id else Run.new()
        return replace(run, site_id=self.options.site_id)

    @property
    def rules(self) -> quality.Rules:
        if not self.options.rules:
            return quality.TRIP_RULES
        if not files.exists(self.spark, self.options.rules):
            raise FileNotFoundError(self.options.rules)
        return quality.parse_rules(files.read_text(self.spark, self.options.rules))

    @property
    def database(self) -> ServingDatabase | None:
        return ServingDatabase.from_environment(self.spark, self.options.jdbc_url)

    def deliver(self, df: DataFrame, subfolder: str = "") -> None:
        if self.options.output:
            df.write.parquet(f"{self.options.output}/{subfolder}")
        else:
            df.show(100, truncate=40)


# A handler returns an exit code, or None on success.
Handler = Callable[[Invocation], int | None]
COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}

_RUN_OPTIONS = ("--batch-id", "--site-id")
_LOAD_OPTIONS = ("--landing", "--only-new", "--evolve")
_VALIDATION_OPTIONS = ("--rules", "--strict")


def command(name: str, *options: str) -> Callable[[Handler], Handler]:
    """Register a command with the given ``OPTIONS``, using its docstring as help. ``--root`` also adds ``--format``."""
    if "--root" in options:
        options += ("--format",)

    def register(handler: Handler) -> Handler:
        COMMANDS[name] = (handler, options)
        return handler

    return register


def _print_json(result: object) -> None:
    print(json.dumps(result))


@command(
    "daily",
    "--root",
    "--mode",
    *_LOAD_OPTIONS,
    *_VALIDATION_OPTIONS,
    *_RUN_OPTIONS,
    "--jdbc-url",
    "--retry-delay",
)
def _daily(call: Invocation) -> None:
    """Run Bronze, Silver and Gold in order."""
    options = call.options
    metrics = daily.run_daily(
        call.lake,
        call.landing,
        options.mode,
        call.run,
        call.database,
        only_new=options.only_new,
        evolve=options.evolve,
        rules=call.rules,
        strict=options.strict,
        retry_delay_seconds=options.retry_delay,
    )
    _print_json({"batch_id": call.run.batch_id, **metrics})


@command("bronze", "--root", "--mode", *_LOAD_OPTIONS, *_RUN_OPTIONS)
def _bronze(call: Invocation) -> None:
    """Load landed trips and the zone lookup into Bronze."""
    options = call.options
    metrics = bronze.run_bronze(
        call.lake,
        call.landing,
        options.mode,
        call.run,
        options.only_new,
        options.evolve,
    )
    _print_json({"batch_id": call.run.batch_id, **metrics})


@command("silver", "--root", "--mode", *_VALIDATION_OPTIONS, *_RUN_OPTIONS)
def _silver(call: Invocation) -> None:
    """Validate Bronze rows and route them to Silver or Quarantine."""
    _print_json(
        silver.run_silver(
            call.lake, call.options.mode, call.run, call.rules, call.options.strict
        )
    )


@command("gold", "--root", "--mode", *_RUN_OPTIONS, "--jdbc-url")
def _gold(call: Invocation) -> None:
    """Build the four marts, and publish them if a database is given."""
    _print_json(gold.run_gold(call.lake, call.options.mode, call.run, call.database))


@command("publish", "--root", "--jdbc-url")
def _publish(call: Invocation) -> int:
    """Refresh the serving database from the stored marts."""
    if call.database is None:
        raise ValueError(f"name the serving database with --jdbc-url or {URL_VARIABLE}")
    statuses = publish.publish_marts(call.lake, call.database)
    _print_json(statuses)
    return int("failed" in statuses.values())


@command("validate", "--root")
def _validate(call: Invocation) -> None:
    """Print the four validation reports; fail if a mart can't be read."""
    for name, report in reporting.validate_gold(call.lake).items():
        print(name)
        report.show(truncate=40)


@command("reconcile", "--root", "--output")
def _reconcile(call: Invocation) -> None:
    """Reconcile daily row counts between Bronze and the downstream layers."""
    call.deliver(reporting.reconcile_layers(call.lake).orderBy("pickup_date"))


@command("health", "--root", "--output")
def _health(call: Invocation) -> None:
    """Report the latest gauges and triggered alerts, as separate tables if an output folder is given."""
    gauges_df = call.lake.stage_gauges.read()
    call.deliver(gauges.latest_health(gauges_df).orderBy(*gauges.GAUGE_KEYS), "gauges")
    call.deliver(
        gauges.evaluate_alerts(gauges_df).orderBy("run_id", ascending=False), "alerts"
    )


@command("export", "--root", "folder")
def _export(call: Invocation) -> None:
    """Write the dashboard's JSON documents."""
    _print_json(reporting.export_dashboard(call.lake, call.options.folder))


@command("sql", "--root", "statement", "--output")
def _sql(call: Invocation) -> None:
    """Run a SQL statement that references the lake's tables by name."""
    call.deliver(reporting.run_sql(call.lake, call.options.statement))


@command("rollback", "--root", "batch")
def _rollback(call: Invocation) -> None:
    """Roll back a batch in every layer and mart."""
    _print_json(
        {"rolled_back": corrections.rollback_batch(call.lake, call.options.batch)}
    )


@command("restate", "--root", "--landing", *_VALIDATION_OPTIONS, *_RUN_OPTIONS)
def _restate(call: Invocation) -> None:
    """Replace loaded deliveries with the reissued versions in a landing folder."""
    reissued_df = call.landing.read_trips()
    source_files = corrections.restate_deliveries(
        call.lake, reissued_df, call.run, call.rules, call.options.strict
    )
    _print_json({"batch_id": call.run.batch_id, "restated": sorted(source_files)})


@command("replay-quarantine", "--root", *_VALIDATION_OPTIONS, "--output")
def _replay_quarantine(call: Invocation) -> None:
    """Revalidate quarantined rows against relaxed rules, and move those that pass into Silver."""
    revalidated_df = corrections.replay_quarantine(
        call.lake, call.rules, call.options.strict
    )
    call.deliver(
        revalidated_df.groupBy("old_reason", "recovered", "new_reason").count()
    )


@command("update-zones", "--root", "updates", *_RUN_OPTIONS, "--output")
def _update_zones(call: Invocation) -> None:
    """Upsert published changes into the stored zone lookup."""
    changes_df = lookup.merge_zone_updates(
        call.lake, call.spark.read.parquet(call.options.updates), call.run
    )
    call.deliver(changes_df.filter("change_kind != 'unchanged'"))


@command("backfill-zones", "--root", "--output")
def _backfill_zones(call: Invocation) -> None:
    """Backfill zone names in Silver and the marts from the stored lookup."""
    call.deliver(lookup.backfill_zone_names(call.lake))


@command("zone-history", "--root", "--landing", "updates")
def _zone_history(call: Invocation) -> None:
    """Write the zone lookup history and a copy of Silver trips with point-in-time zone names."""
    trips_df = call.lake.silver_trips.read_finished()
    updates_df = call.spark.read.parquet(call.options.updates)
    _print_json(
        {
            "table": lookup.enrich_trips_with_zone_history(
                call.lake, trips_df, call.landing.read_zones(), updates_df
            ).path
        }
    )


@command("migrate", "--root", "--to-root", "--to-format")
def _migrate(call: Invocation) -> None:
    """Copy the lake to another root and table format, and verify the copy with checksums."""
    _print_json(
        layout.migrate_lake(
            call.lake, Lake(call.spark, call.options.to_root, call.options.to_format)
        )
    )


@command("compact", "--root", "destination", "--max-rows")
def _compact(call: Invocation) -> None:
    """Write a compacted copy of Silver, sorted by pickup time."""
    _print_json(
        {
            "table": layout.compact_silver(
                call.lake, call.options.destination, call.options.max_rows
            ).path
        }
    )


@command(
    "stream",
    "stream",
    "--root",
    "--landing",
    "--interval",
    *_VALIDATION_OPTIONS,
    *_RUN_OPTIONS,
)
def _stream(call: Invocation) -> None:
    """Run a stream over a landing folder, resuming from its checkpoint."""
    lake = call.lake
    landing = call.landing
    interval = call.options.interval
    match call.options.stream:
        case "bronze" if interval:
            return trips.BronzeStream(lake).poll(landing, call.run, interval)
        case "bronze":
            return trips.BronzeStream(lake).catch_up(landing, call.run)
        case "silver":
            stream = trips.SilverStream(lake, call.rules, call.options.strict)
            query = stream.start(
                trips.read_trip_stream(landing),
                landing.read_zones(),
                call.run,
                interval,
            )
        case "daily_revenue":
            stream = trips.DailyRevenueStream(lake, call.rules)
            query = stream.start(
                trips.read_trip_stream(landing), landing.read_zones(), interval
            )
        case "distinct_trips":
            query = trips.DeduplicatedTripStream(lake).start(
                trips.read_trip_stream(landing), interval
            )
        case "stage_health":
            query = StageHealthStream(lake).start(
                landing.stream(schemas.STAGE_GAUGES), interval
            )
        case "log_lag":
            query = LogLagStream(lake).start(
                landing.stream(schemas.API_REQUESTS), interval
            )
        case name:
            query = REQUEST_STREAMS[name](lake).start(
                landing.stream(schemas.API_REQUESTS), interval
            )
    query.awaitTermination()
    return None


@command("query", "query", "--data-dir", "--output")
def _query(call: Invocation) -> None:
    """Run a predefined query over a folder of input tables."""
    call.deliver(QUERIES[call.options.query](call.spark, call.options.data_dir))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all registered commands."""
    parser = argparse.ArgumentParser(
        prog="tripmart", description="Trip analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, creating a Spark session if none is provided."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tripmart").setLevel(logging.INFO)
    return (
        options.handler(
            Invocation(spark or build_session(f"tripmart {options.command}"), options)
        )
        or 0
    )
