"""Tests that the lake stays consistent when randomly ordered loads and corrections crash at a random write and are retried."""

import itertools
import random
from contextlib import suppress
from datetime import timedelta

import pytest

from tests import lakes, rows
from tests.comparison import assert_same_rows
from tripmart import schemas
from tripmart.jobs import corrections, lookup
from tripmart.jobs.gold import run_gold
from tripmart.jobs.silver import run_silver
from tripmart.operators import marts, quality
from tripmart.operators.trips import to_silver
from tripmart.sources.inputs import create_dataframe
from tripmart.sources.tables import Table


class RandomJobScenario:
    """Generates random jobs and tracks the expected lake state in plain Python."""

    def __init__(self, lake, draw):
        self.lake, self.draw = lake, draw
        self.landed = {}
        self.loaded = {}
        self.lookup_day = 1
        self.rules = quality.TRIP_RULES
        self.zones = {zone[0]: zone for zone in rows.ZONES}

    def trips(self):
        overrides = [
            {},
            {},
            {},
            {"trip_distance": 0.0},
            {"passenger_count": 0},
            {"total_amount": -1.0},
        ]
        return [
            rows.make_trip(
                *self.draw.choices(range(1, 8), k=2),
                pickup=rows.MONDAY + timedelta(hours=self.draw.randrange(60)),
                fare=float(self.draw.randrange(50)),
                **self.draw.choice(overrides),
            )
            for _ in range(self.draw.randrange(1, 7))
        ]

    def load(self, day):
        delivery = {f"{day}.parquet": self.trips()}
        self.landed |= delivery
        self.loaded = {
            file_name: (day, trips) for file_name, trips in self.landed.items()
        } | self.loaded
        return lambda: lakes.load(self.lake, day, delivery, rules=self.rules)

    def roll_back(self, day):
        batch_day = self.draw.choice(
            [load_day for load_day, _ in self.loaded.values()] or [day]
        )
        self.loaded = {
            file_name: load
            for file_name, load in self.loaded.items()
            if load[0] != batch_day
        }
        steps = [
            lambda: corrections.rollback_batch(self.lake, rows.run(batch_day).batch_id)
        ]
        if batch_day == self.lookup_day:
            self.lookup_day = day
            steps.append(self.load(day))
        return lambda: [step() for step in steps]

    def restate(self, day):
        file_name = self.draw.choice(sorted(self.landed))
        trips = self.trips()
        self.loaded[file_name] = (day, trips)
        restated_df = rows.create_df(
            self.lake.spark, [trip | {"source_file": file_name} for trip in trips]
        )
        return lambda: corrections.restate_deliveries(
            self.lake, restated_df, rows.run(day), self.rules
        )

    def relax_a_rule(self, day):
        rule = self.draw.choice([self.rules[3], self.rules[6]])
        self.rules = quality.replace_rule_condition(
            self.rules, rule.reason, rule.condition.replace("> 0", ">= 0")
        )
        return lambda: corrections.replay_quarantine(self.lake, self.rules)

    def rename_a_zone(self, day):
        location_id = self.draw.randrange(1, 8)
        self.zones[location_id] = (
            location_id,
            "North",
            self.draw.choice([f"Name {day}", "Market", None]),
            "Core",
        )
        lake, run = self.lake, rows.run(day)
        update_df = create_dataframe(
            lake.spark,
            [(*self.zones[location_id], day, run.ingested_at)],
            schemas.ZONE_UPDATES,
        )
        return lambda: (
            lookup.merge_zone_updates(lake, update_df, run),
            lookup.backfill_zone_names(lake),
        )

    def rebuild_silver(self, day):
        return lambda: (
            run_silver(self.lake, "overwrite", rules=self.rules),
            run_gold(self.lake, "append"),
        )

    def check(self):
        bronze_rows = [
            trip
            | {
                "source_file": file_name,
                "batch_id": rows.run(day).batch_id,
                "ingested_at": rows.run(day).ingested_at,
            }
            for file_name, (day, trips) in self.loaded.items()
            for trip in trips
        ]
        bronze_df = rows.create_df(self.lake.spark, bronze_rows, schemas.BRONZE_TRIPS)
        silver_df = to_silver(
            bronze_df, rows.zones(self.lake.spark, self.zones.values()), self.rules
        )
        quarantine_df = quality.rejected_rows(bronze_df, self.rules)
        expected_tables = {
            "bronze_trips": bronze_df,
            "silver_trips": silver_df,
            "quarantine_trips": quarantine_df,
        }
        for table_name, expected_df in (
            expected_tables
            | marts.build_all_marts(marts.build_mart_totals(silver_df, quarantine_df))
        ).items():
            assert_same_rows(
                self.lake.layer_tables()[table_name].read_finished(), expected_df
            )


def crash_after_writes(max_writes, job):
    """Run ``job``, simulating a crash on any table write after the first ``max_writes``."""
    write_counter = itertools.count()

    def inject_crash(method):
        def wrapper(*args, **kwargs):
            if next(write_counter) >= max_writes:
                raise lakes.Killed
            return method(*args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch, suppress(lakes.Killed):
        for method_name in ("_save", "declare", "mark_finished", "clear_partitions"):
            patch.setattr(Table, method_name, inject_crash(getattr(Table, method_name)))
        job()


@pytest.mark.slow
@pytest.mark.parametrize("seed", range(12))
def test_lake_matches_clean_load_after_crash_and_retry(lake, seed):
    rng = random.Random(seed)
    scenario = RandomJobScenario(lake, rng)
    job_factories = [
        scenario.load,
        scenario.roll_back,
        scenario.restate,
        scenario.relax_a_rule,
        scenario.rename_a_zone,
    ] * 2
    job_factories = [
        scenario.load,
        scenario.load,
        *rng.sample([*job_factories, scenario.rebuild_silver], len(job_factories) + 1),
    ]
    for day, job_factory in enumerate(job_factories, start=1):
        job = job_factory(day)
        max_writes = rng.randrange(16)
        print(f"day {day}: {job_factory.__name__}, stopped after {max_writes} writes")
        crash_after_writes(max_writes, job)
        job()
        scenario.check()
