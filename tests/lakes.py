"""Test helpers for loading a small lake, injecting job failures and comparing lakes."""

import shutil
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql.functions import udf

from tests import rows
from tests.comparison import assert_same_rows
from tripmart.jobs.daily import run_daily
from tripmart.sources.lake import Lake
from tripmart.sources.landing import Landing
from tripmart.sources.tables import Table


class Killed(BaseException):
    """Simulates a process crash. Extends ``BaseException`` so that retry logic does not catch it."""


@contextmanager
def failing_at(method, table_name, error=Killed, after=False, times=1):
    """Patch a ``Table`` method to raise for the named table, before or after the original method runs."""
    original_method = getattr(Table, method)
    pending_errors = [error] * times

    def failing_method(table, *args, **kwargs):
        if not pending_errors or Path(table.path).name != table_name:
            return original_method(table, *args, **kwargs)
        if after:
            original_method(table, *args, **kwargs)
        raise pending_errors.pop()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, method, failing_method)
        yield
    assert not pending_errors, f"{method} of {table_name} was not called {times} times"


def with_read_counter(df, accumulator):
    """Return ``df`` with a pass-through filter that increments ``accumulator`` each time a task reads a row."""

    @udf("boolean")
    def count_row():
        accumulator.add(1)
        return True

    return df.filter(count_row())


@contextmanager
def rows_read_from(table):
    """Yield an accumulator that counts the rows read from ``table`` inside the ``with`` block."""
    original_read = Table.read
    accumulator = table.spark.sparkContext.accumulator(0)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            Table,
            "read",
            lambda t: (
                with_read_counter(original_read(t), accumulator)
                if t == table
                else original_read(t)
            ),
        )
        yield accumulator


def get_landing(lake):
    return Landing(lake.spark, f"{lake.root}-landing")


def load(lake, day, deliveries, zones=rows.ZONES, **options):
    """Write ``deliveries`` (trip lists keyed by name) to the landing folder and run that day's job in append mode."""
    landing = get_landing(lake)
    rows.deliver_zones(Path(landing.path), zones)
    for name, trips in deliveries.items():
        rows.deliver(Path(landing.path), name, trips)
    return run_daily(
        lake,
        landing,
        "append",
        rows.run(day),
        only_new=True,
        retry_delay_seconds=0,
        **options,
    )


def copy_lake(source, target):
    """Copy the ``source`` lake and its landing folder to ``target``, which is much faster than reloading the data."""
    shutil.copytree(source.root, target.root)
    shutil.copytree(get_landing(source).path, get_landing(target).path)
    return target


def create_sibling_lake(lake):
    """Return a separate, empty lake next to ``lake``."""
    return Lake(lake.spark, f"{lake.root}-sibling")


def assert_same_tables(lake, expected, ignoring=()):
    for name in lake.layer_tables().keys() - set(ignoring):
        assert_same_rows(
            lake.layer_tables()[name].read(), expected.layer_tables()[name].read()
        )


def get_file_mtimes(lake, path_substring=""):
    """Return the modification time of each lake file whose path contains ``path_substring``."""
    paths = (
        path
        for path in Path(lake.root).rglob("*")
        if path.is_file() and path_substring in str(path)
    )
    return {path: path.stat().st_mtime_ns for path in paths}
