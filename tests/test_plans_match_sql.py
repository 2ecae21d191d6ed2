"""Test predefined queries against their reference SQL, where available, on typical, edge-case and empty tables."""

import pytest

from tests.comparison import assert_matches_sql
from tripmart.plans import analytics, audits, loads, marts, monitoring, steps


def queries_with_sql(*modules):
    return [
        pytest.param(query, getattr(module, f"{name.upper()}_SQL"), id=name)
        for module in modules
        for name, query in vars(module).items()
        if getattr(query, "__module__", None) == module.__name__
        and hasattr(module, f"{name.upper()}_SQL")
    ]


@pytest.mark.parametrize(
    ("query", "statement"),
    queries_with_sql(steps, marts, audits, analytics, monitoring),
)
def test_query_matches_reference_sql(spark, any_dir, query, statement):
    assert_matches_sql(query(spark, any_dir), any_dir, statement)
