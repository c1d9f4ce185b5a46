"""Test that every query with a SQL equivalent matches its reference SQL."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from tankledger.cli import commands
from tests.support import assert_matches_sql

# These queries round to two decimal places, and exact ties may round in either direction.
TOLERANCES = {"player_report": 0.0100001, "top_tanks": 0.0100001}


def get_reference_sql() -> dict[str, str]:
    """Return the reference SQL from each query's companion `_sql` module, keyed by query name."""
    modules = {name: f"{query.__module__}_sql" for name, query in commands().items()}
    return {
        name: sql
        for name, module in modules.items()
        if importlib.util.find_spec(module)
        and (sql := getattr(importlib.import_module(module), name.upper(), None))
    }


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected comparisons concurrently, since a single query on small tables leaves most cores idle."""

    def compare(name):
        assert_matches_sql(
            commands()[name](spark, data_dir),
            data_dir,
            get_reference_sql()[name],
            TOLERANCES.get(name, 1e-9),
        )

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(compare, name) for name in dict.fromkeys(query_names)}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", get_reference_sql())
def test_query_matches_sql(comparisons, name):
    comparisons[name].result()
