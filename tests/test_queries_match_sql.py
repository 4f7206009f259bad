"""Check that every query with reference SQL returns the same result as that SQL.

The edge-case tables (`odd_tables`) run with settings that force the large-table plans,
which test-sized data would otherwise never trigger.
"""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

import clickloom.queries
from tests.conftest import LARGE_TABLE_SETTINGS
from tests.support import assert_matches_sql

SETTINGS = {"odd_tables": LARGE_TABLE_SETTINGS, "tiny_tables": {}}


def queries_with_sql():
    for module_info in pkgutil.iter_modules(
        clickloom.queries.__path__, "clickloom.queries."
    ):
        members = vars(importlib.import_module(module_info.name))
        for name, query in members.items():
            sql = members.get(f"{name.upper()}_SQL")
            if sql and callable(query) and query.__module__ == module_info.name:
                yield pytest.param(query, sql, id=name)


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since queries on tables this small spend most of their time waiting."""

    def run_query(query, data_dir, settings):
        session = spark.newSession()
        for key, value in settings.items():
            session.conf.set(key, value)
        return query(session, data_dir).toArrow()

    futures = {}
    with ThreadPoolExecutor(5) as pool:
        for item in request.session.items:
            if item.module is request.module:
                query, fixture_name = (
                    item.callspec.params[name] for name in ("query", "tables")
                )
                data_dir = request.getfixturevalue(fixture_name)
                futures[query, fixture_name] = pool.submit(
                    run_query, query, data_dir, SETTINGS[fixture_name]
                )
        yield futures


@pytest.mark.parametrize(("query", "sql"), list(queries_with_sql()))
@pytest.mark.parametrize("tables", SETTINGS)
def test_query_matches_reference_sql(request, results, query, sql, tables):
    assert_matches_sql(
        results[query, tables].result(), sql, request.getfixturevalue(tables)
    )
