"""Check that each query with reference SQL returns the same rows as DuckDB."""

from __future__ import annotations

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

import ordermill.queries
from ordermill.session import overriding
from tests.support import LARGE_DATA_CONF, assert_matches_sql


def _discover_queries_with_sql():
    for module_info in pkgutil.iter_modules(ordermill.queries.__path__):
        module = importlib.import_module(f"ordermill.queries.{module_info.name}")
        for name, statement in vars(module).items():
            if name.endswith("_SQL"):
                query = getattr(module, name.lower(), None) or getattr(
                    module, name.removesuffix("_SQL").lower()
                )
                yield query.__name__, (query, statement)


QUERIES = dict(_discover_queries_with_sql())


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark):
    """Return a completed comparison future for each selected query.

    Comparisons run concurrently because a single query leaves most cores idle.
    """
    tables_dir = request.getfixturevalue(f"{request.param}_dir")
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    query_names = [
        case["name"] for case in selected_cases if case["comparisons"] == request.param
    ]

    def compare(query, statement):
        assert_matches_sql(query(spark, tables_dir), tables_dir, statement)

    with overriding(
        spark, LARGE_DATA_CONF if request.param == "awkward" else {}
    ), ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare, *QUERIES[name]) for name in query_names}


@pytest.mark.parametrize("name", list(QUERIES))
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
