"""Check that every query with a SQL equivalent returns the same result as that SQL in DuckDB."""

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from patronlens import queries
from tests.support import assert_same_rows, write_data_folder, line, read_rows, run_sql


def queries_with_sql() -> dict:
    """Pair each query function with the same-named SQL statement in its sibling `_sql` module."""
    pairs = {}
    for module in pkgutil.iter_modules(queries.__path__, "patronlens.queries."):
        if module.name.endswith("_sql"):
            statements = vars(importlib.import_module(module.name))
            query_module = importlib.import_module(module.name.removesuffix("_sql"))
            for name, query in inspect.getmembers(query_module, inspect.isfunction):
                if (
                    query.__module__ == query_module.__name__
                    and name.upper() in statements
                ):
                    pairs[name] = query, statements[name.upper()]
    return pairs


QUERY_SQL_PAIRS = queries_with_sql()
CASES = [
    (fixture_name, name)
    for fixture_name in ("sample_dir", "odd_dir")
    for name in QUERY_SQL_PAIRS
]
CASES += [
    ("no_sales_dir", name)
    for name in QUERY_SQL_PAIRS
    if not name.startswith(("shop_", "warehouse_"))
]


@pytest.fixture(scope="module")
def no_sales_dir(tmp_path_factory, odd_dir) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("no_sales"),
        order_lines=[line(1, "A", "1/5/2023", "-1"), line(2, None, "soon", "5")],
        order_feed=[],
        line_corrections=[],
        **{
            table: read_rows(odd_dir, table)
            for table in ("model_params", "training_runs")
        },
    )


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Submit all selected cases to a thread pool, since one small query leaves most cores idle."""

    def assert_matches_sql(data_dir: str, name: str) -> None:
        query, sql = QUERY_SQL_PAIRS[name]
        assert_same_rows(query(spark, data_dir), run_sql(data_dir, sql))

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (fixture_name, name): pool.submit(
            assert_matches_sql, request.getfixturevalue(fixture_name), name
        )
        for fixture_name, name in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(comparisons, case):
    comparisons[case].result()
