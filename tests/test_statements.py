"""Tests that compare each query expressible in SQL with its reference statement."""

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest

from hyetal.plans.load import EmptyInputError
from hyetal.queries.catalog import discover_queries
from hyetal.queries.statements import load_sql
from tests.duck import assert_matches_sql
from tests.rows import collect_sorted_rows

QUERIES = discover_queries()
QUERIES_WITH_SQL = {
    name: name
    for name in QUERIES
    if (files("hyetal.queries") / f"sql/{name}.sql").is_file()
}
QUERIES_WITH_SQL["rebuild_hourly"] = "hourly_first_reading"
QUERIES_REQUIRING_INPUT = ("load_bronze", "sink_insert_ignore")


@pytest.fixture(scope="module")
def comparisons() -> dict:
    return {}


@pytest.fixture
def matching_rows(spark, request, comparisons):
    """Provide a function that checks a query against its reference SQL and returns the row count.

    A tiny Spark job leaves most cores idle, so the first case of a parametrized test runs all
    selected cases concurrently. Each case then reports its own cached result.
    """

    def compare_with_sql(input_dir: str, name: str) -> int:
        return assert_matches_sql(
            QUERIES[name](spark, input_dir), input_dir, load_sql(QUERIES_WITH_SQL[name])
        )

    def get_comparison_result(input_dir: str, name: str) -> int:
        if input_dir not in comparisons:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            query_names = [case.callspec.params["name"] for case in cases]
            with ThreadPoolExecutor(max_workers=6) as pool:
                comparisons[input_dir] = {
                    query_name: pool.submit(compare_with_sql, input_dir, query_name)
                    for query_name in query_names
                }
        return comparisons[input_dir][name].result()

    return get_comparison_result


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(matching_rows, small_inputs, name):
    matching_rows(small_inputs, name)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_without_small_data_optimizations(
    matching_rows, odd_inputs, as_if_large, name
):
    assert matching_rows(odd_inputs, name) > 0


@pytest.mark.parametrize(
    "name", [name for name in QUERIES_WITH_SQL if name not in QUERIES_REQUIRING_INPUT]
)
def test_matches_sql_on_empty_tables(matching_rows, empty_inputs, name):
    matching_rows(empty_inputs, name)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_estimates_handle_empty_tables(spark, empty_inputs, name):
    grand_totals = {"approx_distinct_readings": [("all", 0, 0, 0)]}
    assert collect_sorted_rows(QUERIES[name](spark, empty_inputs)) == grand_totals.get(
        name, []
    )


@pytest.mark.parametrize("name", QUERIES_REQUIRING_INPUT)
def test_load_raises_on_empty_input(spark, empty_inputs, name):
    with pytest.raises(EmptyInputError):
        QUERIES[name](spark, empty_inputs)
