"""Compare every query with a brute-force implementation and, where available, its reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import duckdb
import pytest

from tests.expected import ExpectedResults
from tests.odd_tables import SCHEMAS
from tests.support import assert_query_result, assert_same_rows, collect_sorted_rows
from twinsift.queries.catalogue import get_all_queries
from twinsift.queries.sql import list_sql_queries, get_query_sql

QUERIES = get_all_queries()

SAMPLE_QUERIES = [
    "jaccard_join",
    "estimate_join",
    "lsh_candidates",
    "contained_articles",
    "similar_groups",
]

get_expected_results = cache(ExpectedResults)


def run_duckdb_query(name, data_dir):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.sql(get_query_sql(name))
        return result.columns, result.fetchall()


def started(request, spark, data_dir):
    """Run the selected tests' queries concurrently, since one small query leaves most cores idle."""

    def run_query(name):
        result_df = QUERIES[name](spark, data_dir)
        return result_df.columns, collect_sorted_rows(result_df)

    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    dependent_items = [
        item for item in module_items if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_query, name)
            for name in reversed(
                {item.callspec.params["name"]: 0 for item in dependent_items}
            )
        }


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, odd_dir):
    return started(request, spark, odd_dir)


@pytest.fixture(scope="module")
def under_tight_limits(request, tight_spark, odd_dir):
    return started(request, tight_spark, odd_dir)


@pytest.fixture(scope="module")
def on_no_rows(request, spark, empty_dir):
    return started(request, spark, empty_dir)


@pytest.fixture(scope="module")
def on_samples(request, spark, sample_dir):
    return started(request, spark, sample_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_brute_force_on_edge_cases(name, on_odd_rows, odd_dir):
    _, rows = on_odd_rows[name].result()
    assert rows
    assert_query_result(name, rows, get_expected_results(odd_dir))


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql_on_edge_cases(name, on_odd_rows, odd_dir):
    (columns, rows), (sql_columns, sql_rows) = on_odd_rows[
        name
    ].result(), run_duckdb_query(name, odd_dir)
    assert columns == sql_columns
    assert_same_rows(rows, sql_rows)


@pytest.mark.parametrize(
    "name",
    ["centred_groups", *(name for name in QUERIES if name.startswith("approx_"))],
)
def test_queries_with_multiple_valid_results_are_deterministic_across_plans(
    name, on_odd_rows, under_tight_limits
):
    assert on_odd_rows[name].result() == under_tight_limits[name].result()


@pytest.mark.parametrize("name", SAMPLE_QUERIES)
def test_query_matches_reference_sql_on_sample_tables(name, on_samples, sample_dir):
    assert_same_rows(
        on_samples[name].result()[1], run_duckdb_query(name, sample_dir)[1]
    )
