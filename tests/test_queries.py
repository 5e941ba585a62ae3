"""Tests that every query with a reference SQL definition returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from groundstop.definitions import has_sql_definition
from groundstop.errors import MissingDeliveryError
from groundstop.registry import QUERIES
from tests.support import assert_matches_sql

CASES = [
    (name, folder)
    for folder in ("sample_dir", "awkward_dir", "empty_dir")
    for name in QUERIES
    if has_sql_definition(name)
    and (name, folder) != ("load_flights_to_ods", "empty_dir")
]
STORAGE_CLEANUP_QUERY = "warehouse_free_replaced_data"
ESTIMATE_QUERIES = [
    name
    for name in QUERIES
    if not has_sql_definition(name) and name != STORAGE_CLEANUP_QUERY
]

# Output schemas that downstream consumers depend on, keyed by query name.
PUBLISHED_COLUMNS = dict(
    entry.split(":")
    for entry in Path(__file__)
    .with_name("published_columns.txt")
    .read_text()
    .split("\n\n")
)


def run_and_check_columns(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    if name in PUBLISHED_COLUMNS:
        assert result_df.dtypes == [
            tuple(column.split()) for column in PUBLISHED_COLUMNS[name].split(",")
        ]
    return result_df


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""

    def compare_with_sql(name, data_dir):
        assert_matches_sql(run_and_check_columns(spark, name, data_dir), name, data_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["folder"]): pool.submit(
            compare_with_sql, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "folder"), CASES)
def test_query_matches_sql_definition(comparisons, name, folder):
    comparisons[name, folder].result()


def test_monthly_load_raises_when_file_is_missing(spark, empty_dir):
    with pytest.raises(MissingDeliveryError):
        QUERIES["load_flights_to_ods"](spark, empty_dir)


def test_storage_cleanup_report_includes_empty_tables(spark, empty_dir):
    report_df = run_and_check_columns(spark, STORAGE_CLEANUP_QUERY, empty_dir)
    assert [row[1:] for row in report_df.collect()] == [(0, 0, 0)] * 8


@pytest.mark.parametrize("name", ESTIMATE_QUERIES)
def test_estimates_and_models_return_no_rows_for_empty_input(spark, empty_dir, name):
    assert run_and_check_columns(spark, name, empty_dir).isEmpty()
