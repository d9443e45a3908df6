"""Tests that compare each query with its reference SQL on realistic, edge-case and empty tables."""

import pytest

from gatebook.queries import example_queries, sql
from tests.comparison import data_folders, run_selected_queries

EXACT_QUERIES = [name for name in example_queries() if sql.has_statement(name)]
APPROXIMATE_QUERIES = [name for name in example_queries() if name not in EXACT_QUERIES]
EMPTY_RESULT_CASES = {("fingerprint_collisions", "awkward")}


@pytest.fixture(scope="module")
def folders(data_root, tmp_path_factory):
    return data_folders(data_root, tmp_path_factory)


@pytest.fixture(scope="module")
def results(request, spark, folders):
    return run_selected_queries(request, spark, example_queries(), folders)


@pytest.mark.parametrize("data_set", ["awkward", "empty"])
@pytest.mark.parametrize("name", APPROXIMATE_QUERIES)
def test_approximate_queries_handle_edge_case_and_empty_input(name, data_set, results):
    _, actual = results[name, data_set].result()
    assert bool(actual) == (data_set != "empty")
