"""Tests that each job with a SQL file returns the same rows as running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import assert_matches_sql, write_store
from tourledger.jobs import JOBS
from tourledger.sqltext import load_sql, sql_files


@pytest.fixture(scope="module")
def comparisons(request, spark, sample, tmp_path_factory):
    """Run the selected comparisons concurrently, since a job uses only one core on small tables."""
    edge_case_store = write_store(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )
    store_paths = {"awkward": edge_case_store, "sample": sample}

    def compare(name, data):
        return assert_matches_sql(
            JOBS[name](spark, store_paths[data]), store_paths[data], load_sql(name)
        )

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if test.parent is request.node
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["awkward", "sample"])
@pytest.mark.parametrize("name", [name for name in JOBS if name in sql_files()])
def test_job_matches_reference_sql(comparisons, name, data):
    row_count = comparisons[name, data].result()
    assert (
        row_count or data == "sample"
    ), "every job must find something in the awkward rows"
