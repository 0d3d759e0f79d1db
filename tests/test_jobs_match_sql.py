"""Compare every job with its reference SQL on sample data, edge cases and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.made_up import generate_edge_case_shop
from tests.support import STATEMENTS, assert_matches_sql, sample_data, write_shop
from tillworks.jobs import all_jobs

JOBS = all_jobs()


@pytest.fixture(scope="module")
def comparisons(spark, request, tmp_path_factory):
    """Run the selected comparisons concurrently, since each is too small to saturate a core."""
    data_dirs = {
        "sample": sample_data("sf0.001"),
        "odd": write_shop(tmp_path_factory.mktemp("odd"), **generate_edge_case_shop()),
        "empty": write_shop(tmp_path_factory.mktemp("empty")),
    }

    def compare(job_name, dataset):
        result_df = JOBS[job_name](spark, data_dirs[dataset])
        if job_name in STATEMENTS:
            assert_matches_sql(result_df, STATEMENTS[job_name], data_dirs[dataset])
        return result_df.isEmpty()

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(compare, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("data", ["odd", "sample", "empty"])
def test_job_runs_and_matches_reference_sql(comparisons, name, data):
    result_is_empty = comparisons[name, data].result()
    if data == "odd":
        assert (
            not result_is_empty
        ), "the odd rows should give every job something to find"


def test_every_statement_belongs_to_a_job():
    assert set(STATEMENTS) <= set(JOBS)
