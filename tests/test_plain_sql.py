"""Tests that each job with a reference SQL query matches that query's results on typical and edge-case data."""

import itertools

import pytest

from coldaisle.catalog import discover_jobs
from coldaisle.plain_sql import build_job_sql
from tests.builders import DataFolder
from tests.odd_estate import populate_edge_cases
from tests.support import assert_same_rows, get_executed_plan, rows_of, run_sql

JOBS = {name: job for name, job in discover_jobs().items() if build_job_sql(job)}


@pytest.fixture(scope="module")
def estates(spark, data_dir, tmp_path_factory) -> dict[str, str]:
    return {
        "usual": data_dir,
        "odd": populate_edge_cases(DataFolder(tmp_path_factory.mktemp("odd"))),
    }


@pytest.fixture(scope="module")
def results(ahead_of_time, spark, estates):
    def run_job(case):
        job_name, dataset = case
        result_df = JOBS[job_name](spark, estates[dataset])
        return rows_of(result_df), get_executed_plan(result_df)

    return ahead_of_time(run_job)


@pytest.mark.parametrize(
    "case", list(itertools.product(JOBS, ["usual", "odd"])), ids="-".join
)
def test_job_matches_reference_sql(case, results, estates):
    (job_name, dataset), (rows, plan) = case, results[case].result()
    assert rows or dataset == "odd"
    assert_same_rows(rows, run_sql(build_job_sql(JOBS[job_name]), estates[dataset]))
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )
