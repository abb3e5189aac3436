"""Check that jobs match their reference SQL, if any, on typical, edge-case and empty tables."""

import pytest

from feira.jobs import JOBS
from feira.plain_sql import SQL_FILES
from tests.support.compare import Result, assert_results_equal, run_reference_query
from tests.support.running import side_by_side


@pytest.fixture(scope="module")
def result_of(request, spark, shops):
    def run_job(shop, job):
        return Result.of(JOBS[job](spark, shops[shop]))

    with side_by_side(
        request, test_job_gives_what_its_sql_states, run_job
    ) as get_result:
        yield get_result


@pytest.mark.parametrize("job", [name for name in JOBS if name in SQL_FILES])
@pytest.mark.parametrize("shop", ["usual", "awkward", "empty"])
def test_job_gives_what_its_sql_states(result_of, shops, shop, job):
    assert_results_equal(
        result_of(shop=shop, job=job), run_reference_query(job, shops[shop])
    )
