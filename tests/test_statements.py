"""Tests that every job with a reference SQL statement returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from caudal.jobs import JOBS_BY_NAME
from caudal.statements import load_job_sql
from tests.support import assert_matches_sql, write_tables

JOBS_WITH_SQL = [name for name, job in JOBS_BY_NAME.items() if load_job_sql(job)]
# Dummy secret for testing. It must match the salt that the masking SQL assumes.
JOB_OPTIONS = {"column_masking": {"salt": "example-secret"}}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark, cluster, small, awkward, tmp_path_factory):
    """Yield a future per selected job that compares it with its SQL on one dataset, run concurrently for speed."""
    session, data_dir = {
        "sample": (spark, small),
        "awkward": (cluster, awkward),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("empty"))),
    }[request.param]

    def compare_with_sql(name: str) -> None:
        assert_matches_sql(
            JOBS_BY_NAME[name](session, data_dir, **JOB_OPTIONS.get(name, {})),
            JOBS_BY_NAME[name],
            data_dir,
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            case["job"]: pool.submit(compare_with_sql, case["job"])
            for case in cases
            if case["comparisons"] == request.param
        }


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_its_sql(comparisons, job):
    comparisons[job].result()
