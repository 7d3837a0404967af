"""Tests that every job with a SQL spec returns exactly the result of that spec."""

import pytest

from tests.support import assert_matches_spec
from tiffin.jobs.catalog import JOBS
from tiffin.jobs.specs import has_sql_spec


@pytest.mark.parametrize(
    "name",
    [
        pytest.param(job, marks=pytest.mark.job(job))
        for job in JOBS
        if has_sql_spec(job)
    ],
)
def test_job_matches_sql_spec(run, name):
    assert_matches_spec(run.result, name, run.input_dir)
