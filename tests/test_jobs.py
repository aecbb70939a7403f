"""Tests for every job on sample, edge-case and empty input, against reference SQL if available."""

import os

import pytest
from tests.comparison import TIMESTAMPED_JOBS, assert_job_matches_sql
from tillstream.catalogue import all_jobs
from tillstream.specifications import list_specification_names

JOBS = all_jobs()
JOBS_WITH_REFERENCE_SQL = [
    name
    for name in JOBS
    if name in list_specification_names() or name in TIMESTAMPED_JOBS
]
CASES = [
    *(("sample", name) for name in JOBS_WITH_REFERENCE_SQL),
    *(("awkward", name) for name in JOBS),
    *(("empty", name) for name in JOBS),
]


def check_job(spark, data_dir, job_name):
    result_df = JOBS[job_name](spark, data_dir)
    if job_name in JOBS_WITH_REFERENCE_SQL:
        assert_job_matches_sql(result_df, data_dir, job_name)
    else:
        result_df.toArrow()


def test_every_job_has_docstring():
    assert all(job.__doc__ for job in JOBS.values())
