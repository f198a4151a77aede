"""Every job that has a result SQL file returns the same rows as that
SQL run by DuckDB over the same tables."""

import os

import pytest

from salescast.plans import jobs, result_sql
from tests.compare import assert_same, duck_rows, spark_rows

NAMES = sorted(result_sql.all_queries())


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_result_sql(spark, small_dir, name):
    job = getattr(jobs, name)
    got = spark_rows(job(spark, small_dir))
    want = duck_rows(small_dir, result_sql.load(name))
    assert_same(got, want)
