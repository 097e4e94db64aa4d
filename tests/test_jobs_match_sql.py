"""Every job with reference SQL returns the same rows as that SQL, at sf0.01."""

from __future__ import annotations

import pytest

from graphbridge import copy_jobs, jobs, order_jobs
from graphbridge.sql import expected_sql
from tests.rows import bag, diff, duck, spark_rows

JOBS = {name: next((getattr(m, name) for m in (jobs, copy_jobs, order_jobs) if hasattr(m, name)), None) for name in expected_sql()}
CASES = sorted(name for name, job in JOBS.items() if job)


@pytest.mark.parametrize("name", CASES)
def test_job_matches_sql(spark, sf_medium, name):
    got = JOBS[name](spark, sf_medium)
    want = duck(sf_medium, expected_sql()[name])
    a, b = bag(spark_rows(got)), bag(want)
    assert a == b, f"{name}: {len(got.columns)} columns\n" + diff(a, b)


@pytest.mark.parametrize("name", CASES)
def test_job_matches_sql_on_odd_rows(spark, data_root, name):
    folder = f"{data_root}/odd"
    got = JOBS[name](spark, folder)
    want = duck(folder, expected_sql()[name])
    a, b = bag(spark_rows(got)), bag(want)
    assert a == b, f"{name}\n" + diff(a, b)
