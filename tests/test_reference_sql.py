"""Every job with a reference statement returns exactly what the SQL states."""

from __future__ import annotations

import pytest

from carepay import jobs
from carepay.plans import reference_sql
from tests.compare import assert_same, duckdb_rows, spark_rows


@pytest.mark.parametrize("name", reference_sql.names())
def test_job_matches_reference_sql(spark, sf001, name):
    job = getattr(jobs, name)
    assert_same(spark_rows(job(spark, sf001)), duckdb_rows(sf001, reference_sql.statement(name)), name)
