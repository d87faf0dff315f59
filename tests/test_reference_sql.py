"""Every job that has reference SQL returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import pytest

from matchfold import jobs
from matchfold.plans import sql
from tests.compare import assert_same_rows, duckdb_rows

CASES = sorted(sql.available())


@pytest.mark.parametrize("name", CASES)
def test_job_equals_reference_sql(spark, sf01, name):
    cols, want = duckdb_rows(sf01, sql.load(name))
    df = getattr(jobs, name)(spark, sf01)
    assert df.columns == cols, f"{name}: columns {df.columns} != {cols}"
    got = [tuple(r) for r in df.collect()]
    assert_same_rows(got, want, name)


@pytest.mark.parametrize("name", CASES)
def test_job_equals_reference_sql_on_odd_rows(spark, odd_dir, name):
    cols, want = duckdb_rows(odd_dir, sql.load(name))
    df = getattr(jobs, name)(spark, odd_dir)
    got = [tuple(r) for r in df.collect()]
    assert_same_rows(got, want, name)
