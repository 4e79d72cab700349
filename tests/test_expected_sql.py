"""Every job that has SQL stating its result returns the same rows as that SQL, at sf0.01
and on the odd tables (nulls, repeated rows and keys)."""

from __future__ import annotations

import pytest

from loanlake.plans import jobs, expected_sql, expected_sql_names
from tests.compare import assert_same_rows, duckdb_result


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", expected_sql_names())
def test_job_matches_its_sql(spark, data_dir, name, folder):
    source = str(data_dir / folder)
    actual = getattr(jobs, name)(spark, source).toPandas()
    expected = duckdb_result(source, expected_sql(name))
    assert_same_rows(actual, expected)
