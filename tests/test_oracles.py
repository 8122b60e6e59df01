"""Jobs whose result plain SQL can state, compared with that SQL run in DuckDB."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duckdb_rows, spark_rows
from trackerlake import jobs
from trackerlake.oracles import ORACLE_SQL


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_dir, scratch, name, size):
    source = f"{data_dir.rstrip('/')}/{size}"
    df = getattr(jobs, name)(spark, source)
    assert_same(spark_rows(df), duckdb_rows(source, ORACLE_SQL[name], df.columns))
