"""Each job that has a reference SQL statement returns the same rows as DuckDB."""

import os

import duckdb
import pytest

from plantkit.plans import claims, oracle, prices, profile, telemetry
from plantkit.sources.tables import INPUT_TABLES, table_path
from tests.helpers import duck_rows, spark_rows

JOBS = {}
for module in (prices, claims, telemetry, profile):
    for name in oracle.oracle_queries():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


def _folders(data_dir):
    found = [os.path.join(data_dir, "sf0.01")]
    odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(data_dir, "odd")):
        odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        found.append(odd)
    return found


@pytest.mark.parametrize("name", sorted(oracle.oracle_queries()))
def test_job_matches_reference_sql(spark, data_dir, name):
    assert name in JOBS, f"no job named {name}"
    for base in _folders(data_dir):
        con = duckdb.connect()
        con.sql("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{table_path(base, table)}')")
        df = JOBS[name](spark, base)
        expected = duck_rows(con, oracle.oracle_queries()[name], df.columns)
        got = spark_rows(df)
        assert len(got) == len(expected), (base, len(got), len(expected))
        assert got == expected, base
