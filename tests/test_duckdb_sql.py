"""The Spark jobs against independent DuckDB statements of the same results."""

import math
import os

import duckdb
import pytest

from tidemark.plans import duckdb_reports, duckdb_sql, jobs
from tidemark.sources.tables import TABLE_NAMES

STATEMENTS = duckdb_sql.STATEMENTS | duckdb_reports.STATEMENTS


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _split(row):
    """(exact part, float part) of a row: floats may differ in the last bits with summation order."""
    exact = tuple(v if not isinstance(v, float) else "<float>" for v in row)
    return exact, tuple(v for v in row if isinstance(v, float))


def _same(got, expected):
    if len(got) != len(expected):
        return False
    for g, e in zip(sorted(map(_split, got), key=repr), sorted(map(_split, expected), key=repr)):
        if g[0] != e[0] or not all(math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-15) for a, b in zip(g[1], e[1])):
            return False
    return True


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    """A folder of landed tables and a DuckDB connection with a view per table."""
    root = os.path.join(data_root, request.param)
    if not os.path.isdir(root):
        pytest.skip(f"no {request.param} tables")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(root, name + '.parquet')}')")
    return root, con


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_equals_statement(spark, tables, name):
    root, duck = tables
    df = getattr(jobs, name)(spark, root)
    rel = duck.sql(STATEMENTS[name])
    assert [c.lower() for c in rel.columns] == df.columns
    expected = [tuple(_norm(v) for v in row) for row in rel.fetchall()]
    got = [tuple(_norm(v) for v in row) for row in df.collect()]
    assert _same(got, expected)
