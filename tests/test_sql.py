"""Every job that has SQL matches it on the small and odd tables."""

import math

import duckdb
import pytest

from rankforge.plans import crawl, letor
from rankforge.plans.sql import statements

TABLES = ["crawl_records", "id_list", "pagerank_lines", "topics", "judgments", "letor_lines",
          "letor_received", "asset_files", "asset_manifest"]
JOBS = {name: getattr(crawl, name, None) or getattr(letor, name) for name in statements()}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, request, which, name):
    tables = request.getfixturevalue(which)
    con = duckdb.connect()
    con.execute("set timezone = 'UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from '{tables}/{t}.parquet'")
    expected = con.execute(statements()[name]).fetchall()
    got = JOBS[name](spark, tables).collect()
    assert _rows(got) == _rows(expected)
