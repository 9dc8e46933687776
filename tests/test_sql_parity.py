"""Each job that has a SQL statement of its result returns the same rows as that SQL run in DuckDB.

The SQL files beside the plans state what a job returns, written from the job
definitions independently of the DataFrame code (aggregate-and-join-back where
the jobs use windows, and so on).  Compared as multisets after normalising
decimals, doubles and timestamps, over the small tables and over the odd
tables (nulls, repeated rows and repeated keys).
"""

import datetime as dt
import decimal
import math
import os
from collections import Counter
from pathlib import Path

import duckdb
import pytest

from ledgerflow import jobs

SQL_DIR = Path(jobs.__file__).resolve().parent / "plans"
SQL_FILES = sorted(SQL_DIR.glob("*.sql"))


def norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return f"{v:.4f}"
    if isinstance(v, float):
        return "nan" if math.isnan(v) else f"{v:.6g}"
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    return str(v)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for p in sorted(Path(folder).glob("*.parquet")):
        con.sql(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[p.stem for p in SQL_FILES])
def test_job_matches_sql(spark, folder, sql_file):
    job = getattr(jobs, sql_file.stem)
    got = Counter(tuple(norm(x) for x in r) for r in job(spark, folder).collect())
    want = Counter(tuple(norm(x) for x in r) for r in duck(folder).sql(sql_file.read_text()).fetchall())
    assert got == want, (list((got - want).elements())[:3], list((want - got).elements())[:3])
