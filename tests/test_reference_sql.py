"""Every job that has reference SQL returns the same rows as that SQL run by DuckDB over the same tables.

Run on the odd tables (NULLs, repeated rows, repeated keys) and on the smallest scale.
"""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math

import duckdb
import pytest

from arthrolink import jobs
from arthrolink.sources.tables import TABLES
from tests.conftest import data_dir

SQL_JOBS = sorted(name[:-4].lower() for name in dir(jobs) if name.endswith("_SQL"))


def _norm(v):
    if isinstance(v, bool) or v is None or isinstance(v, (int, str)):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        v = float(v)
        return "nan" if math.isnan(v) else float(f"{v:.6g}")
    if isinstance(v, (dt.date, dt.datetime)):
        return str(v)[:10]
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request):
    path = data_dir(request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return path, con


@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_equals_reference_sql(spark, folder, name):
    path, con = folder
    df = getattr(jobs, name)(spark, path)
    got = collections.Counter(tuple(_norm(x) for x in r) for r in df.collect())
    res = con.sql(getattr(jobs, f"{name.upper()}_SQL"))
    want = collections.Counter(tuple(_norm(x) for x in r) for r in res.fetchall())
    assert df.columns == res.columns
    assert got == want
