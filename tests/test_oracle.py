"""Each query with a DuckDB statement of its result (the ``.sql`` files beside the jobs) returns
exactly those rows on the sf0.01 tables and on the small table copy with odd rows."""

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb
import pytest

from basketledger.plans import credit_jobs, retail_jobs, stream_jobs

SQL_DIR = Path(__file__).resolve().parent.parent / "basketledger" / "plans" / "sql"
TABLES = ["basket_lines", "loyalty_segments", "credit_contracts", "credit_payments", "contract_buyers",
          "merchants", "handsets", "handset_brands", "handset_colours"]
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def job(name):
    for module in (credit_jobs, retail_jobs, stream_jobs):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()[:10]
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, round(x, 6)) if isinstance(x, float) else (1, x)
                 if isinstance(x, int) else (2, str(x)) for x in row)


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(got, want):
    a = sorted([tuple(_norm(x) for x in r) for r in got], key=_key)
    b = sorted([tuple(_norm(x) for x in r) for r in want], key=_key)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert all(_same(p, q) for p, q in zip(x, y)), (x, y)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, folder, duck, name):
    df = job(name)(spark, folder)
    rel = duck.sql((SQL_DIR / f"{name}.sql").read_text())
    assert list(df.columns) == list(rel.columns)
    assert_same_rows([tuple(r) for r in df.collect()], rel.fetchall())
