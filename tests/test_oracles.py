"""Reports against independent plain-join SQL run by DuckDB on the same raw tables."""

from decimal import Decimal

import duckdb
import pytest

from promolens import jobs
from promolens.oracles import oracle_queries
from promolens.streaming import transactions as streams
from promolens.sources.schemas import RAW_COLUMNS

ORACLES = oracle_queries()
LIBRARY_JOBS = {n: getattr(jobs, n, None) or getattr(streams, n, None) for n in ORACLES}
TESTED_HERE = sorted(n for n, fn in LIBRARY_JOBS.items() if fn is not None)


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    return v


def _duck(raw_dir, sql):
    con = duckdb.connect()
    for t in RAW_COLUMNS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{raw_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", TESTED_HERE)
def test_report_matches_sql(spark, data_root, name, data):
    raw_dir = f"{data_root}/{data}"
    df = LIBRARY_JOBS[name](spark, raw_dir)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)
    want = sorted((tuple(_norm(v) for v in r) for r in _duck(raw_dir, ORACLES[name])), key=repr)
    assert len(got) == len(want)
    mism = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mism, mism[:3]
