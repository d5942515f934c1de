"""Each report that ships plain SQL must return the same rows as its Spark plan.

The SQL runs in DuckDB over the same Parquet tables, registered as views
under their table names; rows are compared as multisets with floats
rounded.
"""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pytest

from reelhouse import jobs
from reelhouse.plans import plain_sql

from conftest import data_dir

SQL_NAMES = sorted(p.stem for p in (Path(jobs.__file__).parent / "plans").glob("*.sql"))
TABLES = ("director_extract", "actor_extract", "genre_extract", "movie_feed", "role_feed", "movie_director_feed", "title_countries")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", SQL_NAMES)
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_plain_sql(spark, name, sf):
    root = data_dir(sf)
    got = getattr(jobs, name)(spark, root).collect()
    expected = duckdb_rows(root, plain_sql(name))
    assert Counter(tuple(_norm(x) for x in r) for r in got) == Counter(tuple(_norm(x) for x in r) for r in expected)
