"""Batch tables brought up to date: same rows as a fresh load of the newer exports, whatever was there before."""

from __future__ import annotations

import glob
from collections import Counter

import pytest

from reelhouse.plans.load import LOAD_ORDER, load_batch, refresh_batch_tables
from reelhouse.sources.exports import write_csv
from reelhouse.sources.warehouse import JSON, PARQUET, read_warehouse_table

PEOPLE = "index STRING, id STRING, first_name STRING, last_name STRING, gender STRING, year STRING"
OLD = [("1", "1", "Ada", "Low", "F", "1990"), ("2", "2", "Bea", "May", "F", None), ("3", "3", "Cy", "Orr", "M", "1990")]
# One row repeated, one with its year filled in, one new, one gone.
NEW = [("1", "2", "Bea", "May", "F", "1991"), ("2", "2", "Bea", "May", "F", "1991"), ("3", "4", "Di", "Poe", "F", "1992")]


def export(spark, folder, people, genres):
    paths = [f"{folder}-{name}" for name in ("directors", "actors", "genres")]
    write_csv(spark.createDataFrame(people, PEOPLE), paths[0])
    write_csv(spark.createDataFrame(people, PEOPLE), paths[1])
    write_csv(spark.createDataFrame(genres, "index STRING, id STRING, genre STRING, year STRING"), paths[2])
    return paths


def tables(spark, warehouse, stored=PARQUET):
    return {t: Counter(map(tuple, read_warehouse_table(spark, warehouse, t, stored).collect())) for t in LOAD_ORDER}


@pytest.mark.parametrize("stored", [PARQUET, JSON], ids=["parquet", "json"])
def test_refresh_equals_fresh_load(spark, tmp_path, stored):
    old = export(spark, f"{tmp_path}/old", OLD, [("1", "7", "Drama", "1990"), ("2", "8", "War", None)])
    new = export(spark, f"{tmp_path}/new", NEW, [("1", "7", "Drama", "1990"), ("2", "7", "Drama", "1990")])
    warehouse, fresh = f"{tmp_path}/warehouse", f"{tmp_path}/fresh"
    load_batch(spark, *old, warehouse, stored)
    load_batch(spark, *old, warehouse, stored)  # loaded twice by mistake: every row is there two times
    load_batch(spark, *new, fresh, stored)
    figures = {r.table_name: tuple(r)[1:] for r in refresh_batch_tables(spark, *new, warehouse, stored).collect()}
    assert tables(spark, warehouse, stored) == tables(spark, fresh, stored)
    assert figures["directors"] == (4, 3, 4, 3)
    assert figures["movies_genres"] == (4, 0, 2, 2)

    files = sorted(glob.glob(f"{warehouse}/*/*/*"))
    again = refresh_batch_tables(spark, *new, warehouse, stored).collect()
    assert all(r.added == r.removed == 0 and r.rows_before == r.rows_after for r in again)
    assert sorted(glob.glob(f"{warehouse}/*/*/*")) == files

    load_batch(spark, *old, warehouse, stored)  # a later load is added to the refreshed rows
    assert sum(tables(spark, warehouse, stored)["directors"].values()) == 5
    refresh_batch_tables(spark, *old, warehouse, stored)
    assert sum(tables(spark, warehouse, stored)["directors"].values()) == 2


def test_tables_can_start_and_become_empty(spark, tmp_path):
    full = export(spark, f"{tmp_path}/full", OLD, [("1", "7", "Drama", "1990")])
    none = export(spark, f"{tmp_path}/none", [("3", "3", "Cy", "Orr", "M", "1990")], [("1", "7", None, "1990")])
    warehouse = f"{tmp_path}/warehouse"
    assert {r.rows_before for r in refresh_batch_tables(spark, *full, warehouse).collect()} == {0}
    assert tables(spark, warehouse)["directors"]
    refresh_batch_tables(spark, *none, warehouse)
    assert not any(tables(spark, warehouse).values())
