"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

import tempfile

from reelhouse.__main__ import available, main

from conftest import data_dir


def test_lists_jobs_taking_a_tables_folder():
    names = available()
    assert {"female_count", "ingest_roles", "actor_pagerank", "late_record_report"} <= set(names)
    assert "movie_state" not in names and "cast_pairs" not in names


def test_writes_the_result(spark):
    out = f"{tempfile.mkdtemp(prefix='cli-test-')}/female_count"
    main(["female_count", data_dir("sf0.001"), out])
    written = spark.read.parquet(out)
    assert written.columns == ["year", "Count_Female_directors", "Count_Female_actors"]
    assert written.count() > 0
