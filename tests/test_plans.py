"""Physical-plan properties the jobs rely on to scale."""

from __future__ import annotations

from reelhouse import jobs
from reelhouse.plans import exports
from reelhouse.plans.records import ingest_roles
from reelhouse.sources.feeds import feed_table_path, read_feed

from conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feed_parse_has_no_shuffle_and_no_python(spark):
    p = plan(ingest_roles(read_feed(spark, feed_table_path(data_dir("sf0.001"), "roles"))))
    assert "Exchange" not in p
    assert "EvalPython" not in p and "ArrowEvalPython" not in p


def test_female_count_prunes_and_pushes_the_gender_filter(spark):
    root = data_dir("sf0.001")
    p = plan(exports.female_count(jobs.directors_export(spark, root), jobs.actors_export(spark, root)))
    assert "PushedFilters: [IsNotNull(gender), EqualTo(gender,F)]" in p
    assert "ReadSchema: struct<gender:string,year:string>" in p
    assert p.count("Sort [") == 1
    assert "partial_count" in p
    assert "EvalPython" not in p


def test_top_k_limits_before_the_shuffle(spark):
    p = plan(jobs.top_movies_per_genre(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in p and "Partial" in p
    p = plan(jobs.top_cast_movies(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in p


def test_distinct_cast_count_spreads_the_crowded_title(spark):
    p = plan(jobs.cast_size_per_movie(spark, data_dir("sf0.001")))
    assert "partial_count(distinct" in p


def test_lateness_scan_is_split_into_offset_blocks(spark):
    p = plan(jobs.late_record_report(spark, data_dir("sf0.001")))
    assert "block" in p
