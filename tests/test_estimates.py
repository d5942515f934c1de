"""Approximate, sampled and learned reports against exact counterparts and their error bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.plans import models
from reelhouse.plans.movies import finite_score

from conftest import data_dir

ROOT = "sf0.01"


def test_approx_distinct_actors_within_bound(spark):
    root = data_dir(ROOT)
    pairs = jobs.cast_pairs(spark, root)
    state = jobs.movie_state(spark, root).where(F.col("year").isNotNull())
    exact = dict(map(tuple, pairs.join(state, "id").groupBy("year").agg(F.count_distinct("actor_id")).collect()))
    got = dict(map(tuple, jobs.approx_distinct_actors_per_year(spark, root).collect()))
    assert got.keys() == exact.keys()
    for year, n in exact.items():
        assert abs(got[year] - n) <= (2 if n < 40 else 0.05 * n)


def test_approx_quantiles_within_rank_bound(spark):
    root = data_dir(ROOT)
    scores = jobs.canonical_genres(spark, root).join(jobs.movie_state(spark, root).where(finite_score()), "id")
    lists = {r.genre: sorted(r.s) for r in scores.groupBy("genre").agg(F.collect_list("score").alias("s")).collect()}
    for r in jobs.approx_score_quantiles(spark, root).collect():
        values = lists[r.genre]
        n = len(values)
        assert r.movies == n
        for p, v in ((0.5, r.p50), (0.9, r.p90)):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(pos - p * n) <= 0.01 * n + 1 for pos in positions)


def test_heavy_hitters_cover_threshold(spark):
    root = data_dir(ROOT)
    roles = jobs.ingest_roles(spark, root).select(F.regexp_replace("role", r"^\s+|\s+$", "").alias("role")).where("role <> ''")
    counts = dict(map(tuple, roles.groupBy("role").count().collect()))
    n = sum(counts.values())
    got = dict(map(tuple, jobs.heavy_hitter_roles(spark, root).collect()))
    assert {r for r, c in counts.items() if c >= 0.01 * n} <= got.keys()
    for role, est in got.items():
        assert counts[role] >= 0.009 * n
        assert abs(est - counts[role]) <= 0.001 * n


def test_stratified_sample_bounds_and_reproducible(spark):
    root = data_dir(ROOT)
    pairs = jobs.canonical_genres(spark, root).select("genre", "id")
    per_genre = dict(map(tuple, pairs.groupBy("genre").count().collect()))
    sample = jobs.stratified_movie_sample(spark, root)
    rows = sample.collect()
    assert len(rows) == len(set(rows))
    assert sample.join(pairs, ["genre", "id"], "left_anti").count() == 0
    got = dict(map(tuple, sample.groupBy("genre").count().collect()))
    for genre, n in per_genre.items():
        k = got.get(genre, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
    assert sorted(rows) == sorted(jobs.stratified_movie_sample(spark, root).collect())
    assert sorted(rows) != sorted(jobs.stratified_movie_sample(spark, root, seed=7).collect())


@pytest.mark.parametrize("sf, floor", [("sf0.01", 0.8), ("odd", 0.8), ("sf0.001", 0.7222)])
def test_gender_model_quality(spark, sf, floor):
    """On the smallest tables most names are new; the commonest class of each name is right for 73.2% there."""
    root = data_dir(sf)
    got = jobs.predict_missing_gender(spark, root)
    held = got.where(F.col("gender_class").isin("F", "M") & (F.col("id") % 5 == 0))
    accuracy = held.agg(F.avg((F.col("predicted_class") == F.col("gender_class")).cast("double"))).first()[0]
    assert accuracy >= floor
    assert got.where((F.col("p_female") < 0) | (F.col("p_female") > 1)).count() == 0


def test_score_model_beats_mean(spark):
    root = data_dir(ROOT)
    got = jobs.movie_score_model(spark, root).cache()
    mean = got.where(F.col("id") % 5 != 0).agg(F.avg("score")).first()[0]
    test = got.where(F.col("id") % 5 == 0)
    rmse, base = test.agg(
        F.sqrt(F.avg((F.col("predicted") - F.col("score")) ** 2)), F.sqrt(F.avg((F.lit(mean) - F.col("score")) ** 2))
    ).first()
    assert rmse <= 0.95 * base


def test_clusters_and_recommendations_shape(spark):
    root = data_dir("sf0.001")
    clusters = jobs.movie_genre_clusters(spark, root)
    assert clusters.select("id").distinct().count() == clusters.count()
    assert clusters.count() == jobs.movie_state(spark, root).count()


def test_recommendations_count_every_movie(spark):
    """A movie with 201 actors and one without year or score both count."""
    pairs = spark.createDataFrame([(1, a) for a in range(201)] + [(2, 7), (2, 8), (3, 8)], "id long, actor_id long")
    links = spark.createDataFrame([(1, 50), (2, 50), (3, 51), (3, 51)], "id long, director_id long")
    state = spark.createDataFrame([(1, 5.0, 1999), (2, None, None), (3, 9.0, 2001)], "id long, score double, year long")
    got = [tuple(r) for r in models.actor_recommendations(pairs, links, state).orderBy("director_id", "rank").collect()]
    assert got[:3] == [(50, 1, 7, 2, 5.0, 1999), (50, 2, 8, 2, 5.0, 1999), (50, 3, 0, 1, 5.0, 1999)]
    assert len(got) == 11 and got[10] == (51, 1, 8, 1, 9.0, 2001)
