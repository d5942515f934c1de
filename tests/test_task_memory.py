"""Rows that are sorted or counted in memory stay spread over all shuffle partitions."""

from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from reelhouse.plans import cast, models


def crew(spark):
    pairs = spark.range(600).select((F.col("id") % 60).alias("id"), F.col("id").alias("actor_id"))
    links = spark.range(60).select("id", (F.col("id") % 7).alias("director_id"))
    state = spark.range(60).select("id", (1990 + F.col("id") % 9).alias("year"), F.lit(5.0).alias("score"))
    return pairs, links, state


def parts(df):
    return df.select(F.spark_partition_id()).distinct().count()


def dealt_by_number(df):
    return "REPARTITION_BY_NUM" in df._jdf.queryExecution().executedPlan().toString()


def test_collaborations_are_counted_in_all_partitions(spark):
    pairs, links, _ = crew(spark)
    assert parts(cast.actor_director_collaborations(pairs, links)) > 1


def test_cast_pairs_are_made_distinct_in_all_partitions(spark):
    lines = spark.range(300).select(F.concat_ws(";", F.col("id") % 50, "id", F.lit("Self")).cast("binary").alias("value"))
    assert parts(cast.cast_pairs(lines)) > 1


def test_recommendations_are_counted_in_all_partitions(spark):
    assert dealt_by_number(models.actor_recommendations(*crew(spark)))


def test_repeat_casting_counts_places_after_the_first_year(spark):
    pairs = spark.createDataFrame([(1, 7), (2, 7), (3, 7), (3, 8)], "id BIGINT, actor_id BIGINT")
    links = spark.createDataFrame([(1, 5), (2, 5), (3, 5)], "id BIGINT, director_id BIGINT")
    state = spark.createDataFrame([(1, 1990), (2, 1990), (3, 1995)], "id BIGINT, year INT")
    out = cast.repeat_casting_by_director(pairs, links, state)
    assert [tuple(r) for r in out.collect()] == [(5, 4, 1, 2, 0.25)]
    assert dealt_by_number(out)


def test_roles_meet_versions_without_being_sorted(spark):
    roles = spark.sql(
        "SELECT 0 AS partition, id AS offset, TIMESTAMP'2020-01-02' AS timestamp, CAST(concat(id + 1, ';2;Self') AS BINARY) AS value FROM range(3)"
    )
    history = spark.sql(
        "SELECT id + 1 AS id, 1 AS version, 't' AS title, 1990L AS year, 5D AS score, TIMESTAMP'2020-01-01' AS valid_from, "
        "CAST(NULL AS TIMESTAMP) AS valid_to FROM range(3)"
    )
    out = cast.roles_with_movie_version(roles, history)
    assert [r.title for r in out.collect()] == ["t"] * 3
    assert "ShuffledHashJoin" in out._jdf.queryExecution().executedPlan().toString()


def test_clusters_keep_genre_mixes_sparse(spark, monkeypatch):
    seen, fit = [], models.KMeans.fit
    monkeypatch.setattr(models.KMeans, "fit", lambda self, df: seen.append(df.first()["features"]) or fit(self, df))
    state = crew(spark)[2].withColumns({"title": F.lit("t"), "genre_id": F.col("id") % 3})
    genres = state.select("id", F.concat(F.lit("g"), F.col("id") % 5).alias("genre"))
    models.movie_genre_clusters(state, genres, state.select("id", F.col("id").alias("distinct_actors")))
    assert isinstance(seen[0], SparseVector)
