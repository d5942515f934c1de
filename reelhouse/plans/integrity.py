"""Referential checks between the feeds and the exports.

Each check is an anti-join or a semi-join on an id; Spark plans them as
shuffled or broadcast hash joins as the sizes warrant, never as a
nested loop.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.plans.records import ingest_roles


def role_rows(role_records: DataFrame) -> DataFrame:
    """Ingested role rows with a movie id."""
    return ingest_roles(role_records).where(F.col("id").isNotNull()).select(F.col("id").cast("bigint").alias("id"), "actor_id")


def roles_without_movie(role_records: DataFrame, state: DataFrame) -> DataFrame:
    """Movie ids with role rows but no movie state, with their role row count.

    Role rows are counted per movie first (a partial aggregate), so the
    anti-join sees one row per movie and the crowded title is no skew.
    """
    per_movie = role_rows(role_records).groupBy("id").agg(F.count(F.lit(1)).alias("role_records"))
    return per_movie.join(state.select("id"), "id", "left_anti")


def movies_without_director(state: DataFrame, links: DataFrame) -> DataFrame:
    """Current movies that no director link mentions."""
    return state.join(links.select("id"), "id", "left_anti").select("id", "title", "year")


def actors_without_roles(actors: DataFrame, pairs: DataFrame) -> DataFrame:
    """Actors of the export that no cast pair mentions."""
    cast = pairs.select(F.col("actor_id").alias("id"))
    return actors.join(cast, "id", "left_anti").select("id", "name", "gender_class")


def unknown_role_actors(pairs: DataFrame, actors: DataFrame) -> DataFrame:
    """Actor ids of cast pairs missing from the actors export, with their distinct movies."""
    known = actors.select(F.col("id").alias("actor_id"))
    return (
        pairs.join(known, "actor_id", "left_anti")
        .groupBy("actor_id")
        .agg(F.count(F.lit(1)).alias("movies"))
    )


def reference_check_summary(
    role_records: DataFrame, state: DataFrame, actors: DataFrame, links: DataFrame, directors: DataFrame, genres: DataFrame
) -> DataFrame:
    """Distinct ids failing each reference check, zero counts listed too.

    Every mention of an id is tagged with its kind and its source.  One
    aggregate then tells which sources know an id, and all checks count its rows.
    """

    def mention(kind: str, source: str, col: str):
        return F.struct(F.lit(kind).alias("kind"), F.lit(source).alias("source"), F.col(col).cast("bigint").alias("id"))

    def mentions(rows: DataFrame, *found) -> DataFrame:
        return rows.select(F.inline(F.array(*found))).where(F.col("id").isNotNull())

    tagged = [
        mentions(role_rows(role_records), mention("movie", "role", "id"), mention("actor", "role", "actor_id")),
        mentions(links, mention("movie", "link", "id"), mention("director", "link", "director_id")),
        mentions(genres, mention("movie", "genre", "id")),
        mentions(state, mention("movie", "record", "id")),
        mentions(actors, mention("actor", "record", "id")),
        mentions(directors, mention("director", "record", "id")),
    ]
    sources = ("role", "link", "genre", "record")
    ids = reduce(DataFrame.unionByName, tagged).groupBy("kind", "id").agg(
        *[F.bool_or(F.col("source") == source).alias(source) for source in sources]
    )
    checks = {
        "role_movie": "kind = 'movie' AND role AND NOT record",
        "role_actor": "kind = 'actor' AND role AND NOT record",
        "link_movie": "kind = 'movie' AND link AND NOT record",
        "link_director": "kind = 'director' AND link AND NOT record",
        "genre_movie": "kind = 'movie' AND genre AND NOT record",
        "movie_director": "kind = 'movie' AND record AND NOT link",
    }
    counts = ids.agg(*[F.count_if(F.expr(failed)).alias(name) for name, failed in checks.items()])
    rows = [F.struct(F.lit(name).alias("check"), F.col(name).alias("violations")) for name in checks]
    return counts.select(F.inline(F.array(*rows)))
