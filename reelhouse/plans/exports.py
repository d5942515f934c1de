"""Batch cleaning of the people and genre exports, and the yearly female counts.

These are the plans of the nightly load: each export is cleaned into
its warehouse table, and the female rows of both people exports are
counted per year and put side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import full_name, lenient_int
from reelhouse.operators.relational import (
    count_by,
    drop_missing,
    filter_equals,
    join_on_key,
    select_columns,
    sort_by_key,
)


def female_rows(raw: DataFrame) -> DataFrame:
    """Rows whose gender is exactly 'F' (case and spaces matter)."""
    return filter_equals(raw, "gender", "F")


def female_people(raw: DataFrame, sort: bool = False) -> DataFrame:
    """Clean a people export into ``id, name, year, gender`` for its table.

    Keeps gender exactly 'F', builds ``first_name + ' ' + last_name`` and
    drops rows whose name is NULL; repeated rows stay repeated.  ``sort``
    orders the rows by id (NULL first) with a global range sort; stored
    tables promise no order, so the load leaves it off.
    """
    cleaned = select_columns(
        female_rows(raw),
        lenient_int("id").cast("bigint").alias("id"),
        full_name("first_name", "last_name").alias("name"),
        lenient_int("year").cast("bigint").alias("year"),
        F.col("gender"),
    )
    kept = drop_missing(cleaned, ["name"])
    return sort_by_key(kept, "id") if sort else kept


def movie_genres(raw: DataFrame, sort: bool = False) -> DataFrame:
    """Clean the genre export into ``id, genre, year``; only a NULL genre drops a row.

    ``sort`` orders the rows by id (NULL first).
    """
    cleaned = select_columns(
        raw,
        lenient_int("id").cast("bigint").alias("id"),
        F.col("genre"),
        lenient_int("year").cast("bigint").alias("year"),
    )
    kept = drop_missing(cleaned, ["genre"])
    return sort_by_key(kept, "id") if sort else kept


def female_per_year(raw: DataFrame, count_name: str) -> DataFrame:
    """Female rows per lenient-integer year, NULL year a group of its own.

    Counts every female row, including nameless and repeated ones; the
    partial (map-side) count keeps the shuffle at one row per year per task.
    """
    return count_by(female_rows(raw), lenient_int("year").alias("year"), count_name)


def female_directors_per_year(raw_directors: DataFrame) -> DataFrame:
    return female_per_year(raw_directors, "Count_Female_directors")


def female_actors_per_year(raw_actors: DataFrame) -> DataFrame:
    return female_per_year(raw_actors, "Count_Female_actors")


def female_count(raw_directors: DataFrame, raw_actors: DataFrame) -> DataFrame:
    """Female director and actor counts for years present in both exports, by year.

    An inner join of two per-year aggregates: years on one side only and
    the NULL year drop out.  Each side has one row per year, so the join is
    tiny whatever the export sizes; adaptive execution broadcasts it.
    """
    directors = female_directors_per_year(raw_directors)
    actors = female_actors_per_year(raw_actors)
    joined = select_columns(
        join_on_key(directors, actors, "year"),
        F.col("year").cast("bigint").alias("year"),
        "Count_Female_directors",
        "Count_Female_actors",
    )
    return sort_by_key(joined, "year")


def female_directors(raw_directors: DataFrame, sort: bool = False) -> DataFrame:
    """The directors table: female rows of the directors export (``_c0`` and ``index`` dropped)."""
    return female_people(raw_directors, sort)


def female_actors(raw_actors: DataFrame, sort: bool = False) -> DataFrame:
    """The actors table: female rows of the actors export (``index`` dropped)."""
    return female_people(raw_actors, sort)
