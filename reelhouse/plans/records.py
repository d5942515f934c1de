"""Parse ';'-separated feed payloads into typed rows.

Works on batch and streaming frames alike: one projection over the
split payload, no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import field_at, lenient_float, lenient_int, payload_text, split_fields
from reelhouse.schemas import MOVIE_DIRECTORS, MOVIES, ROLES, FeedSpec

_KIND = {
    "int": lenient_int,
    "float": lenient_float,
    "text": lambda c: c,
}


def parsed_fields(spec: FeedSpec, fields: Column) -> list[Column]:
    """Typed columns of ``spec`` taken by position from a split payload."""
    return [_KIND[kind](field_at(fields, i)).alias(name) for i, (name, kind) in enumerate(spec.fields)]


def parse_records(records: DataFrame, spec: FeedSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed fields of every record, dropped ones included; ``keep`` carries feed columns along."""
    fields = split_fields(payload_text(F.col("value")))
    return records.select(*keep, *parsed_fields(spec, fields))


def kept_records(records: DataFrame, spec: FeedSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed records that the ingest keeps: the required field is neither NULL nor NaN."""
    return parse_records(records, spec, keep).na.drop(subset=[spec.required])


def ingest_movies(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Movie rows with a usable score: ``id, title, year, score, genre_id``.

    Scores pass through 32-bit float and are widened exactly, NaN drops out
    while infinities stay; a ';' inside a title shifts the later fields.
    """
    return kept_records(records, MOVIES, keep)


def ingest_roles(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Role rows with a third field: ``id, actor_id, role``; the role keeps its line terminator."""
    return kept_records(records, ROLES, keep)


def ingest_movie_directors(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Movie-director links with a director id: ``id, director_id``."""
    return kept_records(records, MOVIE_DIRECTORS, keep)


def repair_movie_records(records: DataFrame) -> DataFrame:
    """Movie records read with ';' in titles, decimal commas and Latin-1 text taken into account.

    The year is found from the end of the record: it is the last field but one if that
    holds a whole number from 1000 up (or if there are only four fields), otherwise the one
    before.  The title is everything between id and year.  ``repaired`` tells
    whether ``ingest_movies`` drops the record or reads any value of it differently.
    """
    utf8 = F.col("value").cast("string")
    text = F.when(F.is_valid_utf8(utf8), utf8).otherwise(F.decode("value", "ISO-8859-1"))
    plain = parse_records(records, MOVIES, keep=("partition", "offset", "value"))
    names = [name for name, _ in MOVIES.fields]
    read = plain.select("partition", "offset", F.struct(*names).alias("plain"), split_fields(text).alias("f"))
    read = read.where(F.size("f") >= 4).withColumn("n", F.size("f"))
    no_genre = (F.col("n") == 4) | F.coalesce(lenient_int(F.get("f", F.col("n") - 2)) >= 1000, F.lit(False))
    year_at = F.col("n") - F.when(no_genre, 2).otherwise(3)
    read = read.withColumn("at", year_at).select(
        "partition",
        "offset",
        "plain",
        lenient_int(field_at("f", 0)).alias("id"),
        F.array_join(F.slice("f", F.lit(2), F.col("at") - 1), ";").alias("title"),
        lenient_int(F.get("f", F.col("at"))).alias("year"),
        lenient_float(F.translate(F.get("f", F.col("at") + 1), ",", ".")).alias("score"),
        lenient_int(F.get("f", F.col("at") + 2)).alias("genre_id"),
    )
    same = F.struct(*names).eqNullSafe(F.col("plain"))
    return read.na.drop(subset=[MOVIES.required]).select(
        "partition",
        "offset",
        *[F.col(c).cast("bigint").alias(c) if kind == "int" else F.col(c) for c, kind in MOVIES.fields],
        (~same).alias("repaired"),
    )


def field_count(value: Column) -> Column:
    """Number of ';'-separated pieces of a payload; NULL for a NULL payload."""
    return F.when(value.isNotNull(), F.size(split_fields(payload_text(value))))


def drop_reason(records: DataFrame, spec: FeedSpec) -> DataFrame:
    """Every record with ``reason``: NULL when the ingest keeps it, else why it drops.

    ``null_payload`` for a NULL value, ``missing_field`` when the payload has
    fewer pieces than the required field's position, ``bad_value`` otherwise.
    """
    fields = split_fields(payload_text(F.col("value")))
    pos = spec.required_position
    kind = dict(spec.fields)[spec.required]
    parsed = _KIND[kind](field_at(fields, pos - 1))
    usable = parsed.isNotNull() & ~F.isnan(parsed) if kind == "float" else parsed.isNotNull()
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_payload"))
        .when(F.size(fields) < pos, F.lit("missing_field"))
        .when(~usable, F.lit("bad_value"))
    )
    return records.withColumn("reason", reason)
