"""Warehouse table schemas and the record-feed specifications.

The seven stored tables are typed and append-only; ids, years and counts
are 64-bit, scores double.  Jobs compute with 32-bit ids and float
scores and widen at the sink with ``DataFrame.to(schema)``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StructType

# DDL of the warehouse tables, in load order.
TABLE_DDL = {
    "directors": "id BIGINT, name STRING, year BIGINT, gender STRING",
    "actors": "id BIGINT, name STRING, year BIGINT, gender STRING",
    "movies_genres": "id BIGINT, genre STRING, year BIGINT",
    "female_count": "year BIGINT, Count_Female_directors BIGINT, Count_Female_actors BIGINT",
    "movies": "index BIGINT, id BIGINT, title STRING, year BIGINT, score DOUBLE, genre_id BIGINT",
    "roles": "id BIGINT, actor_id BIGINT, role STRING",
    "movies_directors": "id BIGINT, director_id BIGINT",
}

# Columns of a record feed, as a Kafka source or a staged copy of one delivers them.
FEED_DDL = "offset BIGINT, partition INT, timestamp TIMESTAMP, value BINARY"


def table_schema(name: str) -> StructType:
    return StructType.fromDDL(TABLE_DDL[name])


#: Records that an ingest dropped, with their place in the feed.
QUARANTINE_DDL = "topic STRING, partition INT, offset BIGINT, value BINARY, reason STRING"


def feed_schema() -> StructType:
    return StructType.fromDDL(FEED_DDL)


@dataclass(frozen=True)
class FeedSpec:
    """How one topic's ';'-separated payload maps to a warehouse table.

    ``fields`` lists (name, kind) by position, kind being ``int``, ``float``
    or ``text``; ``required`` is the field a row must have to be kept.
    """

    topic: str
    fields: tuple[tuple[str, str], ...]
    required: str
    table: str

    @property
    def required_position(self) -> int:
        """One-based position of the required field in the payload."""
        return [name for name, _ in self.fields].index(self.required) + 1


MOVIES = FeedSpec(
    topic="movies",
    fields=(("id", "int"), ("title", "text"), ("year", "int"), ("score", "float"), ("genre_id", "int")),
    required="score",
    table="movies",
)
ROLES = FeedSpec(
    topic="roles",
    fields=(("id", "int"), ("actor_id", "int"), ("role", "text")),
    required="role",
    table="roles",
)
MOVIE_DIRECTORS = FeedSpec(
    topic="directors",
    fields=(("id", "int"), ("director_id", "int")),
    required="director_id",
    table="movies_directors",
)

FEEDS = {spec.topic: spec for spec in (MOVIES, ROLES, MOVIE_DIRECTORS)}
