"""Stateful reports computed over the feeds as streams.

Feeds deliver records late (seconds to hours) and the reports must count
late records however late, so the aggregates run without a watermark: the
state holds one row per window, session or key, never per record.
Window and per-day counts have stable keys and run in update mode into a
keyed table (``keyed.stream_to_keyed_table``), so a trigger writes only
what it changed; sessions merge and change their keys, so they run in
complete mode.  Where an upper bound on lateness is known, pass it as
``max_lateness`` to switch to a watermark, which bounds the state and lets
finished windows be emitted once in append mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.plans.movies import finite_score
from reelhouse.plans.records import ingest_movie_directors, ingest_movies, ingest_roles


def _watermarked(records: DataFrame, max_lateness: str | None) -> DataFrame:
    return records.withWatermark("timestamp", max_lateness) if max_lateness else records


def windowed_record_counts(records: DataFrame, width: str = "15 minutes", max_lateness: str | None = None) -> DataFrame:
    """Records per topic in tumbling windows of producer time (epoch-aligned, UTC)."""
    counts = _watermarked(records, max_lateness).groupBy("topic", F.window("timestamp", width)).agg(
        F.count(F.lit(1)).alias("records")
    )
    return counts.select(
        "topic", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "records"
    )


def sliding_score_average(
    movie_records: DataFrame, width: str = "1 hour", slide: str = "15 minutes", max_lateness: str | None = None
) -> DataFrame:
    """Mean finite score of incoming movie records over sliding windows."""
    rows = ingest_movies(_watermarked(movie_records, max_lateness), keep=("timestamp",)).where(finite_score())
    agg = rows.groupBy(F.window("timestamp", width, slide)).agg(
        F.count(F.lit(1)).alias("records"), F.avg("score").alias("avg_score")
    )
    return agg.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "records", "avg_score"
    )


def feed_activity_sessions(records: DataFrame, gap: str = "5 minutes", max_lateness: str | None = None) -> DataFrame:
    """Bursts of producer activity per topic partition, split at silences of ``gap``.

    Records exactly ``gap`` apart are in different sessions; Spark's window
    joins them, so it gets a gap one microsecond shorter.  A session's end is
    its last timestamp plus ``gap``.  The state keeps one
    row per open session; micro-batches merge new records into them.
    """
    sessions = _watermarked(records, max_lateness).groupBy(
        "topic", "partition", F.session_window("timestamp", F.lit(f"{gap} -1 microsecond"))
    ).agg(F.count(F.lit(1)).alias("records"))
    return sessions.select(
        "topic",
        "partition",
        F.col("session_window.start").alias("session_start"),
        (F.col("session_window.end") + F.expr("INTERVAL 1 MICROSECOND")).alias("session_end"),
        "records",
    )


def utc_day(ts: str):
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def role_records_per_day(role_records: DataFrame) -> DataFrame:
    """Streaming aggregate: role rows per UTC day and movie id (state: one row per pair)."""
    rows = ingest_roles(role_records, keep=("timestamp",)).where(F.col("id").isNotNull())
    return rows.groupBy(utc_day("timestamp").alias("day"), F.col("id").cast("bigint").alias("id")).agg(
        F.count(F.lit(1)).alias("role_records")
    )


def top_movies_per_day(per_day: DataFrame, k: int = 10) -> DataFrame:
    """Rank a (day, id, role_records) result: top ``k`` ids per day, ties to the smaller id.

    Runs on each complete micro-batch result; the filtered ``row_number``
    is planned with a per-task group limit ahead of the shuffle.
    """
    order = Window.partitionBy("day").orderBy(F.desc("role_records"), F.asc("id"))
    return (
        per_day.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("day", F.col("rank").cast("int").alias("rank"), "id", "role_records")
    )


def dedupe_roles(role_records: DataFrame, max_lateness: str | None = None) -> DataFrame:
    """Role rows without producer redeliveries (same partition, value and timestamp).

    The first copy seen wins.  Without ``max_lateness`` the state keeps one
    key per distinct record for the life of the query (``repeats`` keeps them
    in a stored table instead); with it, keys expire once the watermark passes them
    (records later than the bound are then dropped by the watermark).
    """
    key = ["partition", "value", "timestamp"]
    if max_lateness:
        unique = role_records.withWatermark("timestamp", max_lateness).dropDuplicatesWithinWatermark(key)
    else:
        unique = role_records.dropDuplicates(key)
    return ingest_roles(unique)


def roles_with_actors(role_records: DataFrame, actors: DataFrame) -> DataFrame:
    """Stream-static join: each ingested role row with the actor's name and gender class.

    ``actors`` is a static table keyed by id (one row per id); the left
    join keeps role rows whose actor is unknown or NULL.
    """
    rows = ingest_roles(role_records).select(
        F.col("id").cast("bigint").alias("id"), F.col("actor_id").cast("bigint").alias("actor_id"), "role"
    )
    people = actors.select(F.col("id").alias("actor_id"), "name", "gender_class")
    return rows.join(people, "actor_id", "left").select("id", "actor_id", "role", "name", "gender_class")


def movie_director_join(
    movie_records: DataFrame, link_records: DataFrame, within: str = "1 hour", max_lateness: str | None = None
) -> DataFrame:
    """Stream-stream inner join of movie and link records on movie id, produced within ``within``.

    Both bounds are inclusive.  Without watermarks both sides stay in state
    for good (``timed_join`` keeps them in a stored table instead); ``max_lateness``
    sets a watermark on both sides so Spark can evict rows the time bound
    can no longer match.
    """
    movie_records = _watermarked(movie_records, max_lateness)
    link_records = _watermarked(link_records, max_lateness)
    movies = ingest_movies(movie_records, keep=("offset", "timestamp")).where(F.col("id").isNotNull()).select(
        F.col("id").alias("m_id"), "title", F.col("offset").alias("movie_offset"), F.col("timestamp").alias("m_ts")
    )
    links = ingest_movie_directors(link_records, keep=("offset", "timestamp")).where(F.col("id").isNotNull()).select(
        F.col("id").alias("l_id"), "director_id", F.col("offset").alias("link_offset"), F.col("timestamp").alias("l_ts")
    )
    cond = (
        (F.col("m_id") == F.col("l_id"))
        & (F.col("l_ts") >= F.col("m_ts") - F.expr(f"INTERVAL {within}"))
        & (F.col("l_ts") <= F.col("m_ts") + F.expr(f"INTERVAL {within}"))
    )
    return movies.join(links, cond, "inner").select(
        F.col("m_id").cast("bigint").alias("id"),
        "title",
        F.col("director_id").cast("bigint").alias("director_id"),
        "movie_offset",
        "link_offset",
    )
