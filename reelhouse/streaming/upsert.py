"""Merge the movie stream into a table keyed by movie id.

A micro-batch appends its newest record of each movie and partition, and now
and then a merge keeps only the newest ones of the table.  Which version of a
movie counts is decided when the table is read: the highest offset within a
partition, then the latest timestamp, partition and offset.  So the order in
which batches arrive makes no difference, and a late or repeated older record
never wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reelhouse.plans.movies import movie_candidates
from reelhouse.sources.warehouse import path_exists, read_files
from reelhouse.streaming.merging import merged_now_and_then
from reelhouse.streaming.sinks import append_batches, micro_batch, start_batches

STORED_DDL = "id BIGINT, partition INT, offset BIGINT, timestamp TIMESTAMP, title STRING, year BIGINT, score DOUBLE, genre_id BIGINT"


def stored_schema() -> StructType:
    """Columns of the table's files."""
    return StructType.fromDDL(STORED_DDL)


def newest_per_partition(rows: DataFrame) -> DataFrame:
    """The record with the highest offset of each movie in each partition."""
    fields = [f for f in rows.columns if f not in ("id", "partition")]
    best = rows.groupBy("id", "partition").agg(F.max(F.struct(*fields)).alias("r"))
    return best.select("id", "partition", *[F.col(f"r.{f}").alias(f) for f in fields])


def start_movie_upsert(
    movie_records: DataFrame,
    path: str,
    checkpoint: str,
    *,
    interval: str | None = "15 seconds",
    available_now: bool = False,
    merge_every: int = 240,
) -> StreamingQuery:
    """Start merging a movie record stream into the keyed table at ``path``."""
    spark = movie_records.sparkSession
    append = append_batches(spark, path, checkpoint, lambda batch: newest_per_partition(movie_candidates(batch).to(stored_schema())))
    handle = merged_now_and_then(append, spark, path, checkpoint, stored_schema(), merge_every, combine=newest_per_partition)
    return start_batches(micro_batch(movie_records, interval, available_now=available_now), handle, checkpoint)


def read_movie_table(spark: SparkSession, path: str) -> DataFrame:
    """Current row per movie id (empty before the first batch)."""
    rows = read_files(spark, path, stored_schema()) if path_exists(spark, path) else spark.createDataFrame([], stored_schema())
    newest = newest_per_partition(rows).groupBy("id").agg(
        F.max(F.struct("timestamp", "partition", "offset", "title", "year", "score", "genre_id")).alias("s")
    )
    return newest.select("id", *[F.col(f"s.{c}").alias(c) for c in ("title", "year", "score", "genre_id", "partition", "offset")])
