"""Joining the movie and the director-link feed by id and time, however late a record comes.

Both sides are kept in a stored table by hour of the record's timestamp, not in
the stream's state.  A micro-batch reads only the hours that it touches and
those next to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reelhouse.plans.records import ingest_movie_directors, ingest_movies
from reelhouse.sources.warehouse import read_hours
from reelhouse.streaming.sinks import append_batches, micro_batch, start_batches

KNOWN_DDL = "id BIGINT, title STRING, director_id BIGINT, offset BIGINT, timestamp TIMESTAMP, is_movie BOOLEAN, hour BIGINT, batch BIGINT"
PAIR_DDL = "id BIGINT, title STRING, director_id BIGINT, movie_offset BIGINT, link_offset BIGINT"


def _side(rows: DataFrame, is_movie: bool) -> DataFrame:
    """Rows with an id and a time, in the columns that both feeds share."""
    shared = {"id": "bigint", "title": "string", "director_id": "bigint", "offset": "bigint", "timestamp": "timestamp"}
    columns = [(F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c) for c, kind in shared.items()]
    return rows.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull()).select(
        *columns,
        F.lit(is_movie).alias("is_movie"),
        F.floor(F.unix_seconds("timestamp") / 3600).cast("bigint").alias("hour"),
    )


def pairs_within_an_hour(movies: DataFrame, links: DataFrame) -> DataFrame:
    """Movies and links of one id whose timestamps are at most an hour apart, bounds included."""
    m, k = movies.alias("m"), links.alias("k")
    apart = F.abs(F.unix_micros("m.timestamp") - F.unix_micros("k.timestamp"))
    return m.join(k, (F.col("m.id") == F.col("k.id")) & (apart <= 3_600_000_000)).select(
        "m.id", "m.title", "k.director_id", F.col("m.offset").alias("movie_offset"), F.col("k.offset").alias("link_offset")
    )


def append_movie_director_pairs(
    movie_records: DataFrame,
    link_records: DataFrame,
    path: str,
    checkpoint: str,
    *,
    interval: str | None = "15 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """Append each pair of a movie and a link record produced within an hour of each other to ``path``, once.

    The table of known records lies beside the checkpoint and belongs to it.  A
    batch that runs again replaces what its first attempt stored.
    """
    spark = movie_records.sparkSession
    known = f"{checkpoint.rstrip('/')}-known"
    spark.createDataFrame([], PAIR_DDL).write.mode("ignore").parquet(path)
    append = append_batches(spark, path, checkpoint, lambda pairs: pairs)
    records = _side(ingest_movies(movie_records, keep=("offset", "timestamp")), True).unionByName(
        _side(ingest_movie_directors(link_records, keep=("offset", "timestamp")), False)
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch", F.lit(batch_id).cast("bigint")).persist()
        touched = {r["hour"] for r in rows.select("hour").distinct().collect()}
        (
            rows.repartition("hour", F.pmod(F.xxhash64("id"), F.lit(8)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("hour", "batch")
            .parquet(known)
        )
        rows.unpersist()
        stored = read_hours(spark, known, StructType.fromDDL(KNOWN_DDL), {h + d for h in touched for d in (-1, 0, 1)})
        new, old = stored.where(F.col("batch") == batch_id), stored.where(F.col("batch") < batch_id)
        pairs = pairs_within_an_hour(new.where("is_movie"), new.unionByName(old).where("NOT is_movie")).unionByName(
            pairs_within_an_hour(old.where("is_movie"), new.where("NOT is_movie"))
        )
        append(pairs, batch_id)

    return start_batches(micro_batch(records, interval, available_now=available_now), handle, checkpoint)
