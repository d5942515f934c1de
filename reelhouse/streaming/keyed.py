"""Tables with one row per key that streams keep up to date.

A micro-batch appends the rows that it changed, as a load of plain files, and
the newest row of each key counts when the table is read.  Merges, now and then,
leave only the newest rows.  So a trigger costs what it changes, whatever the
size of the table.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from reelhouse.sources.warehouse import path_exists, read_files
from reelhouse.streaming.merging import file_system, merged_now_and_then
from reelhouse.streaming.sinks import micro_batch, start_batches, stream_id, write_batch

#: Column that tells which of a key's rows is the newest.
VERSION = "version"


def first_version(spark: SparkSession, checkpoint: str) -> int:
    """Version of a stream's batch 0, taken from the time its checkpoint was made.

    A restarted stream keeps its numbers, and one with a new checkpoint
    continues above all that went before.
    """
    store, path = file_system(spark, f"{checkpoint}/metadata")
    return store.getFileStatus(path).getModificationTime() * 1_000_000


def _stored(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(VERSION, LongType())])


def newest_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row with the highest version of each key."""
    values = [c for c in rows.columns if c not in keys and c != VERSION]
    best = rows.groupBy(*keys).agg(F.max(F.struct(VERSION, *values)).alias("newest"))
    return best.select(*[c if c in keys else F.col(f"newest.{c}").alias(c) for c in rows.columns])


def read_keyed(spark: SparkSession, path: str, schema: StructType, keys: list[str]) -> DataFrame:
    """Current rows of a keyed table (empty before the first batch)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return newest_rows(read_files(spark, path, _stored(schema)), keys).select(*schema.fieldNames())


def stream_to_keyed_table(
    sdf: DataFrame,
    path: str,
    checkpoint: str,
    keys: list[str],
    *,
    available_now: bool = True,
    interval: str | None = "15 seconds",
    merge_every: int = 240,
) -> StreamingQuery:
    """Run an aggregating stream in update mode into a table keyed by ``keys``.

    Each trigger emits only the groups whose value changed, and only those are
    written.  A batch that runs again replaces its own rows.
    """
    spark = sdf.sparkSession
    start: list[int] = []

    def append(batch: DataFrame, batch_id: int) -> None:
        if not start:
            start.append(first_version(spark, checkpoint))
        rows = batch.withColumn(VERSION, F.lit(start[0] + batch_id).cast("bigint"))
        write_batch(rows, path, f"{stream_id(spark, checkpoint)}-{batch_id}")

    combine = partial(newest_rows, keys=keys)
    handle = merged_now_and_then(append, spark, path, checkpoint, _stored(sdf.schema), merge_every, combine=combine)
    return start_batches(micro_batch(sdf, interval, available_now=available_now), handle, checkpoint, output_mode="update")
