"""Micro-batch sinks whose re-run batches replace their own output.

``foreachBatch`` may run a batch again after a crash (same id, same
input).  Appending sinks therefore write each batch into its own
``load_id=<stream>-<n>`` folder with dynamic partition overwrite, so a
re-run replaces what the first attempt wrote.  The stream's id is kept in its
checkpoint, so several streams and batch loads can share a table; readers
hide the column.  Sinks
for complete-mode results overwrite one folder with the full result.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelhouse.sources.warehouse import LOAD_COLUMN, PARQUET, TableFormat, file_writer, read_files


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a stream keeps in its checkpoint for life."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def write_batch(df: DataFrame, path: str, load_id: str | int, stored: TableFormat = PARQUET) -> None:
    """Write one load into its own partition of ``path``, replacing an earlier attempt."""
    (
        file_writer(df.withColumn(LOAD_COLUMN, F.lit(str(load_id))), stored)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(LOAD_COLUMN)
        .save(path)
    )


def append_batches(
    spark: SparkSession, path: str, checkpoint: str, transform: Callable[[DataFrame], DataFrame], stored: TableFormat = PARQUET
) -> Callable[[DataFrame, int], None]:
    """A micro-batch handler that appends each transformed batch under the stream's own load ids."""
    known: list[str] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not known:
            known.append(stream_id(spark, checkpoint))
        write_batch(transform(batch), path, f"{known[0]}-{batch_id}", stored)

    return handle


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an appending sink back with ``schema``, without the load column."""
    return read_files(spark, path, schema)


def micro_batch(sdf: DataFrame, interval: str | None = "15 seconds", *, available_now: bool = False) -> DataStreamWriter:
    """Writer that emits new rows on a processing-time trigger.

    ``available_now`` drains everything available in bounded batches and
    then stops, which suits back-fills and tests.
    """
    writer = sdf.writeStream
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def start_batches(
    writer: DataStreamWriter,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    name: str | None = None,
) -> StreamingQuery:
    """Start a query that hands every micro-batch to ``handle`` with a checkpoint."""
    writer = writer.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handle)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def run_until_stopped(query: StreamingQuery, timeout_seconds: float | None = None) -> StreamingQuery:
    """Keep a query running until it ends, times out or is interrupted, then stop it cleanly.

    A failed query raises its error here.
    """
    try:
        if timeout_seconds is None:
            query.awaitTermination()
        else:
            query.awaitTermination(timeout_seconds)
    except KeyboardInterrupt:
        pass
    finally:
        if query.isActive:
            query.stop()
    error = query.exception()
    if error is not None:
        raise error
    return query


def drain(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish and surface any failure."""
    return run_until_stopped(query)


def stream_to_folder(
    sdf: DataFrame,
    path: str,
    checkpoint: str,
    *,
    output_mode: str = "append",
    transform: Callable[[DataFrame], DataFrame] | None = None,
    available_now: bool = True,
    interval: str | None = "15 seconds",
) -> StreamingQuery:
    """Run ``sdf`` into a Parquet folder.

    Append mode writes each batch into its own partition; complete mode
    (for aggregates that must see late records however late) overwrites
    the folder with the full result of every batch.  ``transform`` runs on
    each batch first, e.g. a per-batch ranking of a complete aggregate.
    """

    transform = transform or (lambda batch: batch)

    def replace(batch: DataFrame, batch_id: int) -> None:
        transform(batch).write.mode("overwrite").parquet(path)

    handle = replace if output_mode == "complete" else append_batches(sdf.sparkSession, path, checkpoint, transform)
    writer = micro_batch(sdf, interval, available_now=available_now)
    return start_batches(writer, handle, checkpoint, output_mode)
