"""Merging the many small files that micro-batches leave in a table.

Each batch of a stream is a load of its own, ``load_id=<stream>-<n>``.  A merge
copies consecutive small loads into one, ``load_id=<stream>-<first>..<last>``,
which appears as a whole when its write commits.  From then on readers pass
over the loads inside its range.  A merge that stopped part-way has changed
nothing, and a batch that runs again only replaces a load that nobody reads.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelhouse.schemas import FEEDS, table_schema
from reelhouse.sources.warehouse import (
    LOAD_COLUMN,
    PARQUET,
    BatchLoad,
    TableFormat,
    batch_loads,
    file_names,
    read_warehouse_table,
    table_location,
)
from reelhouse.streaming.sinks import stream_id

LOAD = re.compile(rf"/{LOAD_COLUMN}=([^/]+)/")

#: Bytes of data for each merged file, and of a load that is not merged again.
FILE_BYTES = 128 << 20
FULL_BYTES = 1 << 30


def file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def load_folder(path: str, load: BatchLoad) -> str:
    return f"{path}/{LOAD_COLUMN}={load.load_id}"


def table_files(spark: SparkSession, path: str, stored: TableFormat = PARQUET) -> list[str]:
    """The data files of a table's loads, without those of replaced loads."""
    files = file_names(spark, path, stored)
    replaced = {b.load_id for b in batch_loads(files)[1]}
    return [f for f in files if (load := LOAD.search(f)) and load[1] not in replaced]


def merge_loads(
    spark: SparkSession, path: str, schema: StructType, stored: TableFormat = PARQUET,
    *, stream: str | None = None, full_bytes: int = FULL_BYTES, combine: Callable[[DataFrame], DataFrame] | None = None,
) -> dict[BatchLoad, list[BatchLoad]]:
    """Merge each stream's consecutive loads below ``full_bytes``; returns the merged loads with those they replace.

    Every row is copied as it is stored.  Loads from ``full_bytes`` on stay as
    they are, so the work of a merge doesn't grow with the table.  With
    ``stream``, only that stream's loads are merged.  ``combine`` can make fewer
    rows of them; then every load takes part, however large.
    """
    groups: list[list[tuple[BatchLoad, int]]] = [[]]
    for load in batch_loads(file_names(spark, path, stored))[0]:
        if stream not in (None, load.stream):
            continue
        store, folder = file_system(spark, load_folder(path, load))
        size = store.getContentSummary(folder).getLength()
        full = size >= full_bytes and not combine
        if full or (groups[-1] and groups[-1][-1][0].stream != load.stream):
            groups.append([])
        if not full:
            groups[-1].append((load, size))

    merged = {}
    for group in groups:
        if len(group) < 2:
            continue
        loads = [load for load, _ in group]
        whole = BatchLoad(loads[0].stream, loads[0].first, loads[-1].last)
        reader = spark.read.schema(schema).format(stored.name).options(**stored.read_options)
        rows = reader.load([load_folder(path, load) for load in loads])
        (
            (combine(rows) if combine else rows)
            .coalesce(max(1, sum(size for _, size in group) // FILE_BYTES))
            .withColumn(LOAD_COLUMN, F.lit(whole.load_id))
            .write.format(stored.name)
            .options(**stored.write_options)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(LOAD_COLUMN)
            .save(path)
        )
        merged[whole] = loads
    return merged


def merged_now_and_then(
    handle: Callable[[DataFrame, int], None], spark: SparkSession, path: str, checkpoint: str, schema: StructType,
    every: int, stored: TableFormat = PARQUET, combine: Callable[[DataFrame], DataFrame] | None = None,
) -> Callable[[DataFrame, int], None]:
    """A handler of micro-batches that also merges the stream's loads after each ``every``-th batch.

    Replaced loads that this run has written are deleted one merge later, when
    no reader should still use them.  Those of earlier runs stay; readers pass
    over them.
    """
    written: set[BatchLoad] = set()
    replaced: set[BatchLoad] = set()

    def handle_and_merge(batch: DataFrame, batch_id: int) -> None:
        handle(batch, batch_id)
        stream = stream_id(spark, checkpoint)
        written.add(BatchLoad(stream, batch_id, batch_id))
        if (batch_id + 1) % every:
            return
        merged = merge_loads(spark, path, schema, stored, stream=stream, combine=combine)
        for gone in written & replaced:
            store, folder = file_system(spark, load_folder(path, gone))
            store.delete(folder, True)
        written.difference_update(replaced)
        written.update(merged)
        replaced.clear()
        replaced.update(*merged.values())

    return handle_and_merge


def merge_stream_tables(spark: SparkSession, warehouse: str, stored: TableFormat = PARQUET) -> DataFrame:
    """Merge the files of the three streamed tables: ``table_name, rows, files_before, files_after``."""
    figures = []
    for spec in FEEDS.values():
        path = table_location(warehouse, spec.table)
        before = len(table_files(spark, path, stored))
        merge_loads(spark, path, table_schema(spec.table), stored)
        rows = read_warehouse_table(spark, warehouse, spec.table, stored).count()
        figures.append((spec.table, rows, before, len(table_files(spark, path, stored))))
    return spark.createDataFrame(figures, "table_name STRING, rows BIGINT, files_before BIGINT, files_after BIGINT")
