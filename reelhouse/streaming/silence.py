"""Alerts for topic partitions that stop sending.

Time is what the producers' timestamps say: a partition's clock is the largest
timestamp it has sent, and the newest clock of all partitions is the present.
An alert is raised as soon as a partition's clock lies far enough behind, while
it is still silent, and completed when its clock moves on.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reelhouse.sources.warehouse import LOAD_COLUMN, path_exists
from reelhouse.streaming.keyed import VERSION, first_version, newest_rows, read_keyed
from reelhouse.streaming.merging import merged_now_and_then
from reelhouse.streaming.sinks import micro_batch, start_batches, stream_id, write_batch

ALERT_DDL = "topic STRING, partition INT, silent_from TIMESTAMP, resumed_at TIMESTAMP"
ALERT_KEYS = ["topic", "partition", "silent_from"]
#: Largest timestamp of each partition, and whether an alert is open for the time since then.
CLOCK_DDL = "topic STRING, partition INT, clock TIMESTAMP, alerted BOOLEAN"


def _at_least(start: str, end: str, silence: str) -> Column:
    return F.col(end) >= F.col(start) + F.expr(f"INTERVAL {silence}")


def clock_steps(records: DataFrame, clocks: DataFrame, block: int = 1 << 20) -> DataFrame:
    """Each step of the partitions' clocks: ``topic, partition, silent_from, resumed_at``.

    ``records`` continue, in offset order, where ``clocks`` stand.  Offsets are
    dealt into blocks: the largest timestamp of the blocks before it is all that
    a block needs to know, so a busy partition is spread over many tasks.
    """
    keyed = records.select("topic", "partition", "offset", "timestamp", F.floor(F.col("offset") / block).alias("block"))
    highs = keyed.groupBy("topic", "partition", "block").agg(F.max("timestamp").alias("high"))
    stored = clocks.select("topic", "partition", F.lit(-1).cast("bigint").alias("block"), F.col("clock").alias("high"))
    blocks = Window.partitionBy("topic", "partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = highs.unionByName(stored).withColumn("carried", F.max("high").over(blocks)).drop("high")
    rows = Window.partitionBy("topic", "partition", "block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    before = F.greatest(F.max("timestamp").over(rows), F.col("carried"))
    return (
        keyed.join(carried, ["topic", "partition", "block"])
        .select("topic", "partition", before.alias("silent_from"), F.col("timestamp").alias("resumed_at"))
        .where("resumed_at > silent_from")
    )


def moved_clocks(records: DataFrame, clocks: DataFrame, silence: str) -> DataFrame:
    """The clocks after ``records``; ``alerted`` for those at least ``silence`` behind the newest, ``known`` if they were before."""
    sent = records.groupBy("topic", "partition").agg(F.max("timestamp").alias("sent"))
    moved = clocks.join(sent, ["topic", "partition"], "full").select(
        "topic", "partition", F.greatest("clock", "sent").alias("clock"),
        (F.coalesce("alerted", F.lit(False)) & F.coalesce(F.col("sent") <= F.col("clock"), F.lit(True))).alias("known"),
    )
    newest = moved.agg(F.max("clock").alias("newest"))
    return moved.join(F.broadcast(newest)).withColumn("alerted", _at_least("clock", "newest", silence)).drop("newest")


def start_silence_alerts(
    records: DataFrame,
    path: str,
    checkpoint: str,
    silence: str = "1 minute",
    *,
    interval: str | None = "15 seconds",
    available_now: bool = False,
    merge_every: int = 240,
) -> StreamingQuery:
    """Keep a table of silences of at least ``silence`` for a stream of records with their ``topic``.

    Records of a partition must arrive in offset order, as topics deliver them.
    The clocks lie beside the checkpoint in two folders that take turns, so a
    batch that runs again starts from the same clocks as its first attempt.  An
    alert may turn out to be none when a partition's next records only came
    later than those of others; it is then completed with its true, short length
    and ``read_silences`` leaves it out.
    """
    spark = records.sparkSession
    clock_path = f"{checkpoint.rstrip('/')}-clocks"
    start: list[int] = []

    def alert(batch: DataFrame, batch_id: int) -> None:
        if not start:
            start.append(first_version(spark, checkpoint))
        last = f"{clock_path}/{LOAD_COLUMN}={(batch_id - 1) % 2}"
        stored = batch_id > 0 and path_exists(spark, last)
        clocks = spark.read.schema(CLOCK_DDL).parquet(last) if stored else spark.createDataFrame([], CLOCK_DDL)
        rows = batch.select("topic", "partition", "offset", "timestamp").persist()
        moved = moved_clocks(rows, clocks, silence).persist()
        opened = moved.where("alerted AND NOT known").select(
            "topic", "partition", F.col("clock").alias("silent_from"), F.lit(None).cast("timestamp").alias("resumed_at")
        )
        open_before = clocks.where("alerted").select("topic", "partition", F.col("clock").alias("silent_from"), "alerted")
        ended = (
            clock_steps(rows, clocks)
            .join(open_before, ALERT_KEYS, "left")
            .where(_at_least("silent_from", "resumed_at", silence) | F.col("alerted"))
            .drop("alerted")
        )
        changed = opened.unionByName(ended).withColumn(VERSION, F.lit(start[0] + batch_id).cast("bigint"))
        write_batch(changed.repartition(1), path, f"{stream_id(spark, checkpoint)}-{batch_id}")
        write_batch(moved.drop("known").repartition(1), clock_path, batch_id % 2)
        moved.unpersist()
        rows.unpersist()

    schema = StructType.fromDDL(f"{ALERT_DDL}, {VERSION} BIGINT")
    combine = partial(newest_rows, keys=ALERT_KEYS)
    handle = merged_now_and_then(alert, spark, path, checkpoint, schema, merge_every, combine=combine)
    return start_batches(micro_batch(records, interval, available_now=available_now), handle, checkpoint)


def read_silences(spark: SparkSession, path: str, silence: str = "1 minute") -> DataFrame:
    """The silences noted so far; ``resumed_at`` is NULL while a partition is silent."""
    alerts = read_keyed(spark, path, StructType.fromDDL(ALERT_DDL), ALERT_KEYS)
    return alerts.where(F.col("resumed_at").isNull() | _at_least("silent_from", "resumed_at", silence))
