"""Record feeds: Kafka topics, or staged copies of them with the same columns.

A feed row carries ``offset``, ``partition``, ``timestamp`` and a binary
``value`` holding one ';'-separated UTF-8 line.  The same reader serves
batch jobs and Structured Streaming jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.schemas import feed_schema
from reelhouse.sources.tables import table_path

FEED_TABLES = {"movies": "movie_feed", "roles": "role_feed", "directors": "movie_director_feed"}


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a staged feed (Parquet file or folder) as a batch DataFrame."""
    return spark.read.schema(feed_schema()).parquet(path)


def stream_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a staged feed as a stream, from its earliest record.

    ``path`` is a folder of Parquet files or a single file; a single file is
    watched through its folder with a name filter, since a file stream
    source must watch a folder.
    """
    reader = spark.readStream.schema(feed_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a file, on whatever file system it lives (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def read_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    *,
    min_partitions: int | None = None,
    max_offsets_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic from its earliest offset.

    Returns the feed columns (``offset``, ``partition``, ``timestamp``,
    ``value``) so every parser works on Kafka and staged feeds alike.
    ``min_partitions`` splits a one-partition topic over more tasks and
    ``max_offsets_per_trigger`` bounds the first micro-batch after a backlog.
    Needs the spark-sql-kafka package on the cluster.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    if min_partitions:
        reader = reader.option("minPartitions", min_partitions)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select("offset", "partition", "timestamp", "value")


def feed_table_path(root: str, topic: str) -> str:
    """Location of a topic's staged feed in a folder of tables."""
    return table_path(root, FEED_TABLES[topic])


def read_feeds(spark: SparkSession, root: str) -> DataFrame:
    """All three staged feeds in one frame, with a ``topic`` column."""
    frames = [read_feed(spark, feed_table_path(root, t)).withColumn("topic", F.lit(t)) for t in FEED_TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def stream_feeds(spark: SparkSession, root: str) -> DataFrame:
    """All three staged feeds as one stream, with a ``topic`` column."""
    frames = [stream_feed(spark, feed_table_path(root, t)).withColumn("topic", F.lit(t)) for t in FEED_TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
