"""Batch audits of the raw record feeds: shape, redeliveries, volume and lateness.

The feeds are named 'movies', 'roles' and 'directors'; a record is
identified by (topic, partition, offset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.plans.records import field_count


def utc_hour(ts: str):
    """Timestamp truncated to the hour in UTC, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts)) / 3600) * 3600)


def feed_field_counts(records: DataFrame) -> DataFrame:
    """Records per topic and number of ';'-separated fields (NULL payloads: NULL fields)."""
    return records.groupBy("topic", field_count(F.col("value")).alias("fields")).agg(
        F.count(F.lit(1)).alias("records")
    )


def distinct_feed_records(records: DataFrame) -> DataFrame:
    """One row per distinct payload in each topic partition, with its first offset and copies.

    ``min`` and ``min_by`` are partial hash aggregates, so a payload
    repeated a million times shuffles one row per task.
    """
    return (
        records.where(F.col("value").isNotNull())
        .groupBy("topic", "partition", "value")
        .agg(
            F.min("offset").alias("first_offset"),
            F.min_by("timestamp", "offset").alias("first_timestamp"),
            F.count(F.lit(1)).alias("copies"),
        )
    )


def records_per_hour(records: DataFrame) -> DataFrame:
    """Records per topic and UTC hour, with NULL payloads and repeated payloads counted.

    A repeat is a non-NULL payload seen at a lower offset of the same
    partition.  Per hour, repeats = non-NULL records - payloads whose first
    copy falls in that hour; both sides are aggregates, so a payload
    repeated in a third of all records never meets a skewed join.
    """
    hour = utc_hour("timestamp").alias("hour")
    volume = records.groupBy("topic", hour).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("value").isNull()).alias("null_payloads"),
        F.count_if(F.col("value").isNotNull()).alias("payloads"),
    )
    firsts = (
        records.where(F.col("value").isNotNull())
        .groupBy("topic", "partition", "value")
        .agg(F.min_by("timestamp", "offset").alias("first_timestamp"))
        .groupBy("topic", utc_hour("first_timestamp").alias("hour"))
        .agg(F.count(F.lit(1)).alias("firsts"))
    )
    return volume.join(firsts, ["topic", "hour"], "left").select(
        "topic",
        "hour",
        "records",
        "null_payloads",
        (F.col("payloads") - F.coalesce(F.col("firsts"), F.lit(0))).alias("repeats"),
    )


def late_record_report(records: DataFrame, threshold_seconds: float = 60.0, block: int = 1 << 20) -> DataFrame:
    """Records more than ``threshold_seconds`` behind the newest timestamp seen earlier in their partition.

    ``high`` is a running max of timestamps in offset order.  A topic
    partition can hold billions of records, so the scan is split into
    offset blocks of ``block`` records: each block's max is aggregated, a
    running max over the (few) block rows gives each block's carry-in, and
    the running max inside a block runs in its own task.
    """
    keyed = records.select(
        "topic", "partition", "offset", "timestamp", F.floor(F.col("offset") / block).alias("block")
    )
    block_max = keyed.groupBy("topic", "partition", "block").agg(F.max("timestamp").alias("block_high"))
    earlier_blocks = Window.partitionBy("topic", "partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carry = block_max.select("topic", "partition", "block", F.max("block_high").over(earlier_blocks).alias("carry"))
    earlier_rows = Window.partitionBy("topic", "partition", "block").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    high = F.greatest(F.max("timestamp").over(earlier_rows), F.col("carry"))
    lateness = (F.unix_micros(high) - F.unix_micros(F.col("timestamp"))) / 1e6
    return (
        keyed.join(carry, ["topic", "partition", "block"])
        .select("topic", "partition", "offset", "timestamp", lateness.alias("lateness_seconds"))
        .where(F.col("lateness_seconds") > threshold_seconds)
    )
