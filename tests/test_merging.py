"""Merged stream tables hold the same rows in few files, also while streams go on."""

from __future__ import annotations

import glob

import pytest

from reelhouse.schemas import feed_schema, table_schema
from reelhouse.streaming.merging import merge_loads
from reelhouse.streaming.sinks import  write_batch


def send(spark, feed, values):
    """One more file of role records for the stream, and so one more micro-batch."""
    rows = [(i, 0, None, f"{v};{v};role {v}".encode()) for i, v in enumerate(values)]
    spark.createDataFrame(rows, feed_schema()).coalesce(1).write.mode("append").parquet(feed)


def test_full_loads_are_not_merged_again(spark, tmp_path):
    rows = spark.createDataFrame([(1, 1, "a")], table_schema("roles"))
    for n in range(3):
        write_batch(rows, str(tmp_path / "t"), f"s-{n}")
    assert merge_loads(spark, str(tmp_path / "t"), rows.schema, full_bytes=1) == {}
    assert len(merge_loads(spark, str(tmp_path / "t"), rows.schema)) == 1
