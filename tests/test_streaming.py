"""Stream ingests: the drained stream equals the batch parse, and restarts add nothing."""

from __future__ import annotations

import glob
import tempfile
from collections import Counter
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.plans.records import ingest_roles
from reelhouse.schemas import feed_schema
from reelhouse.sources.feeds import feed_table_path, read_feed, stream_feed
from reelhouse.sources.warehouse import  save_table
from reelhouse.streaming.keyed import read_keyed, stream_to_keyed_table
from reelhouse.streaming.sinks import drain, write_batch
from reelhouse.streaming.timed_join import append_movie_director_pairs

from conftest import data_dir


def test_rerun_batch_replaces_its_output(spark):
    base = tempfile.mkdtemp(prefix="sink-test-")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, s string")
    write_batch(rows, f"{base}/t", 0)
    write_batch(rows, f"{base}/t", 1)
    write_batch(rows, f"{base}/t", 1)
    assert spark.read.parquet(f"{base}/t").count() == 4


def test_stream_reports_match_batch_definitions(spark):
    root = data_dir("sf0.001")
    dedup = jobs.dedupe_role_stream(spark, root)
    feed = read_feed(spark, feed_table_path(root, "roles")).dropDuplicates(["partition", "value", "timestamp"])
    assert dedup.count() == ingest_roles(feed).count()
    enriched = jobs.stream_roles_with_actors(spark, root)
    assert enriched.count() == ingest_roles(read_feed(spark, feed_table_path(root, "roles"))).count()


def test_keyed_table_continues_after_a_new_checkpoint_and_stays_small(spark):
    base = tempfile.mkdtemp(prefix="keyed-table-")
    for run in range(2):
        for i in range(6):
            spark.createDataFrame([(1, run * 10 + i)], "k int, v int").coalesce(1).write.parquet(f"{base}/in-{run}/{i}")
        source = spark.readStream.schema("k int, v int").option("recursiveFileLookup", True).option("maxFilesPerTrigger", 1)
        counts = source.parquet(f"{base}/in-{run}").groupBy("k").agg(F.max("v").alias("v"))
        drain(stream_to_keyed_table(counts, f"{base}/table", f"{base}/checkpoint-{run}", ["k"], merge_every=1))
        assert [tuple(r) for r in read_keyed(spark, f"{base}/table", counts.schema, ["k"]).collect()] == [(1, run * 10 + 5)]
    assert len(glob.glob(f"{base}/table/load_id=*")) <= 6


def test_table_in_another_format(spark, tmp_path):
    rows = spark.createDataFrame([(1, 2, "hero")], "id int, actor_id int, role string")
    save_table(rows, "roles", "json", path=str(tmp_path / "roles"))
    assert spark.read.json(str(tmp_path / "roles")).count() == 1


def test_movies_and_links_meet_across_batches(spark, tmp_path):
    """Late records on either side find partners of earlier batches; just over an hour apart is too far."""
    at = datetime(2026, 5, 4, 10, 59, tzinfo=timezone.utc)
    hour, tick = timedelta(hours=1), timedelta(microseconds=1)
    movies, links = str(tmp_path / "movies"), str(tmp_path / "links")
    batches = [
        ([(0, 0, at, b"1;Dawn;1999;5.0;1")], [(0, 0, at + hour, b"1;7"), (1, 0, at + hour + tick, b"1;8")]),
        ([(1, 0, at + 9 * hour, b"2;Dusk;1999;5.0;1")], [(2, 0, at - hour, b"1;9"), (3, 0, at, b"2;9")]),
        ([(2, 0, at + tick, b"1;Dawn;1999;6.0;1")], [(4, 0, at + 8 * hour, b"2;9")]),
    ]
    for movie_rows, link_rows in batches:
        for rows, path in ((movie_rows, movies), (link_rows, links)):
            spark.createDataFrame(rows, feed_schema()).coalesce(1).write.mode("append").parquet(path)
        feeds = stream_feed(spark, movies), stream_feed(spark, links)
        drain(append_movie_director_pairs(*feeds, str(tmp_path / "out"), str(tmp_path / "ckpt"), available_now=True))
    got = Counter((r.id, r.movie_offset, r.link_offset) for r in spark.read.parquet(str(tmp_path / "out")).collect())
    assert got == Counter([(1, 0, 0), (1, 0, 2), (1, 2, 0), (1, 2, 1), (2, 1, 4)])
