"""Stateful stream reports give the same answer when the feeds arrive over many micro-batches."""

from __future__ import annotations

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.sources.feeds import FEED_TABLES, feed_table_path, read_feed, stream_feed
from reelhouse.streaming import reports
from reelhouse.streaming.keyed import read_keyed, stream_to_keyed_table
from reelhouse.streaming.sinks import drain, read_batches, stream_to_folder

from conftest import data_dir


def split_feeds(spark, root: str, base: str) -> dict[str, str]:
    """Copy each feed into four files by offset range, read back one file per trigger."""
    paths = {}
    for topic in FEED_TABLES:
        paths[topic] = f"{base}/{topic}"
        read_feed(spark, feed_table_path(root, topic)).repartitionByRange(4, "offset").write.parquet(paths[topic])
    return paths


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def run_keyed(spark, sdf, base, name, keys):
    out = f"{base}/{name}"
    drain(stream_to_keyed_table(sdf, out, f"{base}/{name}-ckpt", keys, merge_every=3))
    return read_keyed(spark, out, sdf.schema, keys)


def run(spark, sdf, base, name, mode, transform=None):
    out = f"{base}/{name}"
    drain(stream_to_folder(sdf, out, f"{base}/{name}-ckpt", output_mode=mode, transform=transform))
    if mode == "complete":
        return spark.read.parquet(out)
    return read_batches(spark, out, sdf.schema)


def test_reports_over_many_batches(spark):
    root = data_dir("sf0.001")
    base = tempfile.mkdtemp(prefix="stream-reports-")
    paths = split_feeds(spark, root, base)

    def feed(topic):
        return stream_feed(spark, paths[topic], max_files_per_trigger=1)

    def all_feeds():
        out = None
        for topic in FEED_TABLES:
            one = feed(topic).withColumn("topic", F.lit(topic))
            out = one if out is None else out.unionByName(one)
        return out

    windows = run_keyed(spark, reports.windowed_record_counts(all_feeds()), base, "windows", ["topic", "window_start"])
    assert rows(windows) == rows(jobs.windowed_record_counts(spark, root))
    complete = run(spark, reports.windowed_record_counts(all_feeds()), base, "windows-complete", "complete")
    assert rows(complete) == rows(windows)
    sessions = run(spark, reports.feed_activity_sessions(all_feeds()), base, "sessions", "complete")
    assert rows(sessions) == rows(jobs.feed_activity_sessions(spark, root))
    sliding = run_keyed(spark, reports.sliding_score_average(feed("movies")), base, "sliding", ["window_start"])
    assert Counter((r[0], r[1], r[2], round(r[3], 9)) for r in sliding.collect()) == Counter(
        (r[0], r[1], r[2], round(r[3], 9)) for r in jobs.sliding_score_average(spark, root).collect()
    )
    daily = reports.top_movies_per_day(run_keyed(spark, reports.role_records_per_day(feed("roles")), base, "daily", ["day", "id"]))
    assert rows(daily) == rows(jobs.daily_top_movies_by_roles(spark, root))
    dedupe = run(spark, reports.dedupe_roles(feed("roles")), base, "dedupe", "append")
    assert rows(dedupe.select(F.col("id").cast("bigint"), F.col("actor_id").cast("bigint"), "role")) == rows(
        jobs.dedupe_role_stream(spark, root)
    )
    joined = run(spark, reports.movie_director_join(feed("movies"), feed("directors")), base, "joined", "append")
    assert rows(joined) == rows(jobs.stream_movie_director_join(spark, root))


def test_watermarked_variants_emit_finished_windows_only(spark):
    root = data_dir("sf0.001")
    base = tempfile.mkdtemp(prefix="stream-watermark-")
    paths = split_feeds(spark, root, base)
    roles = stream_feed(spark, paths["roles"], max_files_per_trigger=1).withColumn("topic", F.lit("roles"))
    bounded = reports.windowed_record_counts(roles, max_lateness="30 minutes")
    emitted = {(r.window_start, r.records) for r in run(spark, bounded, base, "bounded", "append").collect()}
    exact = {r.window_start: r.records for r in jobs.windowed_record_counts(spark, root).where("topic = 'roles'").collect()}
    assert emitted
    assert all(start in exact and n <= exact[start] for start, n in emitted)
    deduped = reports.dedupe_roles(stream_feed(spark, paths["roles"], max_files_per_trigger=1), max_lateness="1 day")
    assert run(spark, deduped, base, "dedupe-bounded", "append").count() > 0
