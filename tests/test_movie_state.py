"""Movie state rules, corrections audit and the streamed upsert on hand-written records."""

from __future__ import annotations

import datetime as dt
import tempfile

from reelhouse.plans.movies import genre_code_names, latest_movie_version, movie_corrections, movie_version_history
from reelhouse.plans.records import repair_movie_records
from reelhouse.schemas import feed_schema
from reelhouse.sources.feeds import stream_feed
from reelhouse.sources.warehouse import read_files
from reelhouse.streaming.sinks import drain
from reelhouse.streaming.upsert import read_movie_table, start_movie_upsert, stored_schema

T0 = dt.datetime(2026, 5, 4, 0, 0, 0)


def rec(partition, offset, minutes, payload):
    return (offset, partition, T0 + dt.timedelta(minutes=minutes), None if payload is None else bytearray(payload))


# Titles, scores and delivery times below are made up for the test.
RECORDS = [
    rec(0, 0, 0, b"id;title;year;score;genre_id\n"),
    rec(0, 1, 10, b"1;Dawn;1999;7.3;4\n"),
    rec(0, 2, 5, b"1;Dawn;1999;8.1;4\n"),   # late timestamp, higher offset: still newer in its partition
    rec(1, 0, 7, b"1;Dawn II;1999;6.0;4\n"),  # other partition: compared by timestamp with offset 2's 5 minutes
    rec(0, 3, 11, b"2;Dusk;2000;5.0;1\n"),
    rec(0, 4, 12, b"2;Dusk;2000;;1\n"),      # unusable score: never a candidate
    rec(0, 5, 13, b"2;Dusk;2000;5.0;1\n"),    # repeated delivery
    rec(1, 1, 14, b"3;Noon;2001;NaN;2\n"),    # id with no usable record
    rec(1, 2, 15, None),
]


def test_latest_version_rules(spark):
    df = spark.createDataFrame(RECORDS, feed_schema())
    got = {r.id: (r.title, r.score, r.partition, r.offset) for r in latest_movie_version(df).collect()}
    assert got == {1: ("Dawn II", 6.0, 1, 0), 2: ("Dusk", 5.0, 0, 5)}


def test_corrections(spark):
    df = spark.createDataFrame(RECORDS, feed_schema())
    got = {r.id: (r.versions, r.first_score, r.last_score) for r in movie_corrections(df).collect()}
    # across partitions the oldest and newest are compared by timestamp: both are offset 0 of partition 1
    assert got == {1: (3, 6.0, 6.0)}


def test_upsert_stream_matches_batch_and_survives_restart(spark):
    base = tempfile.mkdtemp(prefix="upsert-test-")
    feed = f"{base}/feed"
    df = spark.createDataFrame(RECORDS, feed_schema())
    # two files, so the stream merges in two micro-batches in arbitrary order
    df.where("offset % 2 = 0").coalesce(1).write.parquet(f"{feed}/a")
    df.where("offset % 2 = 1").coalesce(1).write.parquet(f"{feed}/b")
    source = spark.readStream.schema(feed_schema()).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True).parquet(feed)
    drain(start_movie_upsert(source, f"{base}/table", f"{base}/ckpt", available_now=True))
    expected = sorted(map(tuple, latest_movie_version(df).collect()))
    assert sorted(map(tuple, read_movie_table(spark, f"{base}/table").collect())) == expected
    again = stream_feed(spark, feed)
    drain(start_movie_upsert(again.select(*again.columns), f"{base}/table", f"{base}/ckpt", available_now=True))
    assert sorted(map(tuple, read_movie_table(spark, f"{base}/table").collect())) == expected


def test_upsert_table_is_empty_before_any_merge(spark):
    base = tempfile.mkdtemp(prefix="upsert-empty-")
    assert read_movie_table(spark, f"{base}/never-written").count() == 0


def test_small_batch_writes_only_its_own_rows_and_merges_keep_the_newest(spark):
    base = tempfile.mkdtemp(prefix="upsert-small-")
    batches = [
        [rec(0, i, i, f"{i};T{i};2000;5.0;1\n".encode()) for i in range(1, 200)],
        [rec(0, 500, 500, b"7;T7 again;2000;9.0;1\n")],
        [rec(0, 0, 0, b"8;T8 late;2000;1.0;1\n")],
        [rec(0, 501, 501, b"9;T9 again;2000;2.0;1\n")],
    ]
    stored = []
    for rows in batches:
        spark.createDataFrame(rows, feed_schema()).coalesce(1).write.mode("append").parquet(f"{base}/feed")
        drain(start_movie_upsert(stream_feed(spark, f"{base}/feed"), f"{base}/t", f"{base}/ckpt", available_now=True, merge_every=3))
        stored.append(read_files(spark, f"{base}/t", stored_schema()).count())
        table = {r.id: (r.title, r.score) for r in read_movie_table(spark, f"{base}/t").collect()}
        assert len(table) == 199 and table[8] == ("T8", 5.0)
    assert stored == [199, 200, 199, 200]
    assert table[7] == ("T7 again", 9.0) and table[9] == ("T9 again", 2.0)


def test_version_history(spark):
    df = spark.createDataFrame(RECORDS, feed_schema())
    got = [(r.id, r.version, r.score, r.valid_from, r.valid_to) for r in movie_version_history(df).orderBy("id", "version").collect()]
    at = [T0 + dt.timedelta(minutes=m) for m in range(20)]
    # The late record takes effect when its partition had already reached minute 10.
    assert got == [
        (1, 1, 6.0, at[7], at[10]), (1, 2, 7.300000190734863, at[10], at[10]), (1, 3, 8.100000381469727, at[10], None),
        (2, 1, 5.0, at[11], None),
    ]


def test_repaired_records(spark):
    payloads = [
        "5;Up; Down;2001;7,3;2\n", "6;Dawn;1999;7.3;4\n", "7;Dusk;1999;7.3\n", "8;One; Two;1984;5.5", "9;Short;1999",
        "10;No score;1999;;3", None, "id;title;year;score;genre_id",
    ]
    records = [rec(0, i, i, None if p is None else p.encode()) for i, p in enumerate(payloads)]
    records.append(rec(0, 50, 50, "11;Café;2002;6,0;1".encode("latin-1")))
    got = {r.offset: tuple(r)[2:] for r in repair_movie_records(spark.createDataFrame(records, feed_schema())).collect()}
    assert got == {
        0: (5, "Up; Down", 2001, 7.300000190734863, 2, True), 1: (6, "Dawn", 1999, 7.300000190734863, 4, False),
        2: (7, "Dusk", 1999, 7.300000190734863, None, False), 3: (8, "One; Two", 1984, 5.5, None, True),
        50: (11, "Café", 2002, 6.0, 1, True),
    }


def test_genre_codes_take_the_commonest_genre(spark):
    state = spark.createDataFrame([(1, 4), (2, 4), (3, 4), (4, 5), (5, None)], "id long, genre_id long")
    genres = spark.createDataFrame([(1, "War"), (2, "War"), (2, "Drama"), (1, "Drama"), (5, "News")], "id long, genre string")
    assert {tuple(r) for r in genre_code_names(state, genres).collect()} == {(4, "Drama", 3, 2), (5, None, 1, 0)}
