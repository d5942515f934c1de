"""Silence alerts, batch by batch, against a plain scan of all records."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from reelhouse.streaming import silence
from reelhouse.streaming.silence import read_silences, start_silence_alerts
from reelhouse.streaming.sinks import drain

START = datetime(2024, 5, 1, 12)
MINUTE = timedelta(minutes=1)
FEED = "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"


def brute_silences(records):
    clocks, out = {}, set()
    for topic, partition, _, sent in records:
        clock = clocks.get((topic, partition))
        if clock and sent - clock >= MINUTE:
            out.add((topic, partition, clock, sent))
        clocks[topic, partition] = max(sent, clock or sent)
    now = max(clocks.values())
    return out | {(*key, clock, None) for key, clock in clocks.items() if now - clock >= MINUTE}


def made_up_batches(seed: int, count: int):
    """Batches of records whose clocks pause now and then; some records are late, some partitions lag."""
    rng = random.Random(seed)
    clock = {(t, p): START for t in ("movies", "roles") for p in (0, 1)}
    offset = dict.fromkeys(clock, 0)
    for _ in range(count):
        batch = []
        for key in rng.sample(sorted(clock), rng.randint(1, 4)):
            for _ in range(rng.randint(1, 6)):
                clock[key] += timedelta(seconds=rng.choice([0, 5, 20, 60, 200]))
                late = timedelta(seconds=rng.choice([0, 0, 0, 90]))
                batch.append((*key, offset[key], clock[key] - late))
                offset[key] += 1
        yield batch


def test_alerts_after_every_batch_and_restart(spark, tmp_path):
    feed, alerts, checkpoint = (str(tmp_path / name) for name in ("feed", "alerts", "checkpoint"))
    seen = []
    for batch in made_up_batches(seed=3, count=7):
        spark.createDataFrame(batch, FEED).coalesce(1).write.mode("append").parquet(feed)
        seen += batch
        records = spark.readStream.schema(FEED).parquet(feed)
        drain(start_silence_alerts(records, alerts, checkpoint, available_now=True, merge_every=3))
        got = [tuple(r) for r in read_silences(spark, alerts).collect()]
        assert len(got) == len(set(got))
        assert set(got) == brute_silences(seen)


def test_records_are_not_gathered_in_one_task(spark, tmp_path, capsys, monkeypatch):
    """Alerts go into one file, but the records behind them stay spread."""
    write = silence.write_batch
    monkeypatch.setattr(silence, "write_batch", lambda rows, *to: (rows.explain(), write(rows, *to)))
    feed, alerts, checkpoint = (str(tmp_path / name) for name in ("feed", "alerts", "checkpoint"))
    spark.createDataFrame(next(made_up_batches(seed=4, count=1)), FEED).write.parquet(feed)
    drain(start_silence_alerts(spark.readStream.schema(FEED).parquet(feed), alerts, checkpoint, available_now=True))
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") == 2 and "Coalesce 1" not in plans
