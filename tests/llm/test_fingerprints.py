import random

import numpy as np
from helpers import ODD_TEXTS, by_id, documents, made_up_texts
from pyspark.sql import functions as F

from reelhouse.llm import fingerprints as fp


def brute_features(text, ranks):
    """The rarest window of every stretch, found one window at a time."""
    text = text + bytes(max(fp.WINDOW - len(text), 0)) if text else b""
    windows = [text[i : i + fp.WINDOW] for i in range(len(text) - fp.WINDOW + 1)]
    keys = []
    for w in windows:
        total = sum(int(fp._TERMS[w.count(x)]) for x in set(w))
        h = int(fp.window_hashes(np.frombuffer(w, np.uint8))[0])
        keys.append(int(ranks[total * (fp.LEVELS - 1) // int(fp._TERMS[-1])]) << 56 | h >> 8)
    return list(dict.fromkeys(min(keys[i : i + fp.STRETCH]) for i in range(len(keys))))


def test_features_match_brute_force_also_across_blocks(monkeypatch):
    rng = random.Random(3)
    ranks = np.array(rng.sample(range(fp.LEVELS), fp.LEVELS), np.uint64)
    texts = [t.encode() for t in made_up_texts(12, words=20)] + [b"", b"x", b"abc", b"=" * 90, b"short text", "é日本 ".encode() * 9]
    for block in (64, 1000, 1 << 18):
        monkeypatch.setattr(fp, "BLOCK", block)
        owner, feature = fp.features(texts, ranks)
        for i, text in enumerate(texts):
            assert feature[owner == i].tolist() == brute_features(text, ranks)


def test_ranks_count_every_window(spark):
    texts = made_up_texts(40) + ["=" * 200]
    ranks = fp.entropy_ranks(documents(spark, texts))
    assert sorted(ranks) == list(range(fp.LEVELS))
    assert ranks == fp.entropy_ranks(documents(spark, texts).repartition(7))
    assert ranks[-1] > fp.LEVELS / 2  # one repeated character is rare but says nothing


def test_likeness(spark):
    texts = made_up_texts(30, words=400, vocabulary=50_000)
    edited = [a[: len(a) // 2] + b[len(b) // 2 :] for a, b in zip(texts, texts[1:] + texts[:1])]
    docs = documents(spark, texts + edited + ODD_TEXTS + texts[:2])
    ranks = fp.entropy_ranks(docs)
    got = [r.f for r in by_id(docs.withColumn("f", fp.fingerprint("text", ranks))).values()]
    for i in range(30):
        assert 0.3 < fp.overlap(got[i], got[30 + i]) < 0.8
        assert fp.overlap(got[i], got[(i + 2) % 30]) < 0.05
    assert got[-2:] == got[:2]
    assert not got[60] and not got[61] and got[62]
    made = by_id(docs.select("doc_id", fp.compared_texts(ranks, "text", F.lit(texts[0]), F.upper("text")).alias("made")))
    for i, f in enumerate(got):
        assert made[i].made.fingerprints[:2] == [f, got[0]]
        assert made[i].made.likeness == [fp.overlap(f, other) for other in made[i].made.fingerprints[1:]]
    pairs = spark.createDataFrame([(None, b""), (got[0], got[0]), (got[0], None)], "a binary, b binary")
    assert [r.x for r in pairs.select(fp.likeness("a", "b").alias("x")).collect()] == [1.0, 1.0, 0.0]


def test_empty_table(spark):
    docs = documents(spark, [])
    assert docs.select(fp.fingerprint("text", fp.entropy_ranks(docs)).alias("f")).count() == 0
