import re
from collections import defaultdict

import numpy as np
import pytest
from helpers import ODD_TEXTS, documents, made_up_texts

from reelhouse.llm import mixing
from reelhouse.llm.mixing import capped_targets, mix_sources, mixed_documents, words_taken


def table(spark):
    """One large source, two small ones and one without a name."""
    texts = made_up_texts(400, words=30) + made_up_texts(20, words=11, seed=2) + ODD_TEXTS[:-1]
    rows = [(i, t, "big" if i < 350 else "mid" if i < 400 else None if i % 2 else "tiny", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, slot string")


@pytest.mark.parametrize("run", [8_192, 40])
def test_sources_meet_their_targets(spark, monkeypatch, run):
    monkeypatch.setattr(mixing, "RUN", run)
    docs = table(spark)
    spans, sizes = mix_sources(docs, block_words=64)
    rows = words_taken(spans, sizes).collect()
    assert len(rows) == docs.count() and all(0 <= r.taken <= 3 * r["size"] for r in rows)
    taken, target, size = defaultdict(int), {}, defaultdict(int)
    source = {r.doc_id: r.source for r in docs.collect()}
    for r in rows:
        taken[source[r.doc_id]] += r.taken
        size[source[r.doc_id]] += r["size"]
        target[source[r.doc_id]] = r.target
    order = ["big", "mid", "tiny", None]
    expected = capped_targets(np.array([size[s] for s in order], float), np.array([5.0, 2, 1, 5]))
    assert np.allclose([target[s] for s in order], expected) and np.isclose(sum(expected), sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= 1 for s in order)
    again = words_taken(*mix_sources(docs.repartition(3), block_words=64)).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in rows)


def test_repeated_rows_and_rows_without_an_id_take_their_own_words(spark):
    rows = [(i, f"one two three {i}", "a") for i in range(40)] + [(1, "one two three 1", "a")] * 5 + [(1, "another text", "b")]
    rows += [(None, "no id at all", "b")] * 4 + [(None, "nor here", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = words_taken(*mix_sources(docs, block_words=16)).collect()
    assert len(taken) == len(rows) and all(0 <= r.taken <= 3 * r["size"] for r in taken)
    for size in {r.source_size for r in taken}:
        own = [r for r in taken if r.source_size == size]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1


def test_every_stretch_of_the_schedule_is_mixed(spark):
    docs = spark.createDataFrame([(i, "a b c d e f g h", f"s{i % 3}") for i in range(3000)], "doc_id long, text string, source string")
    spans, _ = mix_sources(docs, block_words=16)
    rows = spans.orderBy("slot", "place").collect()
    assert sum(r.to_word - r.from_word for r in rows) in range(23997, 24001)
    for at in range(0, 1400, 200):
        words = [0, 0, 0]
        for r in rows:
            words[r.doc_id % 3] += (r.to_word - r.from_word) * (at <= r.slot < at + 200)
        assert abs(words[0] / sum(words) - 0.625) < 0.02


def test_mixture_as_documents(spark):
    docs = table(spark)
    spans, sizes = mix_sources(docs, block_words=64)
    mixed = mixed_documents(docs, spans)
    assert mixed.columns == docs.columns
    words = sum(len(re.findall(r"[^\x20\x09-\x0D]+", r.text)) for r in mixed.collect())
    assert words == sum(r.taken for r in words_taken(spans, sizes).collect())


def test_targets_stop_at_the_cap():
    got = capped_targets(np.array([100.0, 10, 10, 0]), np.array([1.0, 5, 2, 5]))
    assert np.allclose(got, [60, 30, 30, 0])


def test_empty_tables(spark):
    assert words_taken(*mix_sources(documents(spark, []))).count() == 0
    assert [r.taken for r in words_taken(*mix_sources(documents(spark, [None, ""]))).collect()] == [0, 0]
