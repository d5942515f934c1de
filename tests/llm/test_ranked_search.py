import math
from collections import Counter

import pytest
from helpers import ODD_TEXTS, documents, made_up_texts

from reelhouse.llm import ranked_search
from reelhouse.llm.text import words_of


def brute_force(texts, items, k):
    counts = [Counter(words_of(t)) for t in texts]
    n_docs = sum(1 for c in counts if c)
    total = sum(sum(c.values()) for c in counts)
    df = Counter(w for c in counts for w in c)
    out = {}
    for item, text in items:
        scored = []
        for i, c in enumerate(counts):
            m = 75 + 25 * sum(c.values()) * n_docs // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m))
                for w in words_of(text) if c[w]
            )
            if score > 0:
                scored.append((-score, i))
        out.update({(item, rank): (i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)})
    return out


@pytest.mark.parametrize("segment, block, queries", [(1 << 20, 32, 4096), (900, 3, 5)])
def test_matches_brute_force(spark, monkeypatch, segment, block, queries):
    for name, value in (("SEGMENT", segment), ("BLOCK", block), ("QUERIES", queries), ("STEP", 1)):
        monkeypatch.setattr(ranked_search, name, value)
    texts = made_up_texts(300, words=30, vocabulary=3000) + made_up_texts(200, words=50, seed=2, vocabulary=40) + ODD_TEXTS
    texts += texts[:40] + [texts[0]] * 30  # equal scores
    items = [(f"q{i}", t) for i, t in enumerate([*(t[:60] for t in texts[:9]), texts[310], "w1 W1 w1, w2", "word École", "nowhere"])]
    items += [("none", None), ("blank", " "), (None, "w3 w5")]
    table = spark.createDataFrame([*items, items[0]], "item_id string, text string")
    got = ranked_search.search_documents(documents(spark, texts).repartition(3), table, k=20).collect()
    assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in got} == brute_force(texts, items, 20)
    assert len(got) == len({(r.item_id, r["rank"]) for r in got})


def test_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (2, "a b"), (3, "c d e")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert [(r["rank"], r.doc_id) for r in ranked_search.search_documents(docs, items).orderBy("rank").collect()] == [(1, 2), (2, None)]
    assert ranked_search.search_documents(docs.limit(0), items).count() == 0
    assert ranked_search.search_documents(docs, items.limit(0)).count() == 0
