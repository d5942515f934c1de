import random

import numpy as np
import pytest
from helpers import ODD_TEXTS, by_id, documents, made_up_texts

from reelhouse.llm import near_dedup
from reelhouse.llm.near_dedup import estimate_similarity, find_near_duplicates, registers


def shingles(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in low).split(" ") if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    """Set size and least linked document of each text, from all pairs."""
    sets = [shingles(t) for t in texts]
    label = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if label[i] != label[j] and a and b and 100 * len(a & b) >= 85 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return [(len(s), least) for s, least in zip(sets, label)]


def edited(text, edits, rng):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("block", [512, 8])
def test_groups_match_brute_force(spark, monkeypatch, block):
    """Copies of a few texts with one to several edits: many pairs lie close to the threshold."""
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    rng = random.Random(3)
    texts = [edited(t, rng.randrange(1, 7), rng) for t in made_up_texts(6, words=150) for _ in range(20)]
    texts += made_up_texts(30, words=30, seed=9) + texts[5:15] + [texts[3].upper().replace(" ", "\n")]
    texts += ODD_TEXTS + ["one two three", "One  two\tthree", "one two three four", "word"]
    rng.shuffle(texts)
    got = by_id(find_near_duplicates(documents(spark, texts)))
    assert [(got[i].n_shingles, got[i].component_id if got[i].n_shingles else i) for i in range(len(texts))] == brute_force(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_estimate_is_close_and_sketches_merge():
    rng = np.random.default_rng(0)
    a, b = rng.integers(0, 1 << 63, (2, 3000)).astype(np.uint64)
    b[:2400] = a[:2400]
    one, two = registers(a), registers(b)
    assert (np.maximum(one, two) == registers(np.concatenate([a, b]))).all()
    size = np.array([3000])
    assert abs(estimate_similarity(one[None], two[None], size, size)[0] - 2400 / 3600) < 0.12


def test_empty_table_and_missing_ids(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0
    docs = spark.createDataFrame([(None, "a b c"), (7, "a b c"), (None, "x"), (7, "a b c"), (8, "")], "doc_id long, text string")
    rows = sorted((str(r.doc_id), r.n_shingles, str(r.component_id), r.kept) for r in find_near_duplicates(docs).collect())
    assert rows == [("7", 1, "7", True), ("7", 1, "7", True), ("8", 0, "8", True), ("None", 1, "7", False), ("None", 1, "None", True)]
