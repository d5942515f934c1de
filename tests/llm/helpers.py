"""Small corpora and comparisons shared by the tests of the operators."""

from __future__ import annotations

import random

#: Odd texts: missing, empty, blank, one word, only symbols, non-ASCII, very long.
ODD_TEXTS = [None, "", " \t\n", "word", "!!! ...", "École ÉCOLE straße", "\u00a0x\u2003y", "long " * 30000]


def made_up_texts(n: int, words: int = 40, seed: int = 7, vocabulary: int = 400) -> list[str]:
    """Random word sequences, the same on every run."""
    rng = random.Random(seed)
    return [" ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words)) for _ in range(n)]


def documents(spark, texts, start: int = 0, **extra):
    """A documents table with clashing extra columns that operators must ignore."""
    rows = [(start + i, t, "en", f"src{i % 3}", len(t or ""), "x", 1) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, word string, n int"
    return spark.createDataFrame(rows, schema)


def by_id(df, key: str = "doc_id") -> dict:
    return {r[key]: r for r in df.collect()}
