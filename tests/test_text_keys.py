"""Title words, duplicate titles and duplicate names against plain-Python folding."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict

from reelhouse import jobs

from conftest import data_dir

WORD = re.compile(r"[^\W_]+")


def fold(text: str) -> str:
    return " ".join(unicodedata.normalize("NFC", text).split()).casefold()


def test_title_words_and_duplicates(spark):
    root = data_dir("sf0.01")
    state = [(r.id, r.title, r.year) for r in jobs.movie_state(spark, root).collect()]
    words = defaultdict(set)
    keys = defaultdict(list)
    for mid, title, year in state:
        for w in WORD.findall(fold(title)):
            words[w].add(mid)
        keys[fold(title)].append((mid, year))
    expected_words = {w: len(ids) for w, ids in words.items()}
    got_words = dict(map(tuple, jobs.title_word_counts(spark, root).collect()))
    assert got_words == expected_words
    expected_dups = {}
    for key, items in keys.items():
        ids = sorted({i for i, _ in items})
        if len(ids) >= 2:
            years = [y for _, y in items if y is not None]
            expected_dups[key] = (ids, min(years) if years else None, max(years) if years else None)
    got_dups = {r.title_key: (r.ids, r.first_year, r.last_year) for r in jobs.duplicate_titles(spark, root).collect()}
    assert got_dups == expected_dups


def test_name_duplicates_on_generated_tables(spark):
    root = data_dir("sf0.01")
    got = {(r.kind, r.name_key): r.ids for r in jobs.people_name_duplicates(spark, root).collect()}
    expected = defaultdict(set)
    for kind, table in (("directors", "director_extract"), ("actors", "actor_extract")):
        for r in spark.read.parquet(f"{root}/{table}.parquet").collect():
            m = re.fullmatch(r"\s*([+-]?[0-9]+)(\.[0-9]+)?\s*", r.id or "x")
            if not m or r.first_name is None or r.last_name is None:
                continue
            value = int(m.group(1))
            if not -(2**31) <= value < 2**31:
                continue
            expected[(kind, fold(r.first_name + " " + r.last_name))].add(value)
    assert got == {k: sorted(v) for k, v in expected.items() if len(v) >= 2}
