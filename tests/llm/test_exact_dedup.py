import hashlib
import re
from collections import defaultdict

from helpers import ODD_TEXTS, by_id, documents, made_up_texts

from pyspark.sql import functions as F

from reelhouse.llm.exact_dedup import MAX_FILTER_BITS, filter_size, find_exact_duplicates, repeated_cells


def brute_force(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    return {i: (min(g)[1], len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g}


def test_groups_match_brute_force(spark):
    texts = made_up_texts(60)
    texts += texts[:20] + [t + " \n" for t in texts[10:30]] + [texts[0]] * 50 + ODD_TEXTS + ODD_TEXTS
    docs = documents(spark, texts)
    expected = brute_force(enumerate(texts))
    for bits in (1 << 20, 1 << 15):
        got = by_id(find_exact_duplicates(docs, filter_bits=bits))
        assert {i: (r.keep_id, r.group_size, r.text_sha256) for i, r in got.items()} == expected
        assert all(r.kept == (r.doc_id == r.keep_id) for r in got.values())


def test_full_filter_still_gives_whole_groups(spark):
    """With far more texts than filter bits every row is 'possibly repeated' and is compared in full."""
    texts = made_up_texts(3000, words=6) + ["same text"] * 2
    got = by_id(find_exact_duplicates(documents(spark, texts), filter_bits=64))
    assert len(got) == 3002
    assert got[3001].keep_id == 3000 and got[3001].group_size == 2


def test_filter_grows_with_the_corpus(spark):
    """Few cells are hit twice by chance, for a small corpus and for one ten times as large."""
    assert filter_size(0) == 32768 and filter_size(10**12) == MAX_FILTER_BITS
    for rows in (20_000, 200_000):
        digests = spark.range(rows).select(F.sha2(F.col("id").cast("string").cast("binary"), 256).alias("text_sha256"))
        cells = repeated_cells(digests, filter_size(rows)).agg(F.sum(F.bitmap_count("bits"))).first()[0]
        assert cells < 0.01 * filter_size(rows)


def test_empty_table_and_missing_ids(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0
    docs = spark.createDataFrame([(None, "a b"), (4, "ab"), (None, "c"), (5, "d"), (5, "d")], "doc_id long, text string")
    rows = sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in find_exact_duplicates(docs).collect())
    assert rows == [
        ("4", "None", 2, False), ("5", "5", 2, True), ("5", "5", 2, True), ("None", "None", 1, True), ("None", "None", 2, True),
    ]
