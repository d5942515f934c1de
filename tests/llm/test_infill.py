import hashlib
import re

from helpers import ODD_TEXTS, by_id, documents, made_up_texts
from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from reelhouse.llm.infill import UnitTree, infill_documents, restored_text


def brute_force(doc_id, text, seed=1):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_matches_brute_force_and_restores_texts(spark):
    texts = made_up_texts(120, words=30) + ODD_TEXTS + ["a < b <S", "<P> marked", "x<S>y", "é\n\n日本語 text\r\n" * 40, "ends with <"] * 3
    docs = documents(spark, texts)
    rows = infill_documents(docs.unionByName(docs.limit(3))).withColumn("restored", restored_text(F.col("output"), F.col("form")))
    got = by_id(rows)
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) == brute_force(i, text)
        assert r.restored == (text or "")
    assert {"plain", "psm", "spm"} == {r.form for r in got.values()}


@settings(max_examples=200, deadline=None)
@given(st.text(st.sampled_from("abZ é日 .\n"), max_size=60), st.integers(1, 9))
def test_every_cut_is_found_whatever_the_block(text, block):
    tree = UnitTree(text.encode(), block)
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    assert tree.units == len(units)
    for k in range(len(units) + 1):
        head = "".join(units[:k])
        assert tree.cut(k) == (len(head.encode()), len(head))


def test_missing_ids_and_empty_table(spark):
    rows = spark.createDataFrame([(None, "some words here"), (None, None)], "doc_id long, text string")
    assert sorted(r.n_units for r in infill_documents(rows).collect()) == [0, 5]
    assert infill_documents(rows.limit(0)).count() == 0
