import os

from helpers import documents, made_up_texts
from pyspark.sql import functions as F

import corpus_pipeline


def test_near_copies_from_four_fifths_on_are_dropped(spark):
    """Four changed words leave 180 of 220 shingles in common (0.82), six leave 170 of 230 (0.74)."""
    near, far = made_up_texts(2, words=204)

    def changed(text, edits):
        words = text.split()
        for i in range(edits):
            words[20 + 25 * i] = f"changed{i}"
        return " ".join(words)

    docs = documents(spark, [near, changed(near, 4), far, changed(far, 6)])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]


def test_mixture_keeps_whole_texts(spark):
    """No document is cut where its source reaches the target, and line breaks stay."""
    texts = [t.replace(" ", "\n") for t in made_up_texts(30, words=50)]
    mixed = corpus_pipeline.mix(spark, documents(spark, texts), "").collect()
    assert mixed and all(r.text == texts[r.doc_id] for r in mixed)


def odd_documents(spark, texts):
    """The texts twice without and twice with an id, beside columns named like those that operators use."""
    rows = documents(spark, texts)
    named = dict.fromkeys(("pass", "text_key", "from_word", "to_word", "doc", "used_id", "leaked_text", "quality_score", "kept"), F.lit("x"))
    without = rows.withColumn("doc_id", F.lit(None).cast("long"))
    return rows.unionByName(rows).unionByName(without).unionByName(without).withColumns(named)


def test_stages_take_odd_rows_and_empty_tables(spark):
    root = f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/sf0.001"
    leak = spark.read.parquet(f"{root}/benchmark.parquet").orderBy("item_id").first().text
    clean = made_up_texts(3, words=60)
    docs = odd_documents(spark, [*clean, f"before {leak} after", None, ""])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, root)
        assert sorted(out.columns) == sorted(docs.columns), name
        assert out.count() <= 3 * docs.count()
        assert stage(spark, docs.limit(0), root).count() == 0, name
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, root).collect()
    assert sorted(r.text or "" for r in kept) == sorted([*clean, "", ""] * 4)
    assert corpus_pipeline.tokenise(spark, docs, root).count() == docs.count()
    assert corpus_pipeline.tokenise(spark, docs.limit(0), root).count() == 0


def test_whole_pipeline(spark):
    root = f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/sf0.001"
    ids = {r.doc_id for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id").collect()}
    rows = corpus_pipeline.run(spark, root).orderBy("start").collect()
    assert rows and {r.doc_id for r in rows} < ids
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(len(rows))]
