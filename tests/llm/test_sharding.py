from collections import defaultdict

import pytest
from helpers import ODD_TEXTS, documents, made_up_texts

from reelhouse.llm.sharding import assign_shards, write_shards


@pytest.mark.parametrize("step_bits", [None, 1, 2])
def test_shards_fit_and_only_full_ones_split(spark, step_bits):
    texts = made_up_texts(300) + ODD_TEXTS[:-1]
    limit = 2000
    rows = assign_shards(documents(spark, texts), max_bytes=limit, step_bits=step_bits).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    sizes = defaultdict(int)
    for r in rows:
        sizes[r.shard] += len((texts[r.doc_id] or "").encode())
    assert all(sizes[r.shard] == r.shard_bytes <= limit and not r.oversized for r in rows)
    for shard in sizes:  # a sibling pair that would fit together was never split
        parent = shard[:-1]
        assert sum(n for s, n in sizes.items() if s.startswith(parent)) > limit


def test_rows_that_no_bit_can_part_stay_together(spark):
    docs = spark.createDataFrame([(1, "x" * 100)] * 5 + [(2, "y" * 500), (3, None)], "doc_id long, text string")
    rows = assign_shards(docs, max_bytes=200).collect()
    assert sorted((r.doc_id, r.shard_bytes, r.oversized) for r in rows if r.doc_id != 3) == [(1, 500, True)] * 5 + [(2, 500, True)]


def test_empty_table(spark):
    assert assign_shards(documents(spark, [])).count() == 0


def test_written_shards_hold_every_row_and_column(spark, tmp_path):
    docs = documents(spark, made_up_texts(100))
    directory = write_shards(docs, str(tmp_path / "shards"), max_bytes=3000)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(back.drop("hash_prefix").collect()) == sorted(docs.collect())
    assert back.select("hash_prefix").distinct().count() == directory.count() > 1
