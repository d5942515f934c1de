import os
import zlib

import numpy as np
import pytest
from helpers import ODD_TEXTS, documents, made_up_texts

from reelhouse.llm.token_files import map_part, read_token_files, write_token_files


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_files_round_trip(spark, tmp_path, tokenizer_file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    texts = made_up_texts(50) + ODD_TEXTS
    texts += ["It's  two\n\n lines \n", "tabs\t\there ", " a\x1cb \x85 c", "x<|endoftext|> y", "日本語 текст 12345 don't", "   "]
    folder = f"file://{tmp_path}/tokens"
    write_token_files(documents(spark, texts, start=5), folder, tokenizer_file, docs_per_part=20)
    rows = read_token_files(spark, folder).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(rows, texts, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row.start, row.n_tokens) == (start, len(ids)), repr(text)[:80]
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert [r.doc_id for r in rows] == list(range(5, 5 + len(texts)))
    tokens, index = map_part(folder, 0)
    assert isinstance(tokens, np.memmap) and index["end"][-1] == len(tokens)


def test_empty_table_missing_and_repeated_ids(spark, tmp_path, tokenizer_file):
    write_token_files(documents(spark, []), str(tmp_path / "empty"), tokenizer_file)
    assert read_token_files(spark, str(tmp_path / "empty")).count() == 0
    docs = spark.createDataFrame([(3, "a"), (None, "b b"), (3, "a")], "doc_id long, text string")
    write_token_files(docs, str(tmp_path / "odd"), tokenizer_file)
    rows = read_token_files(spark, str(tmp_path / "odd")).orderBy("start").collect()
    assert [(r.doc_id, r.n_tokens) for r in rows] == [(None, 3), (3, 2), (3, 2)]
