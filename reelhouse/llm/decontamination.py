"""Benchmark passages found in documents by a prefix-filtered containment join.

Every run of ten consecutive item words is a window (a shorter item is one
window by itself).  A document contains a window only if it contains the
window's rarest word, so that word alone is the prefix to join on.  A match
gives the place where the window would have to start; the places that fit
into the document are then compared word by word.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.text import lower_ascii, settled, split_words


def benchmark_windows(benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The windows of all items as ``item_id, anchor, offset, passage``.

    ``anchor`` is the window's rarest word by its count in the benchmark, ties
    going to the longer word, and ``offset`` its place in the window.
    """
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), split_words(lower_ascii(F.col("text"))).alias("words")
    ).filter(F.size("words") > 0).distinct()
    counts = items.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    windows = items.select(
        "item_id",
        F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - (window - 1), F.lit(1)))).alias("start"),
        "words",
    ).select("item_id", F.slice("words", F.col("start"), F.lit(window)).alias("passage")).distinct()
    rarest = F.min(F.struct("n", (-F.length("word")).alias("shorter"), "word", "offset"))
    return (
        windows.select("item_id", "passage", F.posexplode("passage").alias("offset", "word"))
        .join(counts, "word")
        .groupBy("item_id", "passage")
        .agg(rarest.alias("rarest"))
        .select("item_id", F.col("rarest.word").alias("anchor"), F.col("rarest.offset").alias("offset"), "passage")
    )


def _found(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Places of the windows in the documents; ``windows`` is small enough to broadcast.

    An empty word is put behind each document's last word.  The empty window
    matches it there, so every document yields at least one row, which tells
    its number of words, and the texts are read only once.
    """
    end = windows.sparkSession.createDataFrame(
        [(None, "", 0, [])], "item_id string, anchor string, offset int, passage array<string>"
    )
    places = docs.select("doc_id", "text_key", "words", F.posexplode(F.array_append("words", "")).alias("at", "word"))
    start, length = F.col("at") - F.col("offset"), F.size("passage")
    fits = (start >= 0) & (start + length <= F.size("words"))
    same = F.slice("words", F.greatest(start + 1, F.lit(1)), length) == F.col("passage")
    return places.join(F.broadcast(windows.unionByName(end)), (F.col("word") == F.col("anchor")) & fits & same).select(
        "doc_id", "text_key", "item_id", start.alias("start"), (start + length).alias("end")
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, broadcast_bytes: int = 32 << 20
) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z in
    lower case.  ``n_hit`` counts the document's words inside any occurrence of
    a benchmark window, ``n_items`` the items with such windows, and
    ``items_sha256`` hashes their sorted, comma-joined ids.

    Documents without words or text have no hits; so has every document when
    the benchmark is empty.  Identical rows count as one document, different
    texts under one id as several.  Windows are broadcast in blocks of at most
    ``broadcast_bytes`` of text, each matched against all documents, so a
    benchmark of any size works.
    """
    windows = settled(benchmark_windows(benchmark, window))
    size = windows.agg(F.sum(F.octet_length(F.concat_ws(" ", "passage", "anchor", "item_id")))).first()[0] or 0
    blocks = max(1, math.ceil(size / broadcast_bytes))
    texts = docs.select(
        "doc_id", F.xxhash64("text").alias("text_key"), split_words(lower_ascii(F.col("text"))).alias("words")
    )
    block = F.pmod(F.xxhash64("item_id", "passage"), F.lit(blocks))
    found = reduce(
        DataFrame.unionByName,
        [_found(texts, windows.filter(block == b) if blocks > 1 else windows) for b in range(blocks)],
    )
    is_hit = F.col("end") > F.col("start")
    per_doc = found.groupBy("doc_id", "text_key").agg(
        F.max(F.when(~is_hit, F.col("end"))).cast("long").alias("n_words"),
        F.collect_set(F.when(is_hit, F.struct("start", "end"))).alias("spans"),
        F.collect_set("item_id").alias("items"),
    )
    covered = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("till")),
        lambda done, span: F.struct(
            (done["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], done["till"]))).alias("n"),
            F.greatest(done["till"], span["end"]).alias("till"),
        ),
        lambda done: done["n"].cast("long"),
    )
    return per_doc.select(
        "doc_id",
        "n_words",
        covered.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")).cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
