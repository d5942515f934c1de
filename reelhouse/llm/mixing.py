"""Mixtures of document sources that follow target weights everywhere.

The mixture is a schedule of slots.  Slot ``t`` takes the fractional part of
``t`` times the golden ratio, a low-discrepancy sequence, and the source whose
share of the cumulative weights holds that point; any stretch of the schedule
is then close to the targets.  The k-th slot of a source gets the k-th of its
equal-sized blocks, cut from its documents in shuffled order; a source that is
to give more words than it has starts over with the same order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.text import SPACES, settled, split_words

GOLDEN = np.uint64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio
#: Slots that are computed together.
CHUNK = 1 << 16
#: Documents of a source that one task puts in order.
RUN = 8_192


def capped_targets(sizes: np.ndarray, weights: np.ndarray, cap: float = 3.0) -> np.ndarray:
    """Shares of ``sizes.sum()`` by weight, none above ``cap`` times its size; excess is reshared by weight."""
    targets, total = np.zeros(len(sizes)), float(sizes.sum())
    free = (sizes > 0) & (weights > 0)
    while free.any():
        share = weights * (total - targets[~free].sum()) / weights[free].sum()
        full = free & (share > cap * sizes)
        if not full.any():
            targets[free] = share[free]
            break
        targets[full] = cap * sizes[full]
        free &= ~full
    return targets


def source_targets(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), cap: float = 3.0) -> pd.DataFrame:
    """``source, source_size, n_docs, target`` per source, ordered by source with NULL last.

    ``docs`` has ``source`` and ``size``.  Weights are dealt to the sources in
    this order, again and again.  There is one row per source on the driver,
    as in any table of mixture weights.
    """
    rows = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    table = rows.orderBy(F.col("source").asc_nulls_last()).toPandas()
    dealt = np.resize(np.array(weights, float), len(table))
    return table.assign(target=capped_targets(table["source_size"].to_numpy(float), dealt, cap), number=np.arange(len(table)))


def schedule(spark, targets: pd.DataFrame, block_words: int) -> DataFrame:
    """The slots: ``slot, number, rank``, where ``number`` is the source and ``rank`` the slot's place among its own.

    A source too small for any point gets one slot at the end.
    """
    amounts = targets["target"].to_numpy()
    total = amounts.sum()
    slots = int(np.ceil(total / block_words)) if total else 0
    cumulative = np.cumsum(amounts) / total if total else amounts

    def points(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for table in chunks:
            for chunk in table["id"]:
                t = np.arange(chunk * CHUNK, min(slots, (chunk + 1) * CHUNK), dtype=np.uint64)
                u = ((t + np.uint64(1)) * GOLDEN >> np.uint64(11)).astype(float) / 2.0**53
                number = np.minimum(np.searchsorted(cumulative, u, side="right"), len(cumulative) - 1)
                order = np.argsort(number, kind="stable")
                first = np.searchsorted(number[order], number[order])
                rank = np.empty(len(t), np.int64)
                rank[order] = np.arange(len(t)) - first
                yield pd.DataFrame({"chunk": chunk, "slot": t.astype(np.int64), "number": number, "rank": rank})

    chunks = spark.range(-(-slots // CHUNK)) if slots else spark.range(0)
    placed = settled(chunks.mapInPandas(points, "chunk long, slot long, number int, rank long"))
    counts = placed.groupBy("chunk", "number").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("number").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("chunk", "number", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    ranked = placed.join(counts, ["chunk", "number"]).select("slot", "number", (F.col("rank") + F.col("earlier")).alias("rank"))
    present = {r[0] for r in counts.select("number").distinct().collect()}
    missing = [int(n) for n, a in zip(targets["number"], amounts, strict=True) if a >= 1 and n not in present]
    extra = [(slots + i, n, 0) for i, n in enumerate(missing)]
    return ranked.unionByName(spark.createDataFrame(extra, "slot long, number int, rank long"))


def _in_order(docs: DataFrame, seed: int) -> DataFrame:
    """Add ``start``: the words of the same source before each document, in an order shuffled by hash.

    The order is cut into runs by hash, so no task sorts a whole source.
    """
    shuffled = F.xxhash64("doc_id", "text_key", F.lit(seed))
    runs = F.ceil(F.col("n_docs") / RUN)
    docs = docs.withColumn("key", shuffled).withColumn("run", F.pmod(F.shiftright("key", 32), runs))
    sums = docs.groupBy("number", "run").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("number").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("number", "run", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("number", "run").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = docs.withColumn("offset", F.coalesce(F.sum("size").over(within), F.lit(0)))
    return placed.join(sums, ["number", "run"]).withColumn("start", F.col("base") + F.col("offset"))


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), cap: float = 3.0, block_words: int = 2048, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Mix all documents and return ``(spans, sizes)``.

    ``spans`` is the mixture: ``slot, place, row, doc_id, text_key, pass,
    from_word, to_word``, read in the order of ``slot`` and ``place``.
    ``sizes`` has one row per document: ``row, doc_id, text_key, size,
    source_size, target``.  ``row`` joins the two and tells rows apart that
    repeat an id or have none.  ``size`` counts the words between white space.  NULL and empty texts have size 0 and take no part; a NULL
    source is a source of its own.  No document is used more than ``cap``
    times, and reruns give the same mixture.
    """
    spark = docs.sparkSession
    sized = settled(
        docs.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "source", F.xxhash64("text").alias("text_key"),
            F.size(split_words(F.col("text"), SPACES)).cast("long").alias("size"),
        )
    )
    targets = source_targets(sized, weights, cap)
    schema = "source string, source_size long, n_docs long, target double, number int"
    table = spark.createDataFrame(list(targets.itertuples(index=False, name=None)), schema)
    sizes = sized.join(F.broadcast(table), sized["source"].eqNullSafe(table["source"])).drop("source")

    slots = settled(schedule(spark, targets, block_words))
    per_source = slots.groupBy("number").agg(F.count(F.lit(1)).alias("n_slots")).toPandas().set_index("number")["n_slots"]
    wanted = {int(n): (int(np.floor(a)), int(per_source.get(n, 0))) for n, a in zip(targets["number"], targets["target"], strict=True)}
    amounts = spark.createDataFrame([(n, w, s) for n, (w, s) in wanted.items() if s], "number int, words long, n_slots long")

    placed = _in_order(sizes.filter("size > 0"), seed).join(F.broadcast(amounts), "number")
    used = placed.withColumn("pass", F.explode(F.sequence(F.lit(0), F.floor((F.col("words") - 1) / F.col("source_size")).cast("int"))))
    begin = F.col("pass") * F.col("source_size") + F.col("start")
    used = used.withColumn("begin", begin).withColumn("end", F.least(F.col("begin") + F.col("size"), F.col("words"))).filter("begin < end")

    def block_start(rank: Column) -> Column:
        return F.expr("words div n_slots") * rank + F.least(rank, F.expr("words % n_slots"))

    def block_of(word: Column) -> Column:
        """The block that holds a word: the first ``words % n_slots`` blocks are one word longer."""
        length, longer = F.expr("words div n_slots"), F.expr("words % n_slots")
        border = (length + 1) * longer
        return F.when(word < border, F.floor(word / (length + 1))).otherwise(
            longer + F.floor((word - border) / F.greatest(length, F.lit(1)))
        )

    cut = used.withColumn("rank", F.explode(F.sequence(block_of(F.col("begin")), block_of(F.col("end") - 1))))
    first = F.greatest("begin", block_start(F.col("rank")))
    last = F.least("end", block_start(F.col("rank") + 1))
    spans = cut.join(slots, ["number", "rank"]).select(
        "slot", first.alias("place"), "row", "doc_id", "text_key", "pass",
        (first - F.col("begin")).alias("from_word"), (last - F.col("begin")).alias("to_word"),
    )
    return spans, sizes.select("row", "doc_id", "text_key", "size", "source_size", "target")


def words_taken(spans: DataFrame, sizes: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, taken``, counting repeats."""
    taken = spans.groupBy("row").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
    return sizes.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def mixed_documents(docs: DataFrame, spans: DataFrame, whole_texts: bool = False) -> DataFrame:
    """The mixture as documents with all their columns, one row for each use of a document.

    A document that is used only in part keeps the words that were taken, joined by spaces.
    With ``whole_texts`` it keeps its whole text instead, so a source can exceed its target by
    less than one document.  Rows that repeat an id and its text are used together.
    """
    uses = spans.groupBy("doc_id", "text_key", "pass").agg(F.min("from_word").alias("from_word"), F.max("to_word").alias("to_word"))
    uses = settled(uses.withColumnRenamed("doc_id", "used_id"))
    rows = docs.select(F.struct("*").alias("doc"))  # its columns may have any name
    same = F.col("doc.doc_id").eqNullSafe(F.col("used_id")) & (F.xxhash64("doc.text") == F.col("text_key"))
    joined = rows.join(uses, same)
    if whole_texts:
        return joined.select("doc.*")
    words = split_words(F.col("doc.text"), SPACES)
    part = F.array_join(F.slice(words, F.col("from_word") + 1, F.col("to_word") - F.col("from_word")), " ")
    whole = (F.col("from_word") == 0) & (F.col("to_word") == F.size(words))
    text = F.when(whole, F.col("doc.text")).otherwise(part)
    return joined.select(F.col("doc").withField("text", text).alias("doc")).select("doc.*")
