"""Shards of bounded size by extendible hashing.

Documents are hashed to 64 bits.  A directory maps hash prefixes to shards:
it starts as one shard, and only a shard above the byte limit splits on its
next hash bit, until all fit.  Sizes are counted per prefix in Spark, several
bits at a time, so a pass reads small counts and never moves a document.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.text import settled


def _prefix(key: Column, bits: int) -> Column:
    """The first ``bits`` bits of a 64-bit hash as text, such as ``0101``."""
    return F.substring(F.lpad(F.bin(key), 64, "0"), 1, bits)


def document_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, the hash key of each row and the UTF-8 bytes of its text (0 for NULL).

    The key covers id and text, so different texts under one id can be split apart.
    """
    return docs.select(
        F.col(id_col).alias("doc_id"),
        F.xxhash64(F.col(id_col), F.col(text_col)).alias("key"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("bytes"),
    )


def build_directory(sizes: DataFrame, max_bytes: int, step_bits: int | None = None) -> DataFrame:
    """Shards as ``shard, depth, shard_bytes, shard_docs``, one row per hash prefix in use.

    Each pass counts the oversized prefixes of the pass before, ``step_bits``
    bits deeper, and stops at the first prefix on every path that fits.  A
    shard may stay above the limit only when it holds a single hash key: one
    document that is larger by itself, or identical rows.
    """
    if step_bits is None:
        total = sizes.agg(F.sum("bytes")).first()[0] or 0
        step_bits = min(24, max(4, math.ceil(math.log2(max(1, total / max_bytes))) + 3))
    open_rows, depth, found = sizes.select("key", "bytes"), 0, None
    while True:
        deepest = min(64, depth + step_bits)
        counts = open_rows.groupBy(_prefix(F.col("key"), deepest).alias("path")).agg(
            F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("n"),
            F.min("key").alias("low"), F.max("key").alias("high"),
        )
        levels = settled(
            counts.select("*", F.explode(F.sequence(F.lit(depth), F.lit(deepest))).alias("depth"))
            .groupBy("depth", F.expr("substring(path, 1, depth)").alias("shard"))
            .agg(
                F.sum("bytes").alias("shard_bytes"), F.sum("n").alias("shard_docs"),
                (F.min("low") == F.max("high")).alias("single"),
            )
            .withColumn("fits", (F.col("shard_bytes") <= max_bytes) | F.col("single"))
        )
        split = levels.filter(~F.col("fits")).select(
            (F.col("depth") + 1).alias("depth"), F.col("shard").alias("parent")
        )
        leaves = levels.filter("fits").withColumn("parent", F.expr("substring(shard, 1, depth - 1)"))
        top = leaves.filter(F.col("depth") == depth)
        below = leaves.filter(F.col("depth") > depth).join(split, ["depth", "parent"], "left_semi")
        part = top.select("shard", "depth", "shard_bytes", "shard_docs").unionByName(
            below.select("shard", "depth", "shard_bytes", "shard_docs")
        )
        found = part if found is None else found.unionByName(part)
        oversized = levels.filter((F.col("depth") == deepest) & ~F.col("fits")).select(F.col("shard").alias("path"))
        if deepest == 64 or oversized.isEmpty():
            return settled(found)
        open_rows = settled(
            open_rows.withColumn("path", _prefix(F.col("key"), deepest)).join(oversized, "path", "left_semi")
        ).select("key", "bytes")
        depth = deepest


def assign_shards(
    docs: DataFrame, max_bytes: int = 128 << 20, id_col: str = "doc_id", text_col: str = "text",
    step_bits: int | None = None,
) -> DataFrame:
    """One row per document: ``doc_id, shard, shard_bytes, shard_docs, oversized``.

    ``shard`` is the hash prefix that names the shard (empty while one shard
    holds everything).  No shard holds more than ``max_bytes`` of text unless
    it is a single hash key, which ``oversized`` marks.  NULL ids and texts
    hash like any value; an empty table gives no rows.
    """
    sizes = settled(document_sizes(docs, id_col, text_col))
    directory = build_directory(sizes, max_bytes, step_bits)
    depths = sorted(r[0] for r in directory.select("depth").distinct().collect())
    names = [_prefix(F.col("key"), d) for d in depths]
    candidates = sizes.withColumn("shard", F.explode(F.array(*names))) if len(names) > 1 else sizes.withColumn(
        "shard", names[0] if names else F.lit("")
    )
    return candidates.join(directory, "shard").select(
        "doc_id", "shard", "shard_bytes", "shard_docs", (F.col("shard_bytes") > max_bytes).alias("oversized")
    )


def write_shards(docs: DataFrame, folder: str, max_bytes: int = 128 << 20) -> DataFrame:
    """Write ``docs`` with all their columns as one Parquet folder per shard and return the directory."""
    key = F.xxhash64(F.col("doc_id"), F.col("text"))
    directory = build_directory(settled(document_sizes(docs)), max_bytes)
    placed = None
    for (depth,) in sorted(directory.select("depth").distinct().collect()):
        names = directory.filter(F.col("depth") == depth).select(F.col("shard").alias("hash_prefix"))
        part = docs.withColumn("hash_prefix", _prefix(key, depth)).join(names, "hash_prefix", "left_semi")
        placed = part if placed is None else placed.unionByName(part)
    if placed is not None:
        # The letter keeps readers from taking the folder names for numbers.
        placed = placed.withColumn("hash_prefix", F.concat(F.lit("s"), F.col("hash_prefix")))
        placed.repartition("hash_prefix").write.partitionBy("hash_prefix").parquet(folder)
    return directory
