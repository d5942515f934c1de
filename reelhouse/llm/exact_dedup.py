"""Exact duplicates found with a two-pass Bloom filter.

The first pass hashes every text and counts how often each cell of a bit
table is hit, which moves two cell numbers a row and no texts; cells hit more
than once become a Bloom filter of possibly repeated hashes.  The second pass
tests each row against it: only rows whose cells were all hit twice are
shuffled and compared by their full SHA-256, every other row is unique and
passes straight through.  The table grows with the corpus, so that the share
of unique rows that take the shuffled way stays below two in a hundred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.text import settled

#: Bits that one bitmap row covers, as fixed by Spark's bitmap functions.
BITMAP_BITS = 32768
#: Cells for each row: two hits a row then leave 12% of the cells hit by any other row, and 1.4% of both.
CELLS_PER_ROW = 16
#: Largest filter, 256 MB, as every executor holds it.
MAX_FILTER_BITS = 1 << 31


def filter_size(rows: int) -> int:
    """Bits of the filter for a number of rows, in whole bitmap rows."""
    return min(max(1, -(-rows * CELLS_PER_ROW // BITMAP_BITS)) * BITMAP_BITS, MAX_FILTER_BITS)


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, code points of the text, and the SHA-256 of the text without white space."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col).alias("doc_id"),
        F.length(text).alias("n_chars"),
        F.sha2(F.translate(text, " \t\n\x0b\x0c\r", "").cast("binary"), 256).alias("text_sha256"),
    )


def _cells(digest: Column, filter_bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(digest, F.lit(seed)), F.lit(filter_bits)) for seed in (1, 2)]


def repeated_cells(digests: DataFrame, filter_bits: int) -> DataFrame:
    """The Bloom filter of repeated hashes: one row ``bucket, bits`` per 32,768 cells with any set."""
    hits = digests.select(F.explode(F.array(*_cells(F.col("text_sha256"), filter_bits))).alias("cell"))
    repeated = hits.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return repeated.groupBy(F.bitmap_bucket_number("cell").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits")
    )


def _is_set(bits: Column, cell: Column) -> Column:
    position = F.bitmap_bit_position(cell)
    byte = F.conv(F.hex(F.substring(bits, (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, F.pmod(position, F.lit(8)).cast("int")) == 1, F.lit(False))


def find_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", filter_bits: int | None = None
) -> DataFrame:
    """One row per document with the document that stands for its text.

    Texts are equal when they agree after all ASCII white space is removed;
    NULL counts as empty.  Of equal texts the longest original stays, then
    the smallest id (a NULL id only when there is no other).  Returns
    ``doc_id, keep_id, group_size, kept, text_sha256``; an empty table gives
    an empty result, and rows repeated under one id count towards
    ``group_size`` and are kept or dropped together.

    ``filter_bits`` is the size of the filter, and so of what is broadcast: by
    default two bytes a row, up to 256 MB.  Beyond 134 million rows more unique
    rows take the shuffled way, and the result stays the same.
    """
    digests = settled(text_digests(docs, id_col, text_col))
    filter_bits = filter_bits or filter_size(digests.count())
    bitmaps = F.broadcast(repeated_cells(digests, filter_bits))
    first, second = _cells(F.col("text_sha256"), filter_bits)
    tested = digests
    for i, cell in enumerate((first, second)):
        side = bitmaps.select(F.col("bucket").alias(f"bucket_{i}"), F.col("bits").alias(f"bits_{i}"))
        tested = tested.join(side, F.bitmap_bucket_number(cell) == F.col(f"bucket_{i}"), "left")
    tested = tested.select(
        *digests.columns, (_is_set(F.col("bits_0"), first) & _is_set(F.col("bits_1"), second)).alias("possible")
    )

    unique = tested.filter(~F.col("possible")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256"
    )
    possible = tested.filter("possible").drop("possible")
    best = F.min(F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id"))
    groups = settled(
        possible.groupBy("text_sha256").agg(
            best["doc_id"].alias("keep_id"), F.count(F.lit(1)).alias("group_size")
        )
    )
    grouped = possible.join(groups, "text_sha256").select("doc_id", "keep_id", "group_size", "text_sha256")
    return unique.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
