"""Fill-in-the-middle samples: documents cut in three, with the middle moved to the end.

A text consists of units, which are words of ASCII letters and all other single
characters, so no word is ever cut.  A Fenwick tree over fixed blocks of the
text holds the units and characters that start in each block.  Walking down the
tree by powers of two finds the block of a cut; only that block is searched.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKS = (b"<P>", b"<S>", b"<M>")  # before prefix, suffix and middle
LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123)]] = True
#: Blocks whose starts are computed together.
TOGETHER = 256


def starts(data: np.ndarray, begin: int, end: int) -> np.ndarray:
    """Two rows of flags for the bytes ``begin:end`` of UTF-8 text: a unit starts here, a character starts here."""
    near = data[max(begin - 1, 0) : end]
    letter, char = LETTER[near], (near & 0xC0) != 0x80
    unit = char.copy()
    unit[1:] &= ~(letter[1:] & letter[:-1])
    return np.stack([unit, char])[:, len(near) - (end - begin) :]


class UnitTree:
    """Fenwick tree of the units and characters in each block of a text."""

    def __init__(self, text: bytes, block: int = 4096):
        self.data, self.block = np.frombuffer(text, np.uint8), block
        counts = []
        for begin in range(0, len(text), block * TOGETHER):
            flags = starts(self.data, begin, min(begin + block * TOGETHER, len(text)))
            counts.append(np.add.reduceat(flags, np.arange(0, flags.shape[1], block), axis=1, dtype=np.int64))
        self.tree = [(0, 0), *map(tuple, np.concatenate(counts, axis=1).T.tolist())] if counts else [(0, 0)]
        self.units = sum(units for units, _ in self.tree)
        for i in range(1, len(self.tree)):
            above = i + (i & -i)
            if above < len(self.tree):
                self.tree[above] = (self.tree[above][0] + self.tree[i][0], self.tree[above][1] + self.tree[i][1])

    def cut(self, units: int) -> tuple[int, int]:
        """Length in bytes and in characters of the first ``units`` units."""
        before = units_before = chars_before = 0
        step = 1 << (len(self.tree).bit_length() - 1)
        while step:
            if before + step < len(self.tree) and units_before + self.tree[before + step][0] <= units:
                before += step
                units_before += self.tree[before][0]
                chars_before += self.tree[before][1]
            step >>= 1
        begin = before * self.block
        if begin >= len(self.data):
            return len(self.data), chars_before
        unit, char = starts(self.data, begin, min(begin + self.block, len(self.data)))
        at = int(np.flatnonzero(unit)[units - units_before])
        return begin + at, chars_before + int(np.count_nonzero(char[:at]))


def infill(text: bytes, key: str, plain: int = 90, suffix_first: int = 20) -> tuple[int, str, int | None, int | None, bytes]:
    """``(units, form, characters of the prefix, of the middle, output)`` of one text."""
    digest = hashlib.sha256(key.encode()).hexdigest()
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    tree = UnitTree(text)
    if not text or draws[2] % 100 >= plain or any(mark in text for mark in MARKS):
        return tree.units, "plain", None, None, text
    (first, first_chars), (last, last_chars) = (tree.cut(k) for k in sorted(d % (tree.units + 1) for d in draws[:2]))
    prefix, suffix, middle = (mark + part for mark, part in zip(MARKS, (text[:first], text[last:], text[first:last]), strict=True))
    if draws[3] % 100 < suffix_first:
        return tree.units, "spm", first_chars, last_chars - first_chars, suffix + prefix + middle
    return tree.units, "psm", first_chars, last_chars - first_chars, prefix + suffix + middle


def infill_documents(docs: DataFrame, seed: int = 1, plain: int = 90, suffix_first: int = 20) -> DataFrame:
    """One row per document: ``doc_id, n_units, form, prefix_chars, middle_chars, output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) for about ``suffix_first`` percent of the cut documents, or
    ``plain``, the text as it is: for all but about ``plain`` percent, for
    empty texts and for those that hold one of the marks.  The cuts depend only
    on ``seed`` and the id, so reruns agree and rows repeated under one id are
    cut by the same draws; a NULL id draws like an empty one.  NULL counts as
    an empty text.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                keys = [f"{seed}:{'' if i is None else i}" for i in part.column(0).to_pylist()]
                rows = [infill(t.as_py(), k, plain, suffix_first) for t, k in zip(part.column(1), keys, strict=True)]
                units, form, prefix, middle, output = zip(*rows, strict=True)
                columns = [part.column(0), pa.array(units, pa.int64()), pa.array(form, pa.string())]
                columns += [pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), pa.array(output, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output"]
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_units long, form string, prefix_chars long, middle_chars long, output binary"
    return rows.mapInArrow(cut, schema).withColumn("output", F.col("output").cast("string"))


def restored_text(output: Column, form: Column) -> Column:
    """The text from which ``infill_documents`` made ``output``."""
    parts = F.split(output, "<[PSM]>")
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
