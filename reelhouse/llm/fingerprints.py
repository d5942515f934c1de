"""Document fingerprints that show how much two texts have in common.

Every window of a few bytes has an entropy, and how often each entropy occurs is
counted over the whole corpus.  In every stretch of a text the window with the
rarest entropy becomes a feature.  Features go into a chain of small Bloom
filters, a new one whenever the last is full.  Two fingerprints are compared by
the bits that their filters share beyond what chance explains.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of a window, a power of two.
WINDOW = 16
#: Windows of a stretch, of which the rarest is a feature; a power of two.
STRETCH = 16
LEVELS = 256
#: Share of the greatest entropy below which a window says little, such as a ruled line.
DULL = 0.4
#: Bits of a filter, features that fill it, and bits set by each of them.
FILTER_BITS, FILTER_FEATURES, FEATURE_BITS = 2048, 160, 5
#: Bytes of text that are worked on together.
BLOCK = 1 << 18
NOTHING = np.uint64(2**64 - 1)

_COUNTS = np.arange(WINDOW + 1)
_TERMS = np.rint(_COUNTS * np.log2(np.maximum(_COUNTS, 1)) * 1024).astype(np.int32)  # n log n
_STEPS = np.diff(_TERMS)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Level of the entropy of each window of ``data``, from 0 for the greatest entropy.

    Kept up from window to window: only the counts of the byte that leaves and
    of the one that enters change.
    """
    earlier, later = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)  # equal bytes within a window's reach
    for lag in range(1, WINDOW):
        equal = (data[lag:] == data[:-lag]).view(np.uint8)
        earlier[lag:] += equal
        later[:-lag] += equal
    first = _TERMS[np.bincount(data[:WINDOW], minlength=256)].sum()
    changes = _STEPS[earlier[WINDOW:]] - _STEPS[later[:-WINDOW]]
    sums = np.concatenate([[first], first + np.cumsum(changes)])
    return (sums * (LEVELS - 1) // _TERMS[-1]).astype(np.uint8)


def mixed(values: np.ndarray) -> np.ndarray:
    """Well spread 64-bit hashes of 64-bit numbers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of each window, built from those of its halves."""
    out, width, factor = data.astype(np.uint64) + np.uint64(1), 1, 0x9E3779B97F4A7C15
    while width < WINDOW:
        out = out[:-width] * np.uint64(factor) + out[width:]
        width, factor = 2 * width, factor * factor % 2**64
    return mixed(out)


def joined(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one array, the place of each, and which windows lie within one text.

    Texts shorter than a window are filled up with zeros; empty ones have no window.
    """
    sizes = np.array([max(len(t), WINDOW) if t else 0 for t in texts])
    begins = np.cumsum(np.concatenate([[0], sizes + STRETCH]))
    whole = np.zeros(begins[-1] + WINDOW + STRETCH, bool)
    for begin, size in zip(begins, sizes, strict=False):
        if size:
            whole[begin : begin + size - WINDOW + 1] = True
    data = b"".join(t + bytes(begins[i + 1] - begins[i] - len(t)) for i, t in enumerate(texts))
    return np.frombuffer(data + bytes(WINDOW + STRETCH), np.uint8), begins[:-1], whole


def features(texts: Sequence[bytes], ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(number of the text, feature)`` in the order of the texts, each feature of a text once."""
    data, begins, whole = joined(texts)
    owners, found, last = [], [], NOTHING
    for at in range(0, len(data) - WINDOW - STRETCH, BLOCK):
        part = data[at : at + BLOCK + WINDOW + STRETCH - 2]
        keys = ranks[entropy_levels(part)] << np.uint64(56) | window_hashes(part) >> np.uint64(8)
        keys[~whole[at : at + len(keys)]] = NOTHING
        width = 1
        while width < STRETCH:  # the least key of each stretch
            keys = np.minimum(keys[:-width], keys[width:])
            width *= 2
        inside = whole[at : at + len(keys)]
        keys[~inside] = NOTHING
        new = np.flatnonzero((keys != np.concatenate([[last], keys[:-1]])) & inside)
        owners.append(np.searchsorted(begins, new + at, side="right") - 1)
        found.append(keys[new])
        last = keys[-1]
    owner, feature = np.concatenate(owners or [[]]).astype(np.int64), np.concatenate(found or [[]]).astype(np.uint64)
    order = np.lexsort((feature, owner))
    again = (np.diff(owner[order]) == 0) & (np.diff(feature[order]) == 0)
    keep = np.sort(order[np.concatenate([[True], ~again])]) if len(order) else order
    return owner[keep], feature[keep]


def fingerprints(texts: Sequence[bytes], ranks: np.ndarray) -> list[bytes]:
    """The filters of each text, one after the other; nothing for an empty text."""
    owner, feature = features(texts, ranks)
    sizes = np.bincount(owner, minlength=len(texts))
    filters = -(-sizes // FILTER_FEATURES)
    first_filter = np.concatenate([[0], np.cumsum(filters)])
    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    number = first_filter[owner] + place // FILTER_FEATURES
    bits = np.zeros((first_filter[-1], FILTER_BITS), bool)
    spread = mixed(feature)
    for k in range(FEATURE_BITS):
        bits[number, (spread >> np.uint64(11 * k) & np.uint64(FILTER_BITS - 1)).astype(np.int64)] = True
    packed = np.packbits(bits, axis=1)
    return [packed[a:b].tobytes() for a, b in zip(first_filter[:-1], first_filter[1:], strict=True)]


def overlap(one: bytes, other: bytes, noise: float = 0.1) -> float:
    """Likeness of two fingerprints from 0 to 1.

    Each filter is matched with the one of the other text that shares most bits
    with it.  Shared bits count from what chance explains, plus the share
    ``noise`` of what is possible beyond that.
    """
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    a, b = (np.unpackbits(np.frombuffer(f, np.uint8)).reshape(-1, FILTER_BITS) for f in (one, other))
    b = b.astype(np.float32)
    size_a, size_b = a.sum(axis=1, dtype=np.float64), b.sum(axis=1, dtype=np.float64)
    best_a, best_b = np.zeros(len(a)), np.zeros(len(b))
    for at in range(0, len(a), 512):
        size = size_a[at : at + 512, None]
        chance, most = size * size_b / FILTER_BITS, (size + size_b) / 2
        least = chance + noise * (most - chance)
        score = np.clip((a[at : at + 512].astype(np.float32) @ b.T - least) / np.maximum(most - least, 1e-9), 0, 1)
        best_a[at : at + 512] = score.max(axis=1)
        best_b = np.maximum(best_b, score.max(axis=0))
    return float((best_a @ size_a + best_b @ size_b) / (size_a.sum() + size_b.sum()))


def in_blocks(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """The texts in UTF-8, in groups of about ``BLOCK`` bytes; NULL becomes empty."""
    group: list[bytes] = []
    size = 0
    for text in texts:
        group.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(group[-1]) + STRETCH
        if size >= BLOCK:
            yield group
            group, size = [], 0
    if group:
        yield group


def entropy_ranks(docs: DataFrame, text_col: str = "text") -> list[int]:
    """Rank of every entropy level, from the rarest in all texts to the commonest; then those that say little.

    Fingerprints can be compared when they were made with the same ranks, so keep them with an index.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS, np.int64)
        for batch in batches:
            for group in in_blocks(text.as_py() for text in batch.column(0)):
                data, _, whole = joined(group)
                for at in range(0, len(data) - WINDOW, BLOCK):
                    levels = entropy_levels(data[at : at + BLOCK + WINDOW - 1])
                    total += np.bincount(levels[whole[at : at + len(levels)]], minlength=LEVELS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS)), pa.array(total)], ["level", "n"])

    counted = docs.select(text_col).mapInArrow(count, "level long, n long").groupBy("level").agg(F.sum("n").alias("n"))
    n = {r["level"]: r["n"] for r in counted.collect()}  # one row per level
    order = sorted(range(LEVELS), key=lambda level: (level > (1 - DULL) * LEVELS, n.get(level, 0), level))
    return [order.index(level) for level in range(LEVELS)]


def fingerprint(text: Column | str, ranks: list[int]) -> Column:
    """The fingerprint of a text column; NULL and empty texts have an empty one."""

    @F.pandas_udf("binary")
    def made(texts: pd.Series) -> pd.Series:
        table = np.array(ranks, np.uint64)
        return pd.Series([f for group in in_blocks(texts) for f in fingerprints(group, table)], dtype=object)

    return made(text)


def likeness(one: Column | str, other: Column | str) -> Column:
    """How much two fingerprints have in common, from 0 to 1; two empty ones are equal."""

    @F.pandas_udf("double")
    def compared(ones: pd.Series, others: pd.Series) -> pd.Series:
        return pd.Series([overlap(a or b"", b or b"") for a, b in zip(ones, others, strict=True)], dtype=float)

    return compared(one, other)


def compared_texts(ranks: list[int], first: Column | str, *others: Column | str) -> Column:
    """``struct<fingerprints, likeness>``: fingerprints of all texts, and the ``likeness`` of the first to each of the others."""

    @F.pandas_udf("fingerprints array<binary>, likeness array<double>")
    def made(*columns: pd.Series) -> pd.DataFrame:
        table = np.array(ranks, np.uint64)
        found = [[f for group in in_blocks(texts) for f in fingerprints(group, table)] for texts in columns]
        rows = list(zip(*found, strict=True))
        near = [[overlap(row[0], f) for f in row[1:]] for row in rows]
        return pd.DataFrame({"fingerprints": pd.Series(map(list, rows), dtype=object), "likeness": pd.Series(near, dtype=object)})

    return made(first, *others)
