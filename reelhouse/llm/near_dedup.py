"""Near duplicates by SetSketch registers, banding and exact confirmation.

A document is the set of its distinct five-word shingles.  Its sketch holds
one register per hash function: the exponent, to a base close to 1, of the
least exponentially distributed value that any shingle draws.  Registers of a
union are the register-wise maxima, and two sets agree in a register about as
often as their Jaccard similarity says.

Documents with equal runs of registers (bands) meet in a bucket.  Each is
compared with the bucket's first document: a joint likelihood estimate from
both sketches rules out hopeless pairs, and full shingle sets decide the rest.
In buckets that this leaves in several pieces, the members outside the first
document's piece are compared with all others, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.text import settled
from reelhouse.operators.graph import bipartite_components

WORDS = 5
#: 30 bands of 5 registers miss a pair at similarity 0.85 with a chance of 3 in 100 million, one at 0.8 of 7 in a million.
BANDS, ROWS = 30, 5
BASE = 1.001
#: Exponent given to a value of 1; sets of up to about 10^20 shingles stay below the 16-bit limit.
ORIGIN = 8192
#: Members of a bucket that one task compares with each other.
BLOCK = 512

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
FACTORS = np.random.default_rng(20).integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    x = (x ^ (x >> np.uint64(29))) * MIX
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; a shorter text is one shingle, one without words none."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(WORDS, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = (total + hashes[k : len(hashes) - size + 1 + k]) * MIX
        total ^= total >> np.uint64(31)
    return np.unique(_mix(total))


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a non-empty set, as unsigned 16-bit exponents."""
    most = np.zeros(len(FACTORS), np.uint64)
    for at in range(0, len(shingles), 2048):
        np.maximum(most, (shingles[at : at + 2048, None] * FACTORS).max(0), out=most)
    rest = ((~most).astype(float) + 0.5) / 2.0**64  # 1 - u for the largest uniform value u
    exponent = np.floor(ORIGIN - np.log(-np.log1p(-rest)) / np.log(BASE))
    return np.clip(exponent, 0, 65535).astype(np.uint16)


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key per band."""
    total = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in sketch.reshape(BANDS, ROWS).T:
        total = _mix(total * MIX + column)
    return total.view(np.int64)


def estimate_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity that makes the observed register differences most likely, per row.

    ``a`` and ``b`` hold one sketch per row, ``n_a`` and ``n_b`` the known set sizes.
    """
    u, v = (n_a / (n_a + n_b))[:, None], (n_b / (n_a + n_b))[:, None]
    j = np.linspace(0, 1, 201)[None, :] * np.minimum(u / v, v / u)

    def chance(x):
        return -np.log1p(-np.clip(x, 1e-12, 1) * (BASE - 1) / BASE) / np.log(BASE)

    larger, smaller = chance(u - v * j), chance(v - u * j)
    equal = np.clip(1 - larger - smaller, 1e-12, 1)
    more, less = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    likelihood = more * np.log(larger) + less * np.log(smaller) + (a.shape[1] - more - less) * np.log(equal)
    return np.take_along_axis(j, likelihood.argmax(1)[:, None], 1)[:, 0]


def linked(shared: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether 100 * intersection >= percent * union, in whole numbers."""
    return 100 * shared >= percent * (n_a + n_b - shared)


def sketch_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_id, sketch, bands`` per row; the last three are NULL for an empty set."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows = []
                for text in part.column(1):
                    found = shingle_set(text.as_py())
                    if len(found):
                        own = registers(found)
                        rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), own.tobytes(), band_keys(own)))
                    else:
                        rows.append((0, None, None, None))
                types = (pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["doc_id", "n_shingles", "set_id", "sketch", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_id binary, sketch binary, bands array<long>"
    )


def _shingle_sets(docs: DataFrame) -> DataFrame:
    @F.pandas_udf("binary")
    def pack(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: shingle_set(t).tobytes())

    return docs.select("doc_id", pack("text").alias("shingles"))


def _likely(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs whose estimate is within five standard errors of the threshold or above it."""
    sure = percent / 100
    least = sure - 5 * np.sqrt(sure * (1 - sure) / (BANDS * ROWS))

    @F.pandas_udf("boolean")
    def likely(a: pd.Series, b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
        if not len(a):
            return pd.Series([], dtype=bool)
        left, right = (np.frombuffer(b"".join(x), np.uint16).reshape(len(x), -1) for x in (a, b))
        return pd.Series(estimate_similarity(left, right, n_a.to_numpy(), n_b.to_numpy()) >= least)

    own = sketches.select(F.col("node").alias("left"), F.col("sketch").alias("a"), F.col("n_shingles").alias("n_a"))
    hub = sketches.select(F.col("node").alias("right"), F.col("sketch").alias("b"), F.col("n_shingles").alias("n_b"))
    return pairs.join(own, "left").join(hub, "right").filter(likely("a", "b", "n_a", "n_b")).select("left", "right")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for left, right in zip(a, b, strict=True):
            x, y = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
            place = np.minimum(np.searchsorted(y, x), len(y) - 1)
            out.append(linked((y[place] == x).sum(), len(x), len(y), percent))
        return pd.Series(out, dtype=bool)

    own = sets.select(F.col("doc_id").alias("left"), F.col("shingles").alias("a"))
    hub = sets.select(F.col("doc_id").alias("right"), F.col("shingles").alias("b"))
    return pairs.join(own, "left").join(hub, "right").filter(similar("a", "b")).select("left", "right")


def link_block(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each node, the least node of its connected piece, from the exact similarities of all pairs."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count[column] > 1
    owner, column = owner[common], np.unique(column[common], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float64)
    width = 8192
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [first, first + width])
        table = np.zeros((len(sets), width), np.float32)
        table[owner[a:b], column[a:b] - first] = 1
        shared += table @ table.T
    near = linked(shared, sizes[:, None], sizes[None, :], percent)
    np.fill_diagonal(near, True)
    label = np.argsort(np.argsort(nodes))
    while True:
        least = np.where(near, label[None, :], len(nodes)).min(1)
        if (least == label).all():
            return np.sort(nodes)[label]
        label = least


def _linked_in_blocks(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links inside contested buckets: members outside the first document's piece against all members."""
    blocks = members.groupBy("bucket").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK).alias("n_all"), F.ceil(F.count(F.when(F.col("apart"), 1)) / BLOCK).alias("n_apart")
    )
    placed = members.join(settled(blocks), "bucket")

    def spread(rows: DataFrame, own: str, other: str) -> DataFrame:
        own_block = F.pmod(F.xxhash64("node"), F.col(f"n_{own}"))
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"n_{other}") - 1))
        return rows.select("bucket", "node", own_block.alias(own), every.alias(other))

    cells = spread(placed, "all", "apart").unionByName(spread(placed.filter("apart"), "apart", "all")).distinct()
    cells = cells.join(sets.withColumnRenamed("doc_id", "node"), "node")

    def link(table: pd.DataFrame) -> pd.DataFrame:
        nodes = table["node"].to_numpy()
        least = link_block(nodes, [np.frombuffer(s, np.uint64) for s in table["shingles"]], percent)
        return pd.DataFrame({"left": nodes, "right": least})[least != nodes]

    return cells.groupBy("bucket", "all", "apart").applyInPandas(link, "left long, right long")


def _components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node with a link."""
    edges = links.unionByName(links.select(F.col("right").alias("left"), "right"))
    return bipartite_components(edges).withColumnRenamed("left", "node")


def find_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when their shingle sets have a Jaccard similarity of
    at least ``percent`` / 100; ``component_id`` is the least id that links
    reach, and that document is ``kept``.  Texts without words are linked
    with nothing.  Rows without an id are reported, but get a component only
    through an equal text that has one.  Different texts under one id count
    as linked; an empty table gives no rows.

    Equal sets meet first and take part as one node, so a group of copies of
    any size costs one row.
    """
    sketches = settled(sketch_documents(docs))
    present = sketches.filter("n_shingles > 0")
    equal = settled(present.groupBy("set_id").agg(F.min("doc_id").alias("node")).filter("node IS NOT NULL"))
    nodes = settled(
        present.join(equal, (present["doc_id"] == equal["node"]) & (present["set_id"] == equal["set_id"]))
        .select("node", "n_shingles", "sketch", "bands")
    )

    banded = nodes.select("node", F.explode("bands").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(
        F.min("node").alias("first"), F.max("node").alias("last"), F.count(F.lit(1)).alias("size"),
        F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("members"),
    ).filter(F.col("first") < F.col("last"))
    # Buckets with the same members are one.
    buckets = buckets.groupBy("first", "last", "size", "members").agg(F.min("bucket").alias("bucket"))
    members = settled(banded.join(settled(buckets.select("bucket", "first", "size")), "bucket"))

    pairs = members.filter("node != first").select(F.col("node").alias("left"), F.col("first").alias("right")).distinct()
    candidates = settled(_likely(pairs, nodes.select("node", "sketch", "n_shingles").dropDuplicates(["node"]), percent))
    crowded = members.filter("size > 2").select("node")
    wanted = candidates.select(F.col("left").alias("doc_id")).union(candidates.select("right")).union(crowded).distinct()
    sets = settled(_shingle_sets(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi")).dropDuplicates(["doc_id"]))
    links = settled(_confirmed(candidates, sets, percent))
    components = _components(links)

    placed = members.filter("size > 2").join(components, "node", "left").withColumn(
        "piece", F.coalesce("component", "node")
    )
    firsts = placed.filter("node = first").select("bucket", F.col("piece").alias("first_piece"))
    apart = placed.join(firsts, "bucket").withColumn("apart", F.col("piece") != F.col("first_piece"))
    contested = settled(apart.filter("apart").select("bucket").distinct())
    if not contested.isEmpty():
        members = settled(apart.join(contested, "bucket", "left_semi").select("bucket", "node", "apart"))
        more = settled(_linked_in_blocks(members, sets, percent))
        if not more.isEmpty():
            components = _components(links.unionByName(more))

    found = settled(
        equal.join(components, "node", "left").select("set_id", F.coalesce("component", "node").alias("component"))
    )
    component = F.coalesce("component", "doc_id")
    return sketches.select("doc_id", "n_shingles", "set_id").join(found, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )
