"""Ranked search: for each query, the documents whose words fit it best.

Documents become vectors of what each query word adds to their score.  Every
task searches its own share of them in segments.  In a segment, the list of
documents that hold a word is clustered by likeness into blocks, and each block
has a summary, the greatest value of any of its documents for each word.  No
document can score higher than its block's summary, so whole blocks are skipped
when that is below the worst score that still counts.  The result is exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.text import settled, words_of

#: Queries, and bytes of their texts, that are searched for at a time.
QUERIES, QUERY_BYTES = 4096, 16 << 20
#: Vector entries in a segment.
SEGMENT = 1 << 20
#: Documents in a block, on average, and blocks that are searched before the worst score is looked at again.
BLOCK, STEP = 32, 4
#: Numbers in the table of one word's documents and the query words that are compared at a time.
CELLS = 1 << 22
#: Numbers to which vectors are folded for clustering.
FOLDED = 32
#: Groups in which results are ranked first, so that no task ranks all of a query's.
GROUPS = 64
#: Stands for a missing document id, which comes last among equal scores.
UNNAMED = 2**63 - 1


class Best:
    """The ``k`` best results so far: highest scores, then smallest ids."""

    def __init__(self, k: int):
        self.k, self.least = k, 1
        self.ids = self.scores = np.zeros(0, np.int64)

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            ids, scores = np.concatenate([self.ids, ids[good]]), np.concatenate([self.scores, scores[good]])
            order = np.lexsort((ids, -scores))[: self.k]
            self.ids, self.scores = ids[order], scores[order]
            if len(order) == self.k:
                self.least = max(1, int(self.scores[-1]))


class Query:
    """The numbers of a query's words, how often it has each, and the best documents so far."""

    def __init__(self, words: np.ndarray, times: np.ndarray, k: int):
        self.words, self.times, self.best = words, times, Best(k)


class Segment:
    """Vectors of some documents: ``sizes[i]`` entries of ``words`` and ``values`` belong to ``ids[i]``."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, words: np.ndarray, values: np.ndarray, n_words: int):
        self.ids, self.sizes, self.words, self.values = ids, sizes, words, values
        self.first = np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(ids)), sizes)
        order = np.argsort(words, kind="stable")
        self.holders = owner[order]
        self.begins = np.searchsorted(words[order], np.arange(n_words + 1))
        self.most = np.zeros(n_words, np.int64)
        np.maximum.at(self.most, words, values)
        sign = np.where(words // FOLDED % 2, 1.0, -1.0)
        folded = np.bincount(owner * FOLDED + words % FOLDED, values * sign, len(ids) * FOLDED).reshape(-1, FOLDED)
        self.folded = (folded / np.maximum(np.linalg.norm(folded, axis=1, keepdims=True), 1)).astype(np.float32)

    def blocks(self, word: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents that hold ``word``, like ones together, and where each block of them begins."""
        docs = self.holders[self.begins[word] : self.begins[word + 1]]
        leaders = self.folded[docs[::BLOCK]].T
        nearest = np.concatenate([(self.folded[docs[i : i + 4096]] @ leaders).argmax(axis=1) for i in range(0, len(docs), 4096)])
        order = np.argsort(nearest, kind="stable")
        return docs[order], np.flatnonzero(np.diff(nearest[order], prepend=-1))

    def table(self, docs: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Values of ``words``, in ascending order, in each of ``docs``."""
        column = np.full(len(self.most), -1)
        column[words] = np.arange(len(words))
        sizes = self.sizes[docs]
        begins = np.cumsum(sizes) - sizes
        entries = np.arange(sizes.sum()) + np.repeat(self.first[docs] - begins, sizes)
        at = column[self.words[entries]]
        out = np.zeros((len(docs), len(words)), np.int64)
        out[np.repeat(np.arange(len(docs)), sizes)[at >= 0], at[at >= 0]] = self.values[entries[at >= 0]]
        return out

    def search(self, queries: list[Query], asking: list[list[int]]) -> None:
        """Offer each query all documents that may belong to its best; ``asking`` has the queries with each word.

        Words with the greatest values come first.  A query is done when its
        other words together can't reach the worst score that still counts.
        """
        rest = [int(self.most[q.words] @ q.times) for q in queries]
        seen = np.zeros((len(queries), len(self.ids)), bool)
        for word in np.argsort(-self.most, kind="stable").tolist():
            if not self.most[word]:
                break
            active = [i for i in asking[word] if rest[i] >= queries[i].best.least]
            if active:
                docs, begins = self.blocks(word)
                together = max(1, CELLS // len(docs) // max(len(queries[i].words) for i in active))
                for at in range(0, len(active), together):
                    self.visit(docs, begins, queries, active[at : at + together], seen)
            for i in asking[word]:
                q = queries[i]
                rest[i] -= int(self.most[word] * q.times[np.searchsorted(q.words, word)])

    def visit(self, docs: np.ndarray, begins: np.ndarray, queries: list[Query], active: list[int], seen: np.ndarray) -> None:
        """Search the blocks whose summaries allow a score that counts, the most promising first."""
        words = np.unique(np.concatenate([queries[i].words for i in active]))
        values = self.table(docs, words)
        summaries = np.maximum.reduceat(values, begins, axis=0)
        ends = np.append(begins[1:], len(docs))
        for i in active:
            q = queries[i]
            columns = np.searchsorted(words, q.words)
            bounds = summaries[:, columns] @ q.times
            order = np.argsort(-bounds, kind="stable")
            for at in range(0, len(order), STEP):
                chosen = [b for b in order[at : at + STEP].tolist() if bounds[b] >= q.best.least]
                if not chosen:
                    break
                places = np.concatenate([np.arange(begins[b], ends[b]) for b in chosen])
                places = places[~seen[i, docs[places]]]
                seen[i, docs[places]] = True
                q.best.offer(self.ids[docs[places]], values[places[:, None], columns] @ q.times)


def word_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n_words, words, times``: length of every document, and the numbers and counts of its known words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                sizes, found = [], []
                for text in part.column(1):
                    words = words_of(text.as_py())
                    sizes.append(len(words))
                    found.append(Counter(map(vocabulary.get, words)))
                    found[-1].pop(None, None)
                columns = [part.column(0), pa.array(sizes, pa.int64())]
                columns += [pa.array(map(list, f), pa.list_(pa.int32())) for f in (found, [c.values() for c in found])]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "words", "times"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        count, "doc_id long, n_words long, words array<int>, times array<int>"
    )


def search_group(docs: DataFrame, queries: list[Counter], k: int) -> DataFrame:
    """``query, doc_id, score`` of the ``k`` best documents for each query, given as its words and their counts."""
    vocabulary = {word: i for i, word in enumerate(sorted(set().union(*queries)))}
    vectors = settled(word_vectors(docs, vocabulary))
    n_docs, n_words = vectors.agg(F.count_if(F.col("n_words") > 0), F.sum("n_words")).first()
    held = vectors.select(F.explode("words").alias("word")).groupBy("word").count()
    frequency = {r["word"]: r["count"] for r in held.collect()}  # one row per query word
    weight = np.array(
        [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency.get(i, 0) + 1))) for i in range(len(vocabulary))], np.int64
    )
    wanted = []
    asking: list[list[int]] = [[] for _ in vocabulary]
    for number, query in enumerate(queries):
        pairs = sorted((vocabulary[w], n) for w, n in query.items())
        wanted.append(np.array(pairs, np.int64).reshape(-1, 2).T)
        for word, _ in pairs:
            asking[word].append(number)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Segment]:
        group: list[pa.RecordBatch] = []
        entries = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                group.append(batch.slice(at, 1024))
                entries += len(group[-1].column(2).flatten())
                if entries >= SEGMENT:
                    yield segment(group)
                    group, entries = [], 0
        if entries:
            yield segment(group)

    def segment(group: list[pa.RecordBatch]) -> Segment:
        table = pa.Table.from_batches(group)
        sizes = table["words"].combine_chunks().value_lengths().to_numpy().astype(np.int64)
        words, times = (table[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("words", "times"))
        # In Python's integers, since the product can pass 64 bits.
        length = np.array([75 + 25 * n * n_docs // n_words for n in table["n_words"].to_pylist()], np.int64)
        values = weight[words] * (1_000_000_000 * times // (1000 * times + 12 * np.repeat(length, sizes)))
        ids = table["doc_id"].combine_chunks().fill_null(UNNAMED).to_numpy()
        return Segment(ids, sizes, words, values, len(weight))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searched = [Query(words, times, k) for words, times in wanted]
        for part in segments(batches):
            part.search(searched, asking)
        for number, found in enumerate(q.best for q in searched):
            columns = [pa.array(np.full(len(found.ids), number)), pa.array(found.ids), pa.array(found.scores)]
            yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])

    # Full segments, as long as every core has some.
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, math.ceil(sum(frequency.values()) / SEGMENT))
    return vectors.filter(F.size("words") > 0).coalesce(tasks).mapInArrow(search, "query long, doc_id long, score long")


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents for each query: ``item_id, rank, doc_id, score``, ranks from 1.

    ``queries`` has ``item_id, text``.  A document's score grows with the rarity
    of the query's words that it holds and with their counts, and falls with its
    length; all words of all documents count in these figures.  Only scores
    above 0 are returned; equal ones go by ascending ``doc_id``, NULL last.
    Queries without words, and NULL texts on either side, find nothing.  Rows
    repeated in ``queries`` are searched for once, repeated documents are all
    ranked.  Any number of queries may be given; they are taken in groups that
    fit into a worker.
    """
    spark = docs.sparkSession
    queries = settled(queries.select("item_id", "text").distinct())
    count, size = queries.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    groups = max(1, math.ceil(count / QUERIES), math.ceil(size / QUERY_BYTES))
    found = None
    for group in range(groups):
        own = queries.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group)
        rows = own.collect()
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], f"query long, item_id {_type(queries)}")
        part = search_group(docs, [Counter(words_of(r["text"])) for r in rows], k).join(F.broadcast(names), "query")
        found = part if found is None else found.unionByName(part)

    by_score = [F.desc("score"), F.asc("doc_id")]
    some = Window.partitionBy("item_id", "query", F.pmod(F.xxhash64("doc_id"), F.lit(GROUPS))).orderBy(*by_score)
    found = found.withColumn("rank", F.row_number().over(some)).filter(F.col("rank") <= k)
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id", "query").orderBy(*by_score)))
    doc_id = F.when(F.col("doc_id") != UNNAMED, F.col("doc_id")).alias("doc_id")
    return ranked.filter(F.col("rank") <= k).select("item_id", "rank", doc_id, "score")


def _type(queries: DataFrame) -> str:
    return queries.schema["item_id"].dataType.simpleString()
