"""Licence texts found by a positional index of their rare words.

The index maps words of known licence texts to their places in them.  For a
document, the rarest licence words that it holds are looked up: each place of
one says where a licence text would start.  Where enough of them agree on a
start, give or take a few words, the whole text is compared there and its key
phrase verified, so copies with words added, dropped or changed are found too.
How rare a word is comes from its document frequency in the corpus.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.license_texts import NOTICES, PHRASES
from reelhouse.llm.text import words_of

#: Share of a licence text's words, by weight, that must be found.
LEAST = 0.8
#: Most words by which part of a text may be shifted; short ones allow a quarter of their length.
SHIFT = 5


@dataclass
class Template:
    words: list[bytes]
    label: str
    key: list[bytes]
    least: float
    shift: int
    weights: list[float]
    needed: float = 0.0  # weight of looked-up words without which the rest is too light


class LicenseIndex:
    """Places of the rarest words of every licence text.

    Of each text, rarest first, so many words are indexed that they have the
    weight that may be missing and half of the rest.
    """

    def __init__(self, phrases: list[tuple[str, str]], notices: list[tuple[str, str, str]], frequency: dict[str, int], n_docs: int):
        def weight(word: bytes) -> float:
            return math.log((n_docs + 1) / (frequency.get(word.decode(), 0) + 1)) + 1e-9

        self.templates: list[Template] = []
        self.n_phrases = len(phrases)
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for number, (text, label, *key) in enumerate([*phrases, *notices]):
            words = words_of(text)
            least, shift = (LEAST, min(SHIFT, len(words) // 4)) if key else (1.0, 0)
            t = Template(words, label, words_of(key[0]) if key else words, least, shift, [weight(w) for w in words])
            self.templates.append(t)
            total, indexed = sum(t.weights), 0.0
            for word in sorted(set(words), key=lambda w: (-weight(w), w)):
                places = [i for i, w in enumerate(words) if w == word]
                self.postings[word] += [(number, i) for i in places]
                indexed += len(places) * weight(word)
                if indexed > total * (1 - least / 2):
                    break
            t.needed = indexed - (1 - least) * total - 1e-6

    def starts(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """``(template, start)`` wherever the looked-up words that agree on a start weigh enough."""
        held = self.postings.keys() & set(words)
        present: dict[int, float] = defaultdict(float)
        for word in held:
            for number, offset in self.postings[word]:
                present[number] += self.templates[number].weights[offset]
        likely = {n for n, weight in present.items() if weight >= self.templates[n].needed}
        if not likely:
            return
        wanted = {w: places for w in held if (places := [p for p in self.postings[w] if p[0] in likely])}
        hits: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for at, word in enumerate(words):
            for number, offset in wanted.get(word, ()):
                hits[number].append((at - offset, offset))
        for number, found in hits.items():
            t = self.templates[number]
            found.sort()
            near: dict[int, int] = defaultdict(int)  # hits of each word of the text around this start
            weight, first, last, previous = 0.0, 0, 0, None
            for start, _ in found:
                if start == previous:
                    continue
                previous = start
                while last < len(found) and found[last][0] <= start + t.shift:
                    offset = found[last][1]
                    weight += 0.0 if near[offset] else t.weights[offset]
                    near[offset] += 1
                    last += 1
                while found[first][0] < start - t.shift:
                    offset = found[first][1]
                    near[offset] -= 1
                    weight -= 0.0 if near[offset] else t.weights[offset]
                    first += 1
                if weight >= t.needed:
                    yield number, start

    def agreement(self, number: int, words: list[bytes], start: int) -> float:
        """Share of a licence text found from ``start`` on, by weight; 0 without its key phrase."""
        t = self.templates[number]
        low, high = max(0, start - t.shift), max(0, start + len(t.words) + t.shift)
        here = words[low:high]
        if not any(here[i : i + len(t.key)] == t.key for i in range(len(here))):
            return 0.0
        found = 0.0
        for i, (word, weight) in enumerate(zip(t.words, t.weights, strict=True), start):
            if word in words[max(0, i - t.shift) : max(0, i + t.shift + 1)]:
                found += weight
        return min(1.0, found / sum(t.weights))

    def scan(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        """``(template, start, share)`` of every place of a licence text; of starts within a text's length, the best."""
        found: list[tuple[int, int, float]] = []
        for number, start in self.starts(words):
            t = self.templates[number]
            share = self.agreement(number, words, start)
            if share < t.least - 1e-9:
                continue
            start = max(0, start)
            if number >= self.n_phrases and found and found[-1][0] == number and start - found[-1][1] < len(t.words) // 2:
                if share > found[-1][2]:
                    found[-1] = (number, start, share)
            else:
                found.append((number, start, share))
        return found


def word_frequencies(docs: DataFrame, vocabulary: set[str]) -> tuple[dict[str, int], int]:
    """Number of documents that hold each word of ``vocabulary``, over all documents, and how many there are."""
    wanted = frozenset(w.encode() for w in vocabulary)

    @F.pandas_udf("array<string>")
    def present(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [w.decode() for w in wanted.intersection(words_of(t))])

    held = docs.select(F.explode(F.array_append(present("text"), F.lit(""))).alias("word"))  # '' counts the documents
    counts = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}
    return counts, counts.pop("", 0)


def scan_licenses(
    docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES, notices: list[tuple[str, str, str]] = NOTICES
) -> DataFrame:
    """One row per document with the licences that its whole text names.

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels, score, notices``.  ``n_base`` counts the places of ``phrases``,
    ``first_word`` and ``last_word`` are the least and greatest word at which
    one starts (NULL without any).  Labels are distinct, sorted and joined by
    commas, those in ``labels`` also from ``notices``; ``score`` is the best
    agreement with any template.  ``notices`` lists ``label, start, share`` of
    all places.  NULL counts as an empty text.
    """
    vocabulary = {w.decode() for text, *_ in [*phrases, *notices] for w in words_of(text)}
    frequency, n_docs = word_frequencies(docs, vocabulary)
    index = LicenseIndex(phrases, notices, frequency, n_docs)

    def scan(text: str | None) -> tuple:
        words = words_of(text)
        found = index.scan(words)
        base = [(start, index.templates[n].label) for n, start, _ in found if n < len(phrases)]
        starts = [start for start, _ in base]
        places = sorted({(start, index.templates[n].label, share) for n, start, share in found})
        return (
            len(words), len(base), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in base})), ",".join(sorted({label for _, label, _ in places})),
            max((share for *_, share in found), default=0.0),
            [{"label": label, "start": start, "share": share} for start, label, share in places],
        )

    columns = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "notices"]
    schema = (
        "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
        "notices array<struct<label: string, start: long, share: double>>"
    )

    @F.pandas_udf(schema)
    def scanned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            table = pd.DataFrame([scan(t) for t in texts], columns=columns)
            yield table.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.select("doc_id", scanned("text").alias("found")).select("doc_id", "found.*")
