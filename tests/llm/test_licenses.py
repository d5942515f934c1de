import random

from helpers import ODD_TEXTS, by_id, documents, made_up_texts

from reelhouse.llm.license_texts import MIT, NOTICES, PHRASES
from reelhouse.llm.licenses import LicenseIndex, scan_licenses
from reelhouse.llm.text import words_of


def brute_force(text):
    words = [w.decode() for w in words_of(text)]
    places = []
    for phrase, label in PHRASES:
        own = phrase.split()
        places += [(i, label) for i in range(len(words)) if words[i : i + len(own)] == own]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({b for _, b in places}))


def test_phrases_match_brute_force(spark):
    texts = made_up_texts(20) + ODD_TEXTS
    texts += ["Released under the MIT License.", "mit-license MIT LICENSE; apache\nlicense", "license mit", "GNU General Public License, Apache License", "mit mit license license", "ÉMIT license"]
    got = by_id(scan_licenses(documents(spark, texts)))
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == brute_force(text), text
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def altered(text, edits, rng):
    """``text`` with some words added, dropped or changed."""
    words = text.split()
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at : at + 1] = rng.choice([[words[at], "other"], [], ["changed"]])
    return " ".join(words)


def test_notices_add_labels_in_spite_of_small_changes(spark):
    texts = ["Some code. " + text + " and more" for text, *_ in NOTICES]
    texts += [MIT.replace("any person", "any other person"), "free of charge", "redistribution and use of cars in towns", MIT * 3]
    got = by_id(scan_licenses(documents(spark, texts)))
    assert all(label in got[i].labels.split(",") for i, (_, label, _) in enumerate(NOTICES))
    assert [got[len(NOTICES) + i].labels for i in range(4)] == ["mit", "", "", "mit"]
    assert got[0].notices[0].start == 2
    assert len({n.start for n in got[len(NOTICES) + 3].notices}) == 3
    assert scan_licenses(documents(spark, [])).count() == 0


def test_altered_notices_are_found_in_long_documents(spark):
    rng = random.Random(3)
    filler = made_up_texts(200, words=300)
    cases = [(altered(text, max(1, len(text.split()) // 40), rng), label) for text, label, _ in NOTICES[:7] for _ in range(25)]
    texts = [f"{filler[i % 200]} {text} {filler[-i % 200]}" for i, (text, _) in enumerate(cases)]
    got = by_id(scan_licenses(documents(spark, texts + filler)))
    found = [label in got[i].labels.split(",") for i, (_, label) in enumerate(cases)]
    assert sum(found) / len(found) >= 0.9
    assert not any(got[len(texts) + i].labels for i in range(len(filler)))


def test_looked_up_words_lose_no_place():
    """Every start where a rare word stands in its place and the whole text agrees is also found through the index."""
    rng = random.Random(5)
    index = LicenseIndex(PHRASES, NOTICES, {"the": 90, "of": 80, "software": 20, "license": 10}, 100)
    for text, *_ in NOTICES:
        for edits in (0, 1, 3, 8):
            words = words_of("some words of the software " + altered(text, edits, rng) + " in the end")
            through_index = set(index.starts(words))
            for number, t in enumerate(index.templates):
                rare = {(i, w) for w, places in index.postings.items() for n, i in places if n == number}
                starts = {at - i for at, word in enumerate(words) for i, w in rare if w == word}
                wanted = {s for s in starts if index.agreement(number, words, s) >= t.least}
                assert wanted <= {s for n, s in through_index if n == number}
