import hashlib
import re

from helpers import ODD_TEXTS, by_id, documents, made_up_texts

from reelhouse.llm.decontamination import find_contamination


def words(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def brute_force(text, items):
    have, hit, found = words(text), set(), set()
    for i, item in items:
        w = words(item)
        for s in range(max(len(w) - 9, 1) if w else 0):
            part = w[s : s + 10]
            for at in range(len(have) - len(part) + 1):
                if have[at : at + len(part)] == part:
                    hit.update(range(at, at + len(part)))
                    found.add(str(i))
    return len(have), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()


def test_hits_match_brute_force(spark):
    items = list(enumerate(made_up_texts(8, words=25, seed=1)))
    items += [(100, "Short, item"), (101, None), (102, ""), (103, "école"), (104, items[0][1]), (105, "a a a a a a a a a a a a")]
    texts = made_up_texts(30, seed=2)
    for k, (_, item) in enumerate(items[:8]):
        w = item.split()
        texts[k] += " " + ", ".join(w[k : k + 10 + k]).upper()
        texts[k + 8] = " ".join(w[3:12]) + " " + texts[k + 8]
    texts += ["it was a SHORT-item here short item", "a " * 15, *ODD_TEXTS[:-1], "École école", "x " * 50 + items[2][1] + " y" * 50]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for limit in (32 << 20, 1500):
        got = by_id(find_contamination(documents(spark, texts), benchmark, broadcast_bytes=limit))
        for i, text in enumerate(texts):
            expected = brute_force(text, items)
            assert (got[i].n_words, got[i].n_hit, got[i].n_items, got[i].items_sha256) == expected, text
            assert got[i].contaminated == (expected[1] > 0)


def test_empty_tables(spark):
    benchmark = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert find_contamination(documents(spark, []), benchmark).count() == 0
    rows = find_contamination(documents(spark, ["some words", None]), benchmark.limit(0)).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit) for r in rows) == [(0, 2, 0), (1, 0, 0)]
