"""Names in both people exports against a comparison of all names with all."""

from __future__ import annotations

import random

from reelhouse.functions import name_key
from reelhouse.plans.people import people_in_both_exports

COLUMNS = "index string, id string, first_name string, last_name string, gender string, year string"


def one_edit(name: str) -> set[str]:
    """Everything that one typing error can make of a name with these letters."""
    letters, cuts = "abé海 ", [(name[:i], name[i:]) for i in range(len(name) + 1)]
    edits = {a + b[1:] for a, b in cuts if b} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
    return edits | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}


def test_names_one_error_apart_are_found(spark):
    # Names made up for this test.
    rng = random.Random(5)
    names = ["".join(rng.choices("abé海", k=rng.randint(1, 4))) for _ in range(240)]
    people = [[(str(i), str(i % 90 + 1), n, "ab" if i % 3 else "B a", "F", "1999") for i, n in enumerate(part)] for part in (names[:120], names[120:])]
    people[0] += [("900", "7", None, "ab", "F", None), ("901", "x", "a", "ab", "F", None), ("902", "91", "long" * 300, "ab", "F", None)]
    people[1] += [("902", "91", "long" * 300, "abb", "F", None)]
    frames = [spark.createDataFrame(rows, COLUMNS) for rows in people]
    ids = []
    for frame in frames:
        held: dict[str, set[int]] = {}
        for r in frame.select("id", name_key("first_name", "last_name").alias("name")).where("name IS NOT NULL AND id <> 'x'").collect():
            held.setdefault(r["name"], set()).add(int(r["id"]))
        ids.append(held)
    expected = {
        (d, a): (int(d != a), sorted(ids[0][d]), sorted(ids[1][a])) for d in ids[0] for a in ids[1] if d == a or a in one_edit(d)
    }
    got = people_in_both_exports(*frames).collect()
    assert {(r.director_name, r.actor_name): (r.typing_errors, r.director_ids, r.actor_ids) for r in got} == expected
    assert len(got) == len(expected)


def test_no_side_is_sent_whole(spark, tmp_path, capsys):
    # Small exports, as the size of large ones is underestimated: names made up for this test.
    for name in ("directors", "actors"):
        spark.createDataFrame([("1", "1", "Ann", "Lee", "F", "1999")], COLUMNS).write.parquet(str(tmp_path / name))
    people_in_both_exports(*[spark.read.parquet(str(tmp_path / name)) for name in ("directors", "actors")]).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
