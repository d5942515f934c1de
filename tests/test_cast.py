"""Cast reports on small inputs with expected rows."""

from __future__ import annotations

import random
from itertools import combinations

from reelhouse.plans import cast
from reelhouse.schemas import feed_schema


def test_co_star_pairs_skip_large_casts(spark):
    casts = {1: [5, 3, 9], 2: [3, 9], 3: [4], 4: list(range(20, 25))}
    pairs = spark.createDataFrame([(m, a) for m, actors in casts.items() for a in actors], "id long, actor_id long")
    got = {(r.actor_a, r.actor_b): r.shared_movies for r in cast.co_star_pairs(pairs, max_cast=4).collect()}
    assert got == {(3, 5): 1, (3, 9): 2, (5, 9): 1}
    assert set(combinations(casts[4], 2)) <= {tuple(r[:2]) for r in cast.co_star_pairs(pairs, max_cast=5).collect()}


def test_role_titles_fold_case_spacing_and_notes(spark):
    # Roles made up for this test.
    roles = [
        "Guard [uncredited]\n", " GUARD\r\n", "guard", "guard", "Café  owner", "café (voice) OWNER",
        "(voice)", "Thief [part", "a (b [c) d] e", "",
    ]
    records = [(i, 0, None, f"1;2;{role}".encode()) for i, role in enumerate(roles)] + [(99, 0, None, b"1;2")]
    got = cast.role_title_normalisation(spark.createDataFrame(records, feed_schema())).collect()
    assert {r.role: (r.records, r.spellings) for r in got} == {
        "guard": (4, 3), "café owner": (2, 2), "thief [part": (1, 1), "a d] e": (1, 1),
    }


def test_career_spans(spark):
    pairs = spark.createDataFrame([(1, 7), (2, 7), (3, 7), (4, 7), (5, 7), (4, 8)], "id long, actor_id long")
    state = spark.createDataFrame([(1, 1999), (2, 1990), (3, 2001), (4, None)], "id long, year int")
    actors = spark.createDataFrame([(7, "Ann Lee"), (9, "Not Cast")], "id long, name string")
    got = {r.actor_id: tuple(r)[1:] for r in cast.actor_career_span(pairs, state, actors).collect()}
    assert got == {7: ("Ann Lee", 1990, 2001, [(1990, 2), (2000, 1)], 2), 8: (None, None, None, [], 1)}


def test_cast_share_by_director_gender(spark):
    pairs = spark.createDataFrame([(1, 7), (1, 8), (2, 7), (3, 8), (4, 9), (5, 7)], "id long, actor_id long")
    links = spark.createDataFrame([(1, 1), (1, 3), (2, 1), (2, 2), (3, 3), (5, 2)], "id long, director_id long")
    state = spark.createDataFrame([(1, 1999), (2, 1999), (3, None), (5, 1999)], "id long, year long")
    directors = spark.createDataFrame([(1, "F"), (2, "M"), (3, None)], "id long, gender_class string")
    actors = spark.createDataFrame([(7, "F"), (8, "M")], "id long, gender_class string")
    got = cast.female_cast_share_by_director_gender(pairs, links, state, directors, actors).collect()
    assert {tuple(r) for r in got} == {
        (1999, "F", 1, 1, 1, 0.5), (1999, "both", 1, 1, 0, 1.0), (1999, "M", 1, 1, 0, 1.0), (None, None, 2, 0, 1, 0.0),
    }


def test_similar_movies_rank_by_overlap(spark):
    casts = {1: [1, 2, 3], 2: [1, 2], 3: [3, 4], 4: [9], 5: [1, 2]}
    pairs = spark.createDataFrame([(m, a) for m, actors in casts.items() for a in actors], "id long, actor_id long")
    got = [tuple(r) for r in cast.similar_movies(pairs, k=2).orderBy("id", "rank").collect()]
    assert got == [
        (1, 1, 2, 2, 2 / 3), (1, 2, 5, 2, 2 / 3), (2, 1, 5, 2, 1.0), (2, 2, 1, 2, 2 / 3),
        (3, 1, 1, 1, 0.25), (5, 1, 2, 2, 1.0), (5, 2, 1, 2, 2 / 3),
    ]


def test_similar_movies_against_all_pairs(spark):
    """Casts above ``crowd`` are counted another way, with the same ranks."""
    rng = random.Random(3)
    casts = {m: set(rng.choices(range(1, 30), range(1, 30), k=rng.randint(1, 9))) for m in range(1, 41)}
    pairs = spark.createDataFrame([(m, a) for m, actors in casts.items() for a in actors], "id long, actor_id long")
    expected = set()
    for m, cast_m in casts.items():
        others = [(-len(cast_m & c) / len(cast_m | c), o, len(cast_m & c)) for o, c in casts.items() if o != m and cast_m & c]
        expected |= {(m, rank, o, n, -s) for rank, (s, o, n) in enumerate(sorted(others)[:10], 1)}
    got = [tuple(r) for r in cast.similar_movies(pairs, crowd=5).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_co_stars_travel_as_lists(spark, capsys):
    pairs = spark.createDataFrame([(1, 5), (1, 3), (1, 9)], "id long, actor_id long")
    cast.co_star_pairs(pairs).explain()
    plan = capsys.readouterr().out
    assert "actor_b" in plan and not [line for line in plan.splitlines() if "Exchange" in line and "actor_b" in line]
