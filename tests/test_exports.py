"""Export cleaning, yearly counts and people reports on hand-written rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelhouse.operators.relational import sort_by_count
from reelhouse.plans import exports, people
from reelhouse.plans.movies import normalized_movie_genres

# Names, ids and years below are made up for the test.
DIRECTORS = [
    ("0", "0", "10", "Ada", "Stone", "F", "1999"),
    ("1", "1", "2", "Bea", "Marsh", "F", "1999.0"),
    ("2", "2", "3", "Carl", "Reed", "M", "1999"),
    ("3", "3", "4", None, "Vale", "F", "2000"),
    ("4", "4", "5", "Eve", "North", "f", "2000"),
    ("5", "5", "6", "Fay", "Lund", "F", None),
    ("6", "6", "7", "Gia", "Holt", "F", "2001"),
    ("7", "7", "x", "Hana", "Ito", "F", "2000"),
]
ACTORS = [
    ("0", "1", "Ivy", "Cole", "F", "1999"),
    ("1", "1", "Ivy", "Cole", "F", "1999"),
    ("2", "2", "Jo", None, "F", "1999"),
    ("3", "3", "Kim", "Park", "F", "2000"),
    ("4", "4", "Leo", "Diaz", "M", "2001"),
    ("5", "5", "Mia", "Roth", "F", "n/a"),
    ("6", "6", "Nia", "West", "F", "2002"),
]
GENRES = [("0", "2", "Drama", "1999"), ("1", "1", "Comedy", "2000"), ("2", "3", None, "2001"), ("3", "1", "Short", None)]


def frames(spark):
    d = spark.createDataFrame(DIRECTORS, "_c0 string, index string, id string, first_name string, last_name string, gender string, year string")
    a = spark.createDataFrame(ACTORS, "index string, id string, first_name string, last_name string, gender string, year string")
    g = spark.createDataFrame(GENRES, "index string, id string, genre string, year string")
    return d, a, g


def key(r):
    return tuple((v is not None, v) for v in r)


def test_female_people(spark):
    d, a, _ = frames(spark)
    assert sorted(map(tuple, exports.female_people(d).collect()), key=key) == sorted(
        [(None, "Hana Ito", 2000, "F"), (2, "Bea Marsh", 1999, "F"), (6, "Fay Lund", None, "F"), (7, "Gia Holt", 2001, "F"), (10, "Ada Stone", 1999, "F")],
        key=key,
    )
    assert sorted(map(tuple, exports.female_people(a).collect()), key=key) == sorted(
        [(1, "Ivy Cole", 1999, "F"), (1, "Ivy Cole", 1999, "F"), (3, "Kim Park", 2000, "F"), (5, "Mia Roth", None, "F"), (6, "Nia West", 2002, "F")],
        key=key,
    )


def test_movie_genres(spark):
    _, _, g = frames(spark)
    assert sorted(map(tuple, exports.movie_genres(g).collect()), key=key) == sorted(
        [(1, "Comedy", 2000), (1, "Short", None), (2, "Drama", 1999)], key=key
    )


def test_yearly_counts_and_female_count(spark):
    d, a, _ = frames(spark)
    dy = dict(map(tuple, exports.female_directors_per_year(d).collect()))
    ay = dict(map(tuple, exports.female_actors_per_year(a).collect()))
    assert dy == {1999: 2, 2000: 2, None: 1, 2001: 1}
    assert ay == {1999: 3, None: 1, 2000: 1, 2002: 1}
    fc = exports.female_count(d, a)
    assert [tuple(r) for r in fc.collect()] == [(1999, 2, 3), (2000, 2, 1)]
    assert fc.schema.simpleString() == "struct<year:bigint,Count_Female_directors:bigint,Count_Female_actors:bigint>"


def test_people_reports(spark):
    d, a, g = frames(spark)
    allyears = {r[0]: (r[1], r[2]) for r in people.female_count_all_years(d, a).collect()}
    assert allyears == {1999: (2, 3), 2000: (2, 1), 2001: (1, 0), 2002: (0, 1)}
    change = {(r.kind, r.year): (r.female_rows, r.prev_rows, r.change) for r in people.female_count_year_change(d, a).collect()}
    assert change[("actors", 2000)] == (1, 3, -2)
    assert change[("actors", 2002)] == (1, 0, 1)
    cum = {(r.kind, r.year): r.cumulative_rows for r in people.cumulative_female_counts(d, a).collect()}
    assert cum[("directors", 2001)] == 5
    roll = {(r.level, r.kind, r.decade, r.year): r.female_rows for r in people.female_counts_rollup(d, a).collect()}
    assert roll[("all", None, None, None)] == 12
    assert roll[("kind", "directors", None, None)] == 6
    assert roll[("decade", "directors", 1990, None)] == 2
    assert roll[("year", "actors", None, None)] == 1
    spell = {(r.kind, r.gender): (r.gender_class, r.rows) for r in people.gender_spellings(d, a).collect()}
    assert spell[("directors", "f")] == ("F", 1)
    dp = {(r.kind, r.id): r for r in people.distinct_people(d, a).collect()}
    assert dp[("actors", 1)].rows == 2 and dp[("actors", 1)].name == "Ivy Cole"
    assert ("directors", None) not in dp
    quality = {(r.extract, r.problem): r.rows for r in people.extract_row_quality(d, a, g).collect()}
    assert quality[("actors", "repeated_row")] == 1
    assert quality[("directors", "bad_id")] == 1
    assert quality[("genres", "missing_genre")] == 1
    assert ("genres", "repeated_row") not in quality


def test_genre_spellings_merge(spark):
    rows = [
        ("0", "1", "Drama", "1"),
        ("1", "1", " drama", "1"),
        ("2", "2", "DRAMA", "1"),
        ("3", "3", "Drama ", "1"),
        ("4", "4", "   ", "1"),
        ("5", "x", "Drama", "1"),
        ("6", "5", "Sci-Fi", "1"),
        ("7", "5", "sci-fi", "1"),
    ]
    g = spark.createDataFrame(rows, "index string, id string, genre string, year string")
    got = sorted(map(tuple, normalized_movie_genres(g).collect()))
    assert got == [(1, "Drama", 2), (2, "Drama", 1), (3, "Drama", 1), (5, "Sci-Fi", 2)]


def test_name_duplicates(spark):
    rows = [("0", "1", "Ada", "Stone", "F", "1"), ("1", "2", " ada", "STONE", "F", "1"), ("2", "2", "Ada", "Stone", "F", "1"), ("3", "3", "Bo", "Li", "M", "1")]
    a = spark.createDataFrame(rows, "index string, id string, first_name string, last_name string, gender string, year string")
    d = spark.createDataFrame([], "_c0 string, index string, id string, first_name string, last_name string, gender string, year string")
    got = [tuple(r) for r in people.people_name_duplicates(d, a).collect()]
    assert got == [("actors", "ada stone", [1, 2])]
    assert people.people_name_duplicates(d, a).where(F.size("ids") < 2).count() == 0


def test_distinct_people_prefers_integer_index(spark):
    rows = [("x", "1", "Late", "Row", "M", "1990"), ("5", "1", "Early", "Row", "F", "1991"), ("7", "1", "Later", "Row", "M", "1992")]
    a = spark.createDataFrame(rows, "index string, id string, first_name string, last_name string, gender string, year string")
    d = spark.createDataFrame([], "_c0 string, index string, id string, first_name string, last_name string, gender string, year string")
    got = [tuple(r) for r in people.distinct_people(d, a).collect()]
    assert got == [("actors", 1, "Early Row", "F", 1991, 3)]


def test_sorted_output_orders_ids_nulls_first(spark):
    d, _, g = frames(spark)
    ids = [r.id for r in exports.female_directors(d, sort=True).collect()]
    assert ids == [None, 2, 6, 7, 10]
    assert [r.id for r in exports.movie_genres(g, sort=True).collect()] == [1, 1, 2]
    counts = [r.Count_Female_directors for r in sort_by_count(exports.female_directors_per_year(d), "Count_Female_directors").collect()]
    assert counts == sorted(counts, reverse=True)
