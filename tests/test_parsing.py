"""Column expressions and feed parsing on hand-written edge cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from reelhouse.functions import gender_class, lenient_float, lenient_int, name_key, title_key
from reelhouse.plans.records import drop_reason, field_count, ingest_movie_directors, ingest_movies, ingest_roles
from reelhouse.schemas import MOVIE_DIRECTORS, MOVIES, ROLES
from reelhouse.schemas import feed_schema


@pytest.mark.parametrize(
    "text, expected",
    [
        (" 12 ", 12),
        ("12\n", 12),
        ("1999.0", 1999),
        ("1999.9", 1999),
        ("+5", 5),
        ("-1", -1),
        ("007", 7),
        ("2147483647", 2147483647),
        ("2147483648", None),
        ("-2147483649", None),
        ("1e3", None),
        ("1e6", None),
        ("", None),
        ("NULL", None),
        ("N/A", None),
        ("tt", None),
        ("19xx", None),
        ("????", None),
        (".5", None),
        ("1999.", None),
        (None, None),
    ],
)
def test_lenient_int(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(lenient_int("t").alias("v")).first()["v"]
    assert got == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("7.3", 7.300000190734863),
        (" 8.5\n", 8.5),
        ("6\r\n", 6.0),
        ("7,3", None),
        ("", None),
        ("abc", None),
        ("Infinity", math.inf),
        ("inf", None),
        ("\x0b7.3\x0c", 7.300000190734863),
        (None, None),
    ],
)
def test_lenient_float(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(lenient_float("t").alias("v")).first()["v"]
    assert got == expected


def test_lenient_float_nan(spark):
    got = spark.createDataFrame([("NaN",)], "t string").select(lenient_float("t").alias("v")).first()["v"]
    assert math.isnan(got)


def test_gender_class(spark):
    rows = [("F",), ("f",), (" F",), ("F ",), ("female",), ("M",), ("m",), ("male",), ("U",), (None,), ("",)]
    got = [r[0] for r in spark.createDataFrame(rows, "g string").select(gender_class("g")).collect()]
    assert got == ["F", "F", "F", "F", "F", "M", "M", "M", None, None, None]


def test_keys_fold_case_spacing_and_composition(spark):
    # "e" + combining acute (decomposed) against the composed letter
    decomposed = "René  CLAIR "
    rows = [(decomposed, "René Clair")]
    got = spark.createDataFrame(rows, "a string, b string").select(title_key("a"), title_key("b")).first()
    assert got[0] == got[1] == "rené clair"
    n = spark.createDataFrame([("  Ada", "STONE ")], "f string, l string").select(name_key("f", "l")).first()[0]
    assert n == "ada stone"


def feed(spark, payloads):
    rows = [(i, 0, None, None if p is None else bytearray(p)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, feed_schema())


def test_movie_records(spark):
    # payloads are made up for the test
    payloads = [
        b"1;Dawn;1999;7.3;4\n",
        b"2;Dusk;2000;;4\n",
        b"3;Noon;2000;NaN;4\n",
        "4;Été;2001.0;8.5\n".encode(),
        b"5;Up;Down;2002;6.5;1\n",
        b"id;title;year;score;genre_id\n",
        b"6;Caf\xe9;1990;5.0;2\r\n",  # made-up Latin-1 payload for the test
        b"7;Far;1980;Infinity;3",
        None,
    ]
    got = sorted(tuple(r) for r in ingest_movies(feed(spark, payloads)).collect())
    assert got == [
        (1, "Dawn", 1999, 7.300000190734863, 4),
        (4, "Été", 2001, 8.5, None),
        (5, "Up", None, 2002.0, 6),
        (6, "Caf�", 1990, 5.0, 2),
        (7, "Far", 1980, math.inf, 3),
    ]


def test_role_records(spark):
    payloads = [b"1;10;Pilot\n", b"1;11;Cook", b"1;12;\n", b"1;13\n", b"id;actor_id;role\n", b"2;NULL;A;B\n", None]
    got = sorted(ingest_roles(feed(spark, payloads)).collect(), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or 0))
    assert [tuple(r) for r in got] == [(None, None, "role\n"), (1, 10, "Pilot\n"), (1, 11, "Cook"), (1, 12, "\n"), (2, None, "A")]


def test_link_records(spark):
    payloads = [b"1;7\n", b"2;\n", b"x;8;extra\n", b"3;2147483648\n", b"4;NULL\n", b"id;director_id\n", None, b"5;9.0\r\n"]
    got = sorted(tuple(r) for r in ingest_movie_directors(feed(spark, payloads)).collect() if r[0] is not None)
    nulls = [tuple(r) for r in ingest_movie_directors(feed(spark, payloads)).collect() if r[0] is None]
    assert got == [(1, 7), (5, 9)]
    assert nulls == [(None, 8)]


def test_field_counts_and_drop_reasons(spark):
    payloads = [b"a;b;c", b"", b"abc", None, b"1;;3;;"]
    counts = [r[0] for r in feed(spark, payloads).select(field_count(F.col("value"))).collect()]
    assert counts == [3, 1, 1, None, 5]
    movies = feed(spark, [b"1;t;2000;7.0;1\n", b"1;t;2000\n", b"1;t;2000;x;1\n", None, b"1;t;2000;NaN;1"])
    reasons = [r["reason"] for r in drop_reason(movies, MOVIES).orderBy("offset").collect()]
    assert reasons == [None, "missing_field", "bad_value", "null_payload", "bad_value"]
    roles = feed(spark, [b"1;2\n", b"1;2;\n"])
    assert [r["reason"] for r in drop_reason(roles, ROLES).orderBy("offset").collect()] == ["missing_field", None]
    links = feed(spark, [b"1;\n", b"1;2"])
    assert [r["reason"] for r in drop_reason(links, MOVIE_DIRECTORS).orderBy("offset").collect()] == ["bad_value", None]
