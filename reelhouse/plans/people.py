"""Analyses of the people exports: folded person records, gender spellings
and the dashboard's yearly female counts in several shapes.

``kind`` is 'directors' for the directors export and 'actors' for the
actors export.  Every aggregate here groups by a handful of years or
spellings, so map-side partial aggregation leaves tiny shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions import full_name, gender_class, lenient_int, name_key
from reelhouse.plans.exports import female_rows

PEOPLE_COLUMNS = ("index", "id", "first_name", "last_name", "gender", "year")


def people_with_kind(raw_directors: DataFrame, raw_actors: DataFrame) -> DataFrame:
    """Both people exports in one frame with a ``kind`` column (shared columns only)."""
    return raw_directors.select(F.lit("directors").alias("kind"), *PEOPLE_COLUMNS).unionByName(
        raw_actors.select(F.lit("actors").alias("kind"), *PEOPLE_COLUMNS)
    )


def distinct_people(raw_directors: DataFrame, raw_actors: DataFrame) -> DataFrame:
    """One record per kind and person id, repeated export rows folded.

    The row with the smallest integer ``index`` is chosen (an index that is
    not an integer sorts last; ties are broken by the other fields, so the
    choice is deterministic); ``rows`` counts the
    export rows with that id.  ``min`` over a struct is a partial
    aggregate, so a person exported many times never gathers in one task.
    """
    people = people_with_kind(raw_directors, raw_actors).select(
        "kind",
        lenient_int("id").cast("bigint").alias("id"),
        F.struct(
            F.col("index").try_cast("bigint").isNull().alias("no_idx"),
            F.col("index").try_cast("bigint").alias("idx"),
            F.col("index"),
            F.col("first_name"),
            F.col("last_name"),
            F.col("gender"),
            F.col("year"),
        ).alias("row"),
    )
    chosen = (
        people.where(F.col("id").isNotNull())
        .groupBy("kind", "id")
        .agg(F.min("row").alias("row"), F.count(F.lit(1)).alias("rows"))
    )
    return chosen.select(
        "kind",
        "id",
        full_name("row.first_name", "row.last_name").alias("name"),
        gender_class("row.gender").alias("gender_class"),
        lenient_int("row.year").alias("year"),
        "rows",
    )


def people_of_kind(people: DataFrame, kind: str) -> DataFrame:
    return people.where(F.col("kind") == kind).drop("kind")


def gender_spellings(raw_directors: DataFrame, raw_actors: DataFrame) -> DataFrame:
    """Every raw gender text per kind with its row count and unified class."""
    return (
        people_with_kind(raw_directors, raw_actors)
        .groupBy("kind", "gender")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("kind", "gender", gender_class("gender").alias("gender_class"), "rows")
    )


def female_rows_per_year(raw_directors: DataFrame, raw_actors: DataFrame) -> DataFrame:
    """``kind, year, female_rows`` for rows with gender exactly 'F'; NULL year kept."""
    return (
        female_rows(people_with_kind(raw_directors, raw_actors))
        .groupBy("kind", lenient_int("year").alias("year"))
        .agg(F.count(F.lit(1)).alias("female_rows"))
    )


def female_count_all_years(raw_directors: DataFrame, raw_actors: DataFrame) -> DataFrame:
    """Female director and actor counts for every year on either side, zero where a side has none."""
    per_year = female_rows_per_year(raw_directors, raw_actors).where(F.col("year").isNotNull())
    return per_year.groupBy(F.col("year").cast("bigint").alias("year")).agg(
        F.sum(F.when(F.col("kind") == "directors", F.col("female_rows")).otherwise(0)).alias("Count_Female_directors"),
        F.sum(F.when(F.col("kind") == "actors", F.col("female_rows")).otherwise(0)).alias("Count_Female_actors"),
    )


def female_share_per_year(raw_directors: DataFrame, raw_actors: DataFrame) -> DataFrame:
    """Share of class-F rows among rows of class F or M, per kind and year."""
    classed = people_with_kind(raw_directors, raw_actors).select(
        "kind", lenient_int("year").cast("bigint").alias("year"), gender_class("gender").alias("cls")
    )
    counts = (
        classed.where(F.col("year").isNotNull() & F.col("cls").isNotNull())
        .groupBy("kind", "year")
        .agg(
            F.count_if(F.col("cls") == "F").alias("female_rows"),
            F.count_if(F.col("cls") == "M").alias("male_rows"),
        )
    )
    return counts.withColumn(
        "female_share", F.col("female_rows") / (F.col("female_rows") + F.col("male_rows"))
    )


def female_counts_rollup(raw_directors: DataFrame, raw_actors: DataFrame) -> DataFrame:
    """Female rows rolled up year -> decade -> kind -> all, one pass with ``rollup``."""
    female = female_rows(people_with_kind(raw_directors, raw_actors)).select(
        "kind", lenient_int("year").alias("year")
    )
    female = female.withColumn("decade", F.col("year") - F.col("year") % 10)
    rolled = female.rollup("kind", "decade", "year").agg(
        F.count(F.lit(1)).alias("female_rows"), F.grouping_id().alias("gid")
    )
    level = (
        F.when(F.col("gid") == 0, "year")
        .when(F.col("gid") == 1, "decade")
        .when(F.col("gid") == 3, "kind")
        .otherwise("all")
    )
    return rolled.select(
        level.alias("level"),
        "kind",
        F.col("decade").cast("int").alias("decade"),
        F.col("year").cast("int").alias("year"),
        "female_rows",
    )


def female_count_year_change(raw_directors: DataFrame, raw_actors: DataFrame) -> DataFrame:
    """Year-over-year change of female rows per kind (previous year 0 when absent)."""
    cur = female_rows_per_year(raw_directors, raw_actors).where(F.col("year").isNotNull())
    prev = cur.select("kind", (F.col("year") + 1).alias("year"), F.col("female_rows").alias("prev_rows"))
    joined = cur.join(prev, ["kind", "year"], "left").fillna(0, subset=["prev_rows"])
    return joined.select(
        "kind",
        F.col("year").cast("int").alias("year"),
        "female_rows",
        "prev_rows",
        (F.col("female_rows") - F.col("prev_rows")).alias("change"),
    )


def cumulative_female_counts(raw_directors: DataFrame, raw_actors: DataFrame) -> DataFrame:
    """Running total of female rows per kind up to each year.

    The window runs over the per-year aggregate (one row per kind and year),
    never over export rows.
    """
    per_year = female_rows_per_year(raw_directors, raw_actors).where(F.col("year").isNotNull())
    running = Window.partitionBy("kind").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return per_year.select(
        "kind",
        F.col("year").cast("int").alias("year"),
        "female_rows",
        F.sum("female_rows").over(running).alias("cumulative_rows"),
    )


def gender_year_pivot(raw_directors: DataFrame, raw_actors: DataFrame) -> DataFrame:
    """Per kind and year (NULL year a group): rows of class F, class M and unclassified."""
    classed = people_with_kind(raw_directors, raw_actors).select(
        "kind", lenient_int("year").alias("year"), gender_class("gender").alias("cls")
    )
    return classed.groupBy("kind", "year").agg(
        F.count_if(F.col("cls") == "F").alias("f_rows"),
        F.count_if(F.col("cls") == "M").alias("m_rows"),
        F.count_if(F.col("cls").isNull()).alias("other_rows"),
    )


def people_names(raw_directors: DataFrame, raw_actors: DataFrame) -> DataFrame:
    """Distinct ``kind, id, name_key`` of people with an id and both names.

    The key is NFC, trimmed, space-collapsed and case-folded.
    """
    rows = people_with_kind(raw_directors, raw_actors).select(
        "kind", lenient_int("id").cast("bigint").alias("id"), "first_name", "last_name"
    )
    known = rows.where(F.col("id").isNotNull() & F.col("first_name").isNotNull() & F.col("last_name").isNotNull())
    return known.select("kind", "id", name_key("first_name", "last_name").alias("name_key")).distinct()


def people_name_duplicates(raw_directors: DataFrame, raw_actors: DataFrame) -> DataFrame:
    """Normalised names held by two or more distinct person ids, per kind.

    Ids are de-duplicated per (kind, key, id) before they are gathered, so the
    list holds each id once.
    """
    grouped = people_names(raw_directors, raw_actors).groupBy("kind", "name_key").agg(F.collect_list("id").alias("ids"))
    return grouped.where(F.size("ids") >= 2).select("kind", "name_key", F.sort_array("ids").alias("ids"))


def shortened(name: str) -> Column:
    """Hashes of a text and of all texts that leave out one of its characters."""
    without = F.expr(
        f"transform(sequence(1, greatest(length({name}), 1)), "
        f"i -> xxhash64(concat(substring({name}, 1, i - 1), substring({name}, i + 1))))"
    )
    return F.array_distinct(F.array_append(without, F.xxhash64(name)))


def one_error_apart(a: str, b: str) -> Column:
    """Whether two texts differ by one character added, left out or replaced, or by two neighbours swapped."""
    swapped = F.expr(
        f"length({a}) = length({b}) AND exists(sequence(1, greatest(length({a}) - 1, 1)), i -> "
        f"concat(substring({a}, 1, i - 1), substring({a}, i + 1, 1), substring({a}, i, 1), substring({a}, i + 2)) = {b})"
    )
    distance = F.levenshtein(a, b, 2)
    return F.when(distance == 2, swapped).otherwise(distance == 1)


def people_in_both_exports(raw_directors: DataFrame, raw_actors: DataFrame) -> DataFrame:
    """Names that a director and an actor share, or that are one typing error apart, with the ids behind each.

    Two such names agree in a form that leaves out at most one character, so
    names are joined on the hashes of those forms instead of being compared all
    with all.  A name has more forms than characters, which size estimates of
    the exports don't show, so these joins are merges: none may send a whole
    side to every executor.
    """
    names = people_names(raw_directors, raw_actors).groupBy("kind", "name_key").agg(F.sort_array(F.collect_list("id")).alias("ids"))

    def of_kind(kind: str, name: str) -> DataFrame:
        return people_of_kind(names, kind).withColumnsRenamed({"name_key": f"{name}_name", "ids": f"{name}_ids"})

    directors, actors = of_kind("directors", "director"), of_kind("actors", "actor")
    ours = directors.select("director_name", F.explode(shortened("director_name")).alias("form"))
    theirs = actors.select("actor_name", F.explode(shortened("actor_name")).alias("form"))
    pairs = ours.join(theirs.hint("merge"), "form").select("director_name", "actor_name").distinct()
    equal = F.col("director_name") == F.col("actor_name")
    near = pairs.where(equal | one_error_apart("director_name", "actor_name"))
    return near.join(directors.hint("merge"), "director_name").join(actors.hint("merge"), "actor_name").select(
        "director_name", "actor_name", F.when(equal, 0).otherwise(1).alias("typing_errors"), "director_ids", "actor_ids"
    )


def _quality_counts(raw: DataFrame, extract: str, checks: dict, data_columns: list[str]) -> DataFrame:
    repeated = F.count(F.lit(1)) - F.count_distinct(F.struct(*data_columns))
    sums = raw.agg(
        *[F.count_if(cond).alias(name) for name, cond in checks.items()],
        repeated.alias("repeated_row"),
    )
    names = list(checks) + ["repeated_row"]
    stacked = sums.select(
        F.lit(extract).alias("extract"),
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("problem"), F.col(n).cast("bigint").alias("rows")) for n in names])
        ).alias("p"),
    )
    return stacked.select("extract", "p.problem", "p.rows").where(F.col("rows") > 0)


def extract_row_quality(raw_directors: DataFrame, raw_actors: DataFrame, raw_genres: DataFrame) -> DataFrame:
    """Rows per (extract, problem); a row counts under every problem it has.

    ``repeated_row`` counts rows equal to an earlier row in every column but
    ``_c0`` and ``index`` (k-1 per group of k), i.e. rows minus distinct
    rows.  Each extract is scanned once.
    """
    id_bad = lenient_int("id").isNull()
    year_bad = lenient_int("year").isNull()
    people_checks = {
        "bad_id": id_bad,
        "bad_year": year_bad,
        "missing_name": F.col("first_name").isNull() | F.col("last_name").isNull(),
        "odd_gender": F.col("gender").isNull() | ~F.col("gender").isin("F", "M"),
    }
    genre_checks = {"bad_id": id_bad, "bad_year": year_bad, "missing_genre": F.col("genre").isNull()}
    people_cols = ["id", "first_name", "last_name", "gender", "year"]
    return (
        _quality_counts(raw_directors, "directors", people_checks, people_cols)
        .unionByName(_quality_counts(raw_actors, "actors", people_checks, people_cols))
        .unionByName(_quality_counts(raw_genres, "genres", genre_checks, ["id", "genre", "year"]))
    )
