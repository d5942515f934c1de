"""Cast and crew analyses over the role feed and the director links.

The role feed is the largest input and is heavily skewed: one long-running
title carries about a tenth of all role records.  Every plan therefore
first reduces roles to distinct (movie, actor) cast pairs with a partial
aggregate, and later aggregates on keys that include the actor, so no
single task has to hold the crowded title's rows at once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions import title_key
from reelhouse.functions.parsing import WHITE_SPACE
from reelhouse.operators.relational import spread_out
from reelhouse.plans.movies import finite_score
from reelhouse.plans.records import ingest_movie_directors, ingest_roles


def cast_pairs(role_records: DataFrame) -> DataFrame:
    """Distinct (``id``, ``actor_id``) pairs, both non-NULL, among ingested role rows."""
    pairs = (
        ingest_roles(role_records)
        .where(F.col("id").isNotNull() & F.col("actor_id").isNotNull())
        .select(F.col("id").cast("bigint").alias("id"), F.col("actor_id").cast("bigint").alias("actor_id"))
    )
    return spread_out(pairs, "id", "actor_id").distinct()


def movie_director_pairs(link_records: DataFrame) -> DataFrame:
    """Distinct (``id``, ``director_id``) links with both ids known and the records behind each."""
    return (
        ingest_movie_directors(link_records)
        .where(F.col("id").isNotNull() & F.col("director_id").isNotNull())
        .groupBy(F.col("id").cast("bigint").alias("id"), F.col("director_id").cast("bigint").alias("director_id"))
        .agg(F.count(F.lit(1)).alias("links"))
    )


def cast_size_per_movie(role_records: DataFrame) -> DataFrame:
    """Per movie id: role records (repeats included) and distinct actors.

    Spark plans the distinct count as two aggregation levels keyed by
    (id, actor_id) first, so the crowded title is spread over many tasks
    before its single output row is formed.
    """
    roles = ingest_roles(role_records).where(F.col("id").isNotNull())
    return roles.groupBy(F.col("id").cast("bigint").alias("id")).agg(
        F.count(F.lit(1)).alias("role_records"),
        F.count_distinct("actor_id").alias("distinct_actors"),
    )


def cast_sizes(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("id").agg(F.count(F.lit(1)).alias("distinct_actors"))


def top_cast_movies(pairs: DataFrame, state: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` movies with the most distinct actors (ties to the smaller id), with title.

    ``orderBy().limit(k)`` is a per-task top-k merged on one task, so only
    ``k`` rows per task move; ranks are then numbered over those ``k`` rows.
    """
    top = cast_sizes(pairs).orderBy(F.desc("distinct_actors"), F.asc("id")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("distinct_actors"), F.asc("id"))))
    return ranked.join(state.select("id", "title"), "id", "left").select(
        F.col("rank").cast("int").alias("rank"), "id", "distinct_actors", "title"
    )


def _with_class(pairs: DataFrame, people: DataFrame, id_col: str) -> DataFrame:
    classes = people.select(F.col("id").alias(id_col), "gender_class")
    return pairs.join(classes, id_col, "left")


def cast_gender_share(pairs: DataFrame, actors: DataFrame) -> DataFrame:
    """Per movie: distinct actors of class F, M and unknown, and the female share of F+M."""
    classed = _with_class(pairs, actors, "actor_id")
    counts = classed.groupBy("id").agg(
        F.count_if(F.col("gender_class") == "F").alias("female_actors"),
        F.count_if(F.col("gender_class") == "M").alias("male_actors"),
        F.count_if(F.col("gender_class").isNull()).alias("unknown_actors"),
    )
    known = F.col("female_actors") + F.col("male_actors")
    return counts.withColumn("female_share", F.when(known > 0, F.col("female_actors") / known))


def female_roles_per_year(pairs: DataFrame, actors: DataFrame, state: DataFrame) -> DataFrame:
    """Per release year: movies, cast pairs, pairs with a female / male actor, female share."""
    dated = pairs.join(state.where(F.col("year").isNotNull()).select("id", "year"), "id")
    classed = _with_class(dated, actors, "actor_id")
    counts = classed.groupBy("year").agg(
        F.count_distinct("id").alias("movies"),
        F.count(F.lit(1)).alias("cast_pairs"),
        F.count_if(F.col("gender_class") == "F").alias("female_pairs"),
        F.count_if(F.col("gender_class") == "M").alias("male_pairs"),
    )
    known = F.col("female_pairs") + F.col("male_pairs")
    return counts.withColumn("female_share", F.when(known > 0, F.col("female_pairs") / known))


def female_directed_share_by_genre(links: DataFrame, directors: DataFrame, genres: DataFrame) -> DataFrame:
    """Per genre: movies with a known-gender director, those with a female one, and the share."""
    classed = _with_class(links.select("id", "director_id"), directors, "director_id")
    per_movie = classed.groupBy("id").agg(
        F.max(F.col("gender_class").isin("F", "M")).alias("known"),
        F.max(F.col("gender_class") == "F").alias("female"),
    )
    known = per_movie.where(F.col("known"))
    per_genre = genres.select("genre", "id").join(known, "id").groupBy("genre").agg(
        F.count(F.lit(1)).alias("known_movies"),
        F.count_if(F.col("female")).alias("female_directed"),
    )
    return per_genre.withColumn("female_share", F.col("female_directed") / F.col("known_movies"))


def director_filmography(links: DataFrame, state: DataFrame, directors: DataFrame) -> DataFrame:
    """Per linked director: movies, scored movies, mean score, first and last year, name."""
    joined = links.select("id", "director_id").join(state.select("id", "year", "score"), "id", "left")
    ok = finite_score()
    per_director = joined.groupBy("director_id").agg(
        F.count(F.lit(1)).alias("movies"),
        F.count_if(ok).alias("scored_movies"),
        F.avg(F.when(ok, F.col("score"))).alias("avg_score"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    names = directors.select(F.col("id").alias("director_id"), "name")
    return per_director.join(names, "director_id", "left").select(
        "director_id", "name", "movies", "scored_movies", "avg_score", "first_year", "last_year"
    )


def actor_director_collaborations(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Distinct movies per (actor, director) pair.

    The join is on movie id; the crowded title meets only its few
    directors, and adaptive skew handling splits its cast side.
    """
    joined = pairs.join(links.select("id", "director_id"), "id").select("actor_id", "director_id")
    return spread_out(joined, "actor_id", "director_id").groupBy("actor_id", "director_id").agg(F.count(F.lit(1)).alias("shared_movies"))


def dealt_lists(lists: DataFrame, key: str, items: str, items_per_part: int = 2_000_000) -> DataFrame:
    """Rows partitioned by ``key``, into so many parts that what their lists unfold to can be counted in memory."""
    total = lists.agg(F.sum(F.size(items).cast("bigint"))).first()[0]
    return lists.repartition(math.ceil((total or 1) / items_per_part), key)


def co_star_pairs(pairs: DataFrame, max_cast: int = 200) -> DataFrame:
    """Movies shared by each unordered actor pair, skipping casts larger than ``max_cast``.

    Movies above the cap are removed first, so each cast fits into one sorted
    array, whose pairs are then listed once each.  Actors travel with the list
    of their partners; pairs are only formed where they are counted.
    """
    small = cast_sizes(pairs).where(F.col("distinct_actors") <= max_cast).select("id")
    kept = pairs.join(small, "id", "left_semi")
    casts = kept.groupBy("id").agg(F.array_sort(F.collect_list("actor_id")).alias("actors"))
    firsts = casts.select("actors", F.posexplode("actors").alias("at", "actor_a"))
    later = F.slice("actors", F.col("at") + 2, F.size("actors"))
    partners = firsts.select("actor_a", later.alias("partners")).where(F.size("partners") > 0)
    return (
        dealt_lists(partners, "actor_a", "partners")
        .select("actor_a", F.explode("partners").alias("actor_b"))
        .groupBy("actor_a", "actor_b")
        .agg(F.count(F.lit(1)).alias("shared_movies"))
    )


def approx_distinct_actors_per_year(pairs: DataFrame, state: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct actors per release year (relative error ``rsd``)."""
    dated = pairs.join(state.where(F.col("year").isNotNull()).select("id", "year"), "id")
    return dated.groupBy("year").agg(F.approx_count_distinct("actor_id", rsd).alias("distinct_actors"))


def heavy_hitter_roles(role_records: DataFrame, phi: float = 0.01) -> DataFrame:
    """Roles making up at least ``phi`` of all non-empty trimmed roles, with their counts.

    Counts are exact (a partial hash aggregate per task), which meets any
    error bound; the total is a scalar subquery over the same aggregate.
    """
    roles = ingest_roles(role_records).select(
        F.regexp_replace(F.col("role"), r"^\s+|\s+$", "").alias("role")
    ).where(F.col("role") != "")
    counts = roles.groupBy("role").agg(F.count(F.lit(1)).alias("estimated_count"))
    total = counts.agg(F.sum("estimated_count")).scalar()
    return counts.where(F.col("estimated_count") >= F.lit(phi) * total)


def movie_profiles(state: DataFrame, genres: DataFrame, links: DataFrame, pairs: DataFrame) -> DataFrame:
    """One nested record per current movie: fields, sorted genres and director ids, cast size.

    Each side is first aggregated to one row per movie id (lists of a few
    genres and directors; the cast only as a count), then joined to the
    state, so no movie's cast is ever gathered into a list.
    """
    g = genres.groupBy("id").agg(F.sort_array(F.collect_set("genre")).alias("genres"))
    d = links.groupBy("id").agg(F.sort_array(F.collect_set("director_id")).alias("director_ids"))
    c = cast_sizes(pairs).withColumnRenamed("distinct_actors", "cast_size")
    out = state.select("id", "title", "year", "score").join(g, "id", "left").join(d, "id", "left").join(c, "id", "left")
    return out.select(
        "id",
        "title",
        "year",
        "score",
        F.coalesce("genres", F.array().cast("array<string>")).alias("genres"),
        F.coalesce("director_ids", F.array().cast("array<bigint>")).alias("director_ids"),
        F.coalesce("cast_size", F.lit(0).cast("bigint")).alias("cast_size"),
    )


def repeat_casting_by_director(pairs: DataFrame, links: DataFrame, state: DataFrame) -> DataFrame:
    """Per director: cast places in dated movies, and how many went to actors they had cast before.

    A cast place is a (director, movie, actor) triple from the director links
    and cast pairs, for movies whose state has a year.  It is a repeat when
    the director cast that actor in a movie of an earlier year, so all but the
    places of the first year are.  Places are counted per (director, actor)
    first, so a director with a huge filmography is spread over many tasks.
    """
    dated = state.where(F.col("year").isNotNull()).select("id", "year")
    places = (
        links.select("id", "director_id").join(pairs, "id").join(dated, "id").select("director_id", "actor_id", "year")
    )
    per_year = spread_out(places, "director_id", "actor_id").groupBy("director_id", "actor_id", "year").count()
    per_actor = per_year.groupBy("director_id", "actor_id").agg(
        F.sum("count").alias("places"), F.min(F.struct("year", "count"))["count"].alias("first_places")
    )
    return per_actor.groupBy("director_id").agg(
        F.sum("places").alias("cast_places"),
        F.sum(F.col("places") - F.col("first_places")).alias("repeat_places"),
        F.count(F.lit(1)).alias("distinct_actors"),
    ).withColumn("repeat_share", F.col("repeat_places") / F.col("cast_places"))


def role_title_normalisation(role_records: DataFrame) -> DataFrame:
    """Roles with case, spacing and credit notes such as '[uncredited]' folded, with their records and spellings.

    A note runs from an opening bracket to the next closing one of its kind;
    an unclosed bracket stays.  Records are counted per exact text first, so a
    role that very many records share is folded once.
    """
    text = F.regexp_replace("role", r"(?U)^\s+|\s+$", "")
    texts = ingest_roles(role_records).groupBy(text.alias("text")).agg(F.count(F.lit(1)).alias("records"))
    role = title_key(F.regexp_replace("text", r"\[[^\]]*\]|\([^)]*\)", " "))
    return (
        texts.select(role.alias("role"), "records")
        .where(F.col("role") != "")
        .groupBy("role")
        .agg(F.sum("records").alias("records"), F.count(F.lit(1)).alias("spellings"))
    )


def actor_career_span(pairs: DataFrame, state: DataFrame, actors: DataFrame) -> DataFrame:
    """First and last release year of every actor in the cast pairs, and their movies per decade.

    Movies without a known year count as ``undated_movies`` only.
    """
    years = state.select("id", F.col("year").cast("bigint").alias("year"))
    decade = (F.floor(F.col("year") / 10) * 10).cast("bigint")
    per_decade = pairs.join(years, "id", "left").groupBy("actor_id", decade.alias("decade")).agg(
        F.count(F.lit(1)).alias("movies"), F.min("year").alias("first_year"), F.max("year").alias("last_year")
    )
    dated = F.col("decade").isNotNull()
    spans = per_decade.groupBy("actor_id").agg(
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        F.array_sort(F.collect_list(F.when(dated, F.struct("decade", "movies")))).alias("decades"),
        F.coalesce(F.sum(F.when(~dated, F.col("movies"))), F.lit(0)).alias("undated_movies"),
    )
    return spans.join(actors.select(F.col("id").alias("actor_id"), "name"), "actor_id", "left").select(
        "actor_id", "name", "first_year", "last_year", "decades", "undated_movies"
    )


def female_cast_share_by_director_gender(
    pairs: DataFrame, links: DataFrame, state: DataFrame, directors: DataFrame, actors: DataFrame
) -> DataFrame:
    """Female share of cast places per release year and gender of the movie's directors.

    ``directed_by`` is 'F' or 'M' when all directors of known gender share it,
    'both' when they don't and NULL when there is none.  Casts shrink to one row
    per movie before years and directors are joined to them.
    """
    classed = _with_class(links.select("id", "director_id"), directors, "director_id")
    directed = classed.where(F.col("gender_class").isNotNull()).groupBy("id").agg(
        F.when(F.min("gender_class") == F.max("gender_class"), F.min("gender_class")).otherwise("both").alias("directed_by")
    )
    casts = cast_gender_share(pairs, actors).select("id", "female_actors", "male_actors")
    counts = (
        casts.join(directed, "id", "left")
        .join(state.select("id", "year"), "id", "left")
        .groupBy("year", "directed_by")
        .agg(
            F.count(F.lit(1)).alias("movies"),
            F.sum("female_actors").alias("female_pairs"),
            F.sum("male_actors").alias("male_pairs"),
        )
    )
    known = F.col("female_pairs") + F.col("male_pairs")
    return counts.withColumn("female_share", F.when(known > 0, F.col("female_pairs") / known))


def similar_movies(pairs: DataFrame, k: int = 10, crowd: int = 100_000) -> DataFrame:
    """The ``k`` movies whose casts overlap most with each movie's own, by Jaccard similarity.

    Each movie receives the filmographies of its cast as lists and counts the
    movies in them where it ranks them, so that pairs of movies are never
    shuffled or sorted as rows.  Only movies with more than ``crowd`` actors are
    counted by pair, over many tasks.  Every cast and every actor takes part, so
    the work grows with the squares of the actors' filmographies.  Ties go to the
    smaller id.
    """
    sizes = cast_sizes(pairs).withColumnRenamed("distinct_actors", "size")
    films = pairs.join(sizes, "id").groupBy("actor_id").agg(F.collect_list(F.struct("id", "size")).alias("films"))
    lists = films.where(F.size("films") > 1).select(
        F.inline("films"), F.col("films.id").alias("ids"), F.col("films.size").alias("sizes")
    )
    order = Window.partitionBy("id").orderBy(F.desc("similarity"), F.asc("similar_id"))

    def best(lists: DataFrame) -> DataFrame:
        met = lists.select("id", "size", F.inline(F.arrays_zip("ids", "sizes")).alias("similar_id", "other_size"))
        shared = (
            met.where(F.col("id") != F.col("similar_id"))
            .groupBy("id", "similar_id", (F.col("size") + F.col("other_size")).alias("both"))
            .agg(F.count(F.lit(1)).alias("shared_actors"))
        )
        scored = shared.withColumn("similarity", F.col("shared_actors") / (F.col("both") - F.col("shared_actors")))
        ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        return ranked.select("id", "rank", "similar_id", "shared_actors", "similarity")

    crowded = F.col("size") > crowd
    return best(dealt_lists(lists.where(~crowded), "id", "ids")).unionByName(best(lists.where(crowded)))


def _share(part: str, rest: str) -> Column:
    """``part / (part + rest)``, NULL when both are 0."""
    total = F.col(part) + F.col(rest)
    return F.when(total > 0, F.col(part) / total)


def female_share_by_country(
    title_countries: DataFrame, pairs: DataFrame, links: DataFrame, actors: DataFrame, directors: DataFrame
) -> DataFrame:
    """Share of women among cast and directors of each production country.

    Codes are read without surrounding white space and in upper case.  A movie
    counts fully in each of its countries.  Casts shrink to one row per movie
    before they meet the countries, so a crowded title is counted in many tasks.
    """
    code = F.upper(F.trim("code", F.lit(WHITE_SPACE)))
    codes = title_countries.where(F.col("movie_id").isNotNull()).select(
        F.col("movie_id").cast("bigint").alias("id"), F.explode("countries").alias("code")
    )
    produced = codes.select("id", code.alias("country")).where(F.col("country") != "").distinct()

    def by_movie(people: DataFrame, classes: DataFrame, id_col: str, what: str) -> DataFrame:
        classed = _with_class(people.select("id", id_col), classes, id_col)
        return classed.groupBy("id").agg(
            F.count_if(F.col("gender_class") == "F").alias(f"female_{what}"),
            F.count_if(F.col("gender_class") == "M").alias(f"male_{what}"),
        )

    joined = produced.join(by_movie(pairs, actors, "actor_id", "cast"), "id", "left").join(
        by_movie(links, directors, "director_id", "directors"), "id", "left"
    )
    counts = ["female_cast", "male_cast", "female_directors", "male_directors"]
    sums = joined.groupBy("country").agg(
        F.count(F.lit(1)).alias("movies"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts]
    )
    return sums.select(
        "country", "movies", *counts[:2], _share(*counts[:2]).alias("female_cast_share"),
        *counts[2:], _share(*counts[2:]).alias("female_director_share"),
    )


def second_film_by_gender(links: DataFrame, state: DataFrame, directors: DataFrame) -> DataFrame:
    """Per debut year and gender, how many directors made a second film, and after how many years.

    Only films with a known year count.  A director's two earliest years are
    found by counting films per year first, so no filmography is sorted in one task.
    """
    films = links.select("id", "director_id").join(state.where(F.col("year").isNotNull()).select("id", "year"), "id")
    per_year = films.groupBy("director_id", "year").agg(F.count(F.lit(1)).alias("films"))
    careers = per_year.groupBy("director_id").agg(
        F.min(F.struct("year", "films")).alias("debut"), F.sort_array(F.collect_list("year")).alias("years")
    )
    second = F.when(F.col("debut.films") > 1, F.col("debut.year")).otherwise(F.get("years", F.lit(1)))
    starts = careers.select("director_id", F.col("debut.year").cast("bigint").alias("debut_year"), second.alias("second_year"))
    return (
        _with_class(starts, directors, "director_id")
        .groupBy("debut_year", "gender_class")
        .agg(
            F.count(F.lit(1)).alias("directors"),
            F.count("second_year").alias("made_second"),
            F.avg(F.col("second_year") - F.col("debut_year")).alias("avg_years"),
        )
        .select(
            "debut_year", "gender_class", "directors", "made_second",
            (F.col("made_second") / F.col("directors")).alias("second_share"), "avg_years",
        )
    )


def score_gap_by_director_gender(links: DataFrame, state: DataFrame, directors: DataFrame, genres: DataFrame) -> DataFrame:
    """Mean scores of movies by women and of movies by men of the same genre and year.

    Movies whose known directors are of both genders are left out.  Each movie
    by women is compared with the mean of those by men of its genre and year;
    without any it isn't matched.
    """
    classed = _with_class(links.select("id", "director_id"), directors, "director_id").where(F.col("gender_class").isNotNull())
    directed = classed.groupBy("id").agg(F.min("gender_class").alias("by"), F.max("gender_class").alias("last"))
    scored = state.where(finite_score() & F.col("year").isNotNull()).select("id", "year", "score")
    films = scored.join(directed.where(F.col("by") == F.col("last")), "id").join(genres.select("id", "genre"), "id")
    women = F.col("by") == "F"
    cells = films.groupBy("genre", "year").agg(
        F.count_if(women).alias("f"), F.count_if(~women).alias("m"),
        F.sum(F.when(women, F.col("score"))).alias("f_sum"), F.avg(F.when(~women, F.col("score"))).alias("m_avg"),
    )
    matched = (F.col("f") > 0) & (F.col("m") > 0)
    totals = cells.groupBy("genre").agg(
        F.sum("f").alias("female_movies"),
        F.sum("m").alias("male_movies"),
        F.coalesce(F.sum(F.when(matched, F.col("f"))), F.lit(0)).alias("matched_movies"),
        F.sum(F.when(matched, F.col("f_sum"))).alias("f_sum"),
        F.sum(F.when(matched, F.col("f") * F.col("m_avg"))).alias("m_sum"),
    )
    return totals.select(
        "genre", "female_movies", "male_movies", "matched_movies",
        (F.col("f_sum") / F.nullif("matched_movies", F.lit(0))).alias("female_score"),
        (F.col("m_sum") / F.nullif("matched_movies", F.lit(0))).alias("male_score"),
    )


def roles_with_movie_version(role_records: DataFrame, history: DataFrame) -> DataFrame:
    """Each kept role record with the version of its movie that was current when it was sent.

    ``history`` comes from ``movie_version_history``; a movie's versions don't
    overlap in time, so at most one fits.  A movie's few versions meet its roles
    in a hash join on the id, which doesn't sort the roles and whose crowded
    titles adaptive execution can split.
    """
    roles = ingest_roles(role_records, keep=("partition", "offset", "timestamp"))
    versions = history.select(F.col("id").alias("movie_id"), "version", "title", "year", "score", "valid_from", "valid_to")
    current = (
        (F.col("id") == F.col("movie_id"))
        & (F.col("valid_from") <= F.col("timestamp"))
        & (F.col("valid_to").isNull() | (F.col("timestamp") < F.col("valid_to")))
    )
    return roles.join(versions.hint("shuffle_hash"), current, "left").select(
        "partition", "offset", "timestamp", F.col("id").cast("bigint").alias("id"),
        F.col("actor_id").cast("bigint").alias("actor_id"), "role", "version", "title", "year", "score",
    )
