"""Current movie state and the catalogue statistics built on it.

The movie feed carries corrections: a movie may be sent again with a new
score.  ``latest_movie_version`` resolves each id to its newest usable
record; every statistic below reads that state, so a correction counts
once.  Genres come from the genre export with spelling variants merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions import lenient_int, title_key
from reelhouse.plans.records import ingest_movies

STATE_COLUMNS = ("id", "title", "year", "score", "genre_id", "partition", "offset")


def movie_candidates(movie_records: DataFrame) -> DataFrame:
    """Movie rows the ingest keeps, with a non-NULL id and their feed position."""
    return ingest_movies(movie_records, keep=("partition", "offset", "timestamp")).where(F.col("id").isNotNull())


def latest_movie_version(movie_records: DataFrame) -> DataFrame:
    """Newest usable record per movie id, corrections applied.

    Within a partition the highest offset wins (offsets order a partition;
    producer timestamps may run late).  Across partitions the winners are
    compared by timestamp, then partition, then offset.  Both steps are
    ``max`` over a struct, i.e. partial aggregates, so an id sent a million
    times still shuffles one row per task.
    """
    cands = movie_candidates(movie_records)
    per_partition = cands.groupBy("id", "partition").agg(
        F.max(F.struct("offset", "timestamp", "title", "year", "score", "genre_id")).alias("r")
    )
    newest = per_partition.groupBy("id").agg(
        F.max(
            F.struct(
                F.col("r.timestamp").alias("timestamp"),
                F.col("partition"),
                F.col("r.offset").alias("offset"),
                F.col("r.title").alias("title"),
                F.col("r.year").alias("year"),
                F.col("r.score").alias("score"),
                F.col("r.genre_id").alias("genre_id"),
            )
        ).alias("s")
    )
    return newest.select(
        F.col("id").cast("bigint").alias("id"),
        F.col("s.title").alias("title"),
        F.col("s.year").cast("bigint").alias("year"),
        F.col("s.score").alias("score"),
        F.col("s.genre_id").cast("bigint").alias("genre_id"),
        F.col("s.partition").alias("partition"),
        F.col("s.offset").alias("offset"),
    )


def finite_score(c: str = "score"):
    """True for a score that is neither NULL, NaN nor infinite."""
    col = F.col(c)
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))


def normalized_movie_genres(raw_genres: DataFrame) -> DataFrame:
    """One row per (movie id, canonical genre) with the export rows behind it.

    A genre's key is its text trimmed and lower-cased; its canonical
    spelling is the most frequent trimmed spelling of that key over the
    whole export, ties to the smallest by code point.  The spelling table
    has one row per distinct spelling, tiny next to the export.
    """
    rows = raw_genres.select(
        lenient_int("id").cast("bigint").alias("id"),
        F.regexp_replace(F.col("genre"), r"^\s+|\s+$", "").alias("spelling"),
    ).where(F.col("id").isNotNull() & F.col("spelling").isNotNull())
    # Lower case of upper case folds letters such as the German sharp s, which has no capital.
    rows = rows.withColumn("key", F.lower(F.upper("spelling"))).where(F.col("key") != "")
    spellings = rows.groupBy("key", "spelling").agg(F.count(F.lit(1)).alias("n"))
    canonical = spellings.groupBy("key").agg(
        F.min_by("spelling", F.struct(-F.col("n"), F.col("spelling"))).alias("genre")
    )
    per_movie = rows.groupBy("id", "key").agg(F.count(F.lit(1)).alias("rows"))
    return per_movie.join(canonical, "key").select("id", "genre", "rows")


def genre_scores(state: DataFrame, genres: DataFrame) -> DataFrame:
    """``genre, id, score`` for movies with a state and a finite score."""
    scored = state.where(finite_score()).select("id", "score")
    return genres.select("genre", "id").join(scored, "id")


def genre_score_summary(state: DataFrame, genres: DataFrame) -> DataFrame:
    """Per canonical genre: movies, movies with a finite score, and their mean."""
    joined = genres.select("genre", "id").join(state.select("id", "score"), "id", "left")
    ok = finite_score()
    return joined.groupBy("genre").agg(
        F.count("id").alias("movies"),
        F.count_if(ok).alias("scored_movies"),
        F.avg(F.when(ok, F.col("score"))).alias("avg_score"),
    )


def top_movies_per_genre(state: DataFrame, genres: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-scored movies of each genre (score desc, then id asc).

    ``row_number`` under a ``rank <= k`` filter is planned as a
    WindowGroupLimit, which keeps only the top ``k`` per genre in each task
    before the shuffle, so a huge genre never gathers in one task.
    """
    scored = state.where(finite_score()).select("id", "title", "score")
    joined = genres.select("genre", "id").join(scored, "id")
    order = Window.partitionBy("genre").orderBy(F.desc("score"), F.asc("id"))
    return (
        joined.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("genre", F.col("rank").cast("int").alias("rank"), "id", "title", "score")
    )


def score_histogram(state: DataFrame) -> DataFrame:
    """Current finite scores counted in half-point buckets (``floor(score * 2) / 2``)."""
    return (
        state.where(finite_score())
        .groupBy((F.floor(F.col("score") * 2) / 2).cast("double").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("movies"))
    )


def exact_quantiles(values: DataFrame, group: str, value: str, fractions: dict[str, tuple[int, int]]) -> DataFrame:
    """Exact p-quantiles per group: the smallest value with at least a fraction p at or below it.

    Values are first counted per (group, value), so a group holding a third
    of all rows shrinks to one row per distinct value before any window
    runs; the running count over those rows then locates each quantile.
    Fractions are given as (numerator, denominator) to compare in integers.
    """
    hist = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("n"))
    upto = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy(group)
    cum = hist.select(
        group, value, F.sum("n").over(upto).alias("cum"), F.sum("n").over(everything).alias("total")
    )
    picks = [
        F.min(F.when(F.col("cum") * den >= F.col("total") * num, F.col(value))).alias(name)
        for name, (num, den) in fractions.items()
    ]
    return cum.groupBy(group).agg(F.max("total").alias("movies"), *picks)


def score_percentiles_by_genre(state: DataFrame, genres: DataFrame) -> DataFrame:
    """Exact quartiles of finite scores per genre (the ``percentile_disc`` definition)."""
    scores = genre_scores(state, genres)
    return exact_quantiles(scores, "genre", "score", {"p25": (1, 4), "p50": (1, 2), "p75": (3, 4)})


def approx_score_quantiles(state: DataFrame, genres: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of finite scores per genre.

    ``percentile_approx`` keeps a mergeable quantile sketch per genre, so
    memory stays bounded however many movies a genre holds; rank error is
    at most ``1 / accuracy``.
    """
    scores = genre_scores(state, genres)
    return scores.groupBy("genre").agg(
        F.count(F.lit(1)).alias("movies"),
        F.percentile_approx("score", 0.5, accuracy).alias("p50"),
        F.percentile_approx("score", 0.9, accuracy).alias("p90"),
    )


def score_outliers_by_genre(state: DataFrame, genres: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Movies more than ``threshold`` population standard deviations from their genre mean."""
    scores = genre_scores(state, genres)
    stats = scores.groupBy("genre").agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("dev"))
    z = (F.col("score") - F.col("mean")) / F.col("dev")
    return (
        scores.join(stats.where(F.col("dev") > 0), "genre")
        .select("genre", "id", "score", z.alias("z"))
        .where(F.abs(F.col("z")) > threshold)
    )


def movies_per_year(state: DataFrame) -> DataFrame:
    """Per state year (NULL included): movies, finite-scored movies and their mean."""
    ok = finite_score()
    return state.groupBy("year").agg(
        F.count(F.lit(1)).alias("movies"),
        F.count_if(ok).alias("scored_movies"),
        F.avg(F.when(ok, F.col("score"))).alias("avg_score"),
    )


def title_word_counts(state: DataFrame) -> DataFrame:
    """Movies per title word; words are runs of Unicode letters and digits after NFC and case folding."""
    words = state.select(
        "id", F.explode(F.array_distinct(F.regexp_extract_all(title_key("title"), F.lit(r"([\p{L}\p{N}]+)"), 1))).alias("word")
    )
    return words.groupBy("word").agg(F.count("id").alias("movies"))


def duplicate_titles(state: DataFrame) -> DataFrame:
    """Title keys (NFC, trimmed, space-collapsed, case-folded) held by two or more movies."""
    keyed = state.where(F.col("title").isNotNull()).select("id", "year", title_key("title").alias("title_key"))
    grouped = keyed.groupBy("title_key").agg(
        F.sort_array(F.collect_set("id")).alias("ids"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    return grouped.where(F.size("ids") >= 2)


def movie_corrections(movie_records: DataFrame) -> DataFrame:
    """Movies sent with at least two distinct (title, year, score, genre_id) versions.

    ``first_score``/``last_score`` are the scores of the oldest and newest
    records in the state's order (offset within a partition; timestamp,
    partition, offset across partitions).  Versions are counted as distinct
    (id, version) rows first, so a movie re-sent a billion times is spread
    over many tasks; the oldest and newest picks are partial ``min``/``max``.
    """
    cands = movie_candidates(movie_records)
    per_partition = cands.groupBy("id", "partition").agg(
        F.max(F.struct("offset", "timestamp", "score")).alias("hi"),
        F.min(F.struct("offset", "timestamp", "score")).alias("lo"),
    )
    hi = F.struct(F.col("hi.timestamp"), F.col("partition"), F.col("hi.offset"), F.col("hi.score").alias("score"))
    lo = F.struct(F.col("lo.timestamp"), F.col("partition"), F.col("lo.offset"), F.col("lo.score").alias("score"))
    ends = per_partition.groupBy("id").agg(F.max(hi).alias("newest"), F.min(lo).alias("oldest"))
    versions = (
        cands.select("id", "title", "year", "score", "genre_id")
        .distinct()
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") >= 2)
    )
    return versions.join(ends, "id").select(
        F.col("id").cast("bigint").alias("id"),
        F.col("versions").cast("bigint").alias("versions"),
        F.col("oldest.score").alias("first_score"),
        F.col("newest.score").alias("last_score"),
    )


def genre_decade_trend(state: DataFrame, genres: DataFrame) -> DataFrame:
    """Per canonical genre and release decade: current movies, finite-scored movies, mean score."""
    dated = state.where(F.col("year").isNotNull()).select(
        "id", (F.col("year") - F.col("year") % 10).alias("decade"), "score"
    )
    ok = finite_score()
    return (
        genres.select("genre", "id")
        .join(dated, "id")
        .groupBy("genre", "decade")
        .agg(
            F.count(F.lit(1)).alias("movies"),
            F.count_if(ok).alias("scored_movies"),
            F.avg(F.when(ok, F.col("score"))).alias("avg_score"),
        )
    )


def genre_code_names(state: DataFrame, genres: DataFrame) -> DataFrame:
    """For each genre code of the current movies, the canonical genre that most of them have.

    Ties go to the smallest name; a code whose movies have no genre gets NULL.
    """
    coded = state.where(F.col("genre_id").isNotNull()).select("id", "genre_id")
    codes = coded.groupBy("genre_id").agg(F.count(F.lit(1)).alias("movies"))
    matches = coded.join(genres.select("id", "genre"), "id").groupBy("genre_id", "genre").agg(F.count(F.lit(1)).alias("n"))
    best = matches.groupBy("genre_id").agg(F.min(F.struct((-F.col("n")).alias("n"), "genre")).alias("best"))
    return codes.join(best, "genre_id", "left").select(
        "genre_id", F.col("best.genre").alias("genre"), "movies", F.coalesce(-F.col("best.n"), F.lit(0)).alias("matching_movies")
    )


def movie_version_history(movie_records: DataFrame) -> DataFrame:
    """Every version of each movie with the span of time in which it was current.

    A record takes effect at the latest timestamp that its movie has reached in
    its partition, so late records never turn time back.  Consecutive records with equal
    values are one version; a return to earlier values is a new one.
    """
    values = ("title", "year", "score", "genre_id")
    so_far = Window.partitionBy("id", "partition").orderBy("offset")
    by_time = Window.partitionBy("id").orderBy("time", "partition", "offset")
    records = (
        movie_candidates(movie_records)
        .withColumn("time", F.max("timestamp").over(so_far))
        .withColumn("now", F.struct(*values))
        .withColumn("before", F.lag("now").over(by_time))
    )
    starts = records.where(F.col("before").isNull() | ~F.col("now").eqNullSafe(F.col("before")))
    return starts.select(
        F.col("id").cast("bigint").alias("id"),
        F.row_number().over(by_time).alias("version"),
        "title",
        F.col("year").cast("bigint").alias("year"),
        "score",
        F.col("genre_id").cast("bigint").alias("genre_id"),
        F.col("time").alias("valid_from"),
        F.lead("time").over(by_time).alias("valid_to"),
    )
