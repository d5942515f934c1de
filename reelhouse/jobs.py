"""Runnable jobs over a folder of tables, one function per report or load.

Each job takes a ``SparkSession`` and the folder that holds the tables as
``<name>.parquet`` (exports ``director_extract``, ``actor_extract``,
``genre_extract``; feeds ``movie_feed``, ``role_feed``,
``movie_director_feed``) and returns a DataFrame.  Jobs that write
(loads, stream ingests) write under the session's shared checkpoint
folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelhouse.operators.sampling import bernoulli_sample
from reelhouse.plans import cast, exports, feeds, graphs, integrity, models, movies, people
from reelhouse.plans.records import ingest_roles as ingested_roles
from reelhouse.plans.records import repair_movie_records as repaired_movies
from reelhouse.schemas import FEEDS, MOVIE_DIRECTORS, MOVIES, ROLES, FeedSpec
from reelhouse.session import run_dir
from reelhouse.sources.exports import read_export
from reelhouse.sources.feeds import feed_table_path, read_feed, read_feeds, stream_feed, stream_feeds
from reelhouse.sources.tables import read_table
from reelhouse.sources.warehouse import append_table, conform, create_tables, read_warehouse_table, table_location
from reelhouse.streaming import reports
from reelhouse.streaming.ingest import read_ingested, read_quarantine, start_checked_ingest, start_ingest
from reelhouse.streaming.keyed import read_keyed, stream_to_keyed_table
from reelhouse.streaming.repeats import append_without_repeats
from reelhouse.streaming.silence import read_silences, start_silence_alerts
from reelhouse.streaming.sinks import drain, read_batches, stream_to_folder
from reelhouse.streaming.timed_join import PAIR_DDL, append_movie_director_pairs
from reelhouse.streaming.upsert import read_movie_table, start_movie_upsert


# -- inputs -----------------------------------------------------------------

def directors_export(spark: SparkSession, root: str) -> DataFrame:
    """The directors export (all columns text)."""
    return read_export(spark, root, "director_extract")


def actors_export(spark: SparkSession, root: str) -> DataFrame:
    """The actors export (all columns text)."""
    return read_export(spark, root, "actor_extract")


def genres_export(spark: SparkSession, root: str) -> DataFrame:
    """The movie genre export (all columns text)."""
    return read_export(spark, root, "genre_extract")


def movie_records(spark: SparkSession, root: str) -> DataFrame:
    """The movie feed as a batch frame."""
    return read_feed(spark, feed_table_path(root, "movies"))


def role_records(spark: SparkSession, root: str) -> DataFrame:
    """The role feed as a batch frame."""
    return read_feed(spark, feed_table_path(root, "roles"))


def link_records(spark: SparkSession, root: str) -> DataFrame:
    """The movie-director link feed as a batch frame."""
    return read_feed(spark, feed_table_path(root, "directors"))


def movie_state(spark: SparkSession, root: str) -> DataFrame:
    """Newest usable record per movie id."""
    return movies.latest_movie_version(movie_records(spark, root))


def canonical_genres(spark: SparkSession, root: str) -> DataFrame:
    """(movie id, genre) rows with spelling variants merged."""
    return movies.normalized_movie_genres(genres_export(spark, root))


def people_records(spark: SparkSession, root: str) -> DataFrame:
    """One folded record per kind and person id."""
    return people.distinct_people(directors_export(spark, root), actors_export(spark, root))


def actor_records(spark: SparkSession, root: str) -> DataFrame:
    """Folded person records of the actors export."""
    return people.people_of_kind(people_records(spark, root), "actors")


def director_records(spark: SparkSession, root: str) -> DataFrame:
    """Folded person records of the directors export."""
    return people.people_of_kind(people_records(spark, root), "directors")


def cast_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (movie, actor) pairs of the role feed."""
    return cast.cast_pairs(role_records(spark, root))


def director_links(spark: SparkSession, root: str) -> DataFrame:
    """Distinct usable (movie, director) links."""
    return cast.movie_director_pairs(link_records(spark, root))


# -- batch cleaning and the yearly female counts ------------------------------

def _append_and_read(spark: SparkSession, rows: DataFrame, table: str) -> DataFrame:
    """Append ``rows`` to ``table`` of a fresh warehouse and return what the table holds."""
    warehouse = f"{run_dir(spark, f'load-{table}')}/warehouse"
    create_tables(spark, warehouse, (table,))
    append_table(rows, warehouse, table)
    return read_warehouse_table(spark, warehouse, table)


def female_directors(spark: SparkSession, root: str) -> DataFrame:
    """Append the cleaned female directors to the directors table."""
    return _append_and_read(spark, exports.female_directors(directors_export(spark, root)), "directors")


def female_actors(spark: SparkSession, root: str) -> DataFrame:
    """Append the cleaned female actors to the actors table."""
    return _append_and_read(spark, exports.female_actors(actors_export(spark, root)), "actors")


def movie_genres(spark: SparkSession, root: str) -> DataFrame:
    """Append the cleaned genre rows to the movies_genres table."""
    return _append_and_read(spark, exports.movie_genres(genres_export(spark, root)), "movies_genres")


def female_directors_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Female director rows per year, NULL year included."""
    return exports.female_directors_per_year(directors_export(spark, root))


def female_actors_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Female actor rows per year, NULL year included."""
    return exports.female_actors_per_year(actors_export(spark, root))


def female_count(spark: SparkSession, root: str) -> DataFrame:
    """Append the yearly female director and actor counts to the female_count table."""
    counts = exports.female_count(directors_export(spark, root), actors_export(spark, root))
    return _append_and_read(spark, counts, "female_count").orderBy("year")


# -- people reports -----------------------------------------------------------

def _people_report(fn):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return fn(directors_export(spark, root), actors_export(spark, root))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


distinct_people = _people_report(people.distinct_people)
gender_spellings = _people_report(people.gender_spellings)
female_count_all_years = _people_report(people.female_count_all_years)
female_share_per_year = _people_report(people.female_share_per_year)
female_counts_rollup = _people_report(people.female_counts_rollup)
female_count_year_change = _people_report(people.female_count_year_change)
cumulative_female_counts = _people_report(people.cumulative_female_counts)
gender_year_pivot = _people_report(people.gender_year_pivot)
people_name_duplicates = _people_report(people.people_name_duplicates)
people_in_both_exports = _people_report(people.people_in_both_exports)


def extract_row_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rows per export and kind of defect."""
    return people.extract_row_quality(
        directors_export(spark, root), actors_export(spark, root), genres_export(spark, root)
    )


# -- movie state and catalogue statistics ------------------------------------

def latest_movie_version(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every movie, corrections applied."""
    return movie_state(spark, root)


def normalized_movie_genres(spark: SparkSession, root: str) -> DataFrame:
    """One row per movie and canonical genre."""
    return canonical_genres(spark, root)


def genre_score_summary(spark: SparkSession, root: str) -> DataFrame:
    """Movies, scored movies and mean score per genre."""
    return movies.genre_score_summary(movie_state(spark, root), canonical_genres(spark, root))


def top_movies_per_genre(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-scored current movies of each genre."""
    return movies.top_movies_per_genre(movie_state(spark, root), canonical_genres(spark, root))


def score_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Current scores counted in half-point buckets."""
    return movies.score_histogram(movie_state(spark, root))


def score_percentiles_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Exact score quartiles per genre."""
    return movies.score_percentiles_by_genre(movie_state(spark, root), canonical_genres(spark, root))


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based median and 90th percentile of scores per genre."""
    return movies.approx_score_quantiles(movie_state(spark, root), canonical_genres(spark, root))


def score_outliers_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Movies more than three deviations from their genre's mean score."""
    return movies.score_outliers_by_genre(movie_state(spark, root), canonical_genres(spark, root))


def movies_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Current movies, scored movies and mean score per release year."""
    return movies.movies_per_year(movie_state(spark, root))


def title_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Movies per title word."""
    return movies.title_word_counts(movie_state(spark, root))


def duplicate_titles(spark: SparkSession, root: str) -> DataFrame:
    """Titles shared by several movies, ignoring case and spacing."""
    return movies.duplicate_titles(movie_state(spark, root))


def movie_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Movies sent in several versions, with their first and last score."""
    return movies.movie_corrections(movie_records(spark, root))


def movie_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each movie with the time span in which it was current."""
    return movies.movie_version_history(movie_records(spark, root))


def genre_code_names(spark: SparkSession, root: str) -> DataFrame:
    """The genre that most movies with each genre code have."""
    return movies.genre_code_names(movie_state(spark, root), canonical_genres(spark, root))


def repair_movie_records(spark: SparkSession, root: str) -> DataFrame:
    """Write a movies table from carefully read records; returns them with their feed positions."""
    warehouse = f"{run_dir(spark, 'repaired-movies')}/warehouse"
    repaired = repaired_movies(movie_records(spark, root))
    create_tables(spark, warehouse, (MOVIES.table,))
    append_table(repaired, warehouse, MOVIES.table)
    return repaired


# -- cast and crew ------------------------------------------------------------

def cast_size_per_movie(spark: SparkSession, root: str) -> DataFrame:
    """Role records and distinct actors per movie."""
    return cast.cast_size_per_movie(role_records(spark, root))


def top_cast_movies(spark: SparkSession, root: str) -> DataFrame:
    """The hundred movies with the largest casts."""
    return cast.top_cast_movies(cast_pairs(spark, root), movie_state(spark, root))


def cast_gender_share(spark: SparkSession, root: str) -> DataFrame:
    """Women, men and unknown among each movie's actors."""
    return cast.cast_gender_share(cast_pairs(spark, root), actor_records(spark, root))


def female_roles_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Share of cast places held by women per release year."""
    return cast.female_roles_per_year(cast_pairs(spark, root), actor_records(spark, root), movie_state(spark, root))


def female_directed_share_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Share of known-gender-directed movies with a female director, per genre."""
    return cast.female_directed_share_by_genre(
        director_links(spark, root), director_records(spark, root), canonical_genres(spark, root)
    )


def director_filmography(spark: SparkSession, root: str) -> DataFrame:
    """Movies, scores and active years per director."""
    return cast.director_filmography(director_links(spark, root), movie_state(spark, root), director_records(spark, root))


def actor_director_collaborations(spark: SparkSession, root: str) -> DataFrame:
    """Shared movies per actor and director."""
    return cast.actor_director_collaborations(cast_pairs(spark, root), director_links(spark, root))


def co_star_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Shared movies per actor pair, crowd productions skipped."""
    return cast.co_star_pairs(cast_pairs(spark, root))


def actor_career_span(spark: SparkSession, root: str) -> DataFrame:
    """First and last release year and movies per decade of every actor."""
    return cast.actor_career_span(cast_pairs(spark, root), movie_state(spark, root), actor_records(spark, root))


def role_title_normalisation(spark: SparkSession, root: str) -> DataFrame:
    """Role names with case, spacing and credit notes folded, with their counts."""
    return cast.role_title_normalisation(role_records(spark, root))


def female_cast_share_by_director_gender(spark: SparkSession, root: str) -> DataFrame:
    """Share of women in casts per release year and gender of the directors."""
    return cast.female_cast_share_by_director_gender(
        cast_pairs(spark, root), director_links(spark, root), movie_state(spark, root),
        director_records(spark, root), actor_records(spark, root),
    )


def female_share_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Share of women among cast and directors per production country."""
    return cast.female_share_by_country(
        read_table(spark, root, "title_countries"), cast_pairs(spark, root), director_links(spark, root),
        actor_records(spark, root), director_records(spark, root),
    )


def second_film_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """How many directors made a second film, and how soon, by debut year and gender."""
    return cast.second_film_by_gender(director_links(spark, root), movie_state(spark, root), director_records(spark, root))


def score_gap_by_director_gender(spark: SparkSession, root: str) -> DataFrame:
    """Scores of movies by women beside those of movies by men of the same genre and year."""
    return cast.score_gap_by_director_gender(
        director_links(spark, root), movie_state(spark, root), director_records(spark, root), canonical_genres(spark, root)
    )


def roles_with_movie_version(spark: SparkSession, root: str) -> DataFrame:
    """Each role record with what was known of its movie when the record was sent."""
    return cast.roles_with_movie_version(role_records(spark, root), movie_version_history(spark, root))


def similar_movies(spark: SparkSession, root: str) -> DataFrame:
    """For each movie, the ten others with the most similar casts."""
    return cast.similar_movies(cast_pairs(spark, root))


def approx_distinct_actors_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based distinct actors per release year."""
    return cast.approx_distinct_actors_per_year(cast_pairs(spark, root), movie_state(spark, root))


def heavy_hitter_roles(spark: SparkSession, root: str) -> DataFrame:
    """Role names making up at least one percent of role records."""
    return cast.heavy_hitter_roles(role_records(spark, root))


def movie_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One nested record per current movie with genres, directors and cast size."""
    return cast.movie_profiles(
        movie_state(spark, root), canonical_genres(spark, root), director_links(spark, root), cast_pairs(spark, root)
    )


def repeat_casting_by_director(spark: SparkSession, root: str) -> DataFrame:
    """Per director, the share of cast places going to actors cast before."""
    return cast.repeat_casting_by_director(cast_pairs(spark, root), director_links(spark, root), movie_state(spark, root))


def genre_decade_trend(spark: SparkSession, root: str) -> DataFrame:
    """Movies and mean score per genre and decade."""
    return movies.genre_decade_trend(movie_state(spark, root), canonical_genres(spark, root))


def movie_director_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct usable movie-director links with their record counts."""
    return director_links(spark, root)


# -- integrity checks ---------------------------------------------------------

def roles_without_movie(spark: SparkSession, root: str) -> DataFrame:
    """Movie ids with role records but no usable movie record."""
    return integrity.roles_without_movie(role_records(spark, root), movie_state(spark, root))


def movies_without_director(spark: SparkSession, root: str) -> DataFrame:
    """Current movies that no director link mentions."""
    return integrity.movies_without_director(movie_state(spark, root), director_links(spark, root))


def actors_without_roles(spark: SparkSession, root: str) -> DataFrame:
    """Exported actors that no role record mentions."""
    return integrity.actors_without_roles(actor_records(spark, root), cast_pairs(spark, root))


def unknown_role_actors(spark: SparkSession, root: str) -> DataFrame:
    """Actor ids of role records missing from the actors export."""
    return integrity.unknown_role_actors(cast_pairs(spark, root), actor_records(spark, root))


def reference_check_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ids failing each cross-reference check."""
    return integrity.reference_check_summary(
        role_records(spark, root),
        movie_state(spark, root),
        actor_records(spark, root),
        director_links(spark, root),
        director_records(spark, root),
        canonical_genres(spark, root),
    )


# -- feed audits ----------------------------------------------------------------

def feed_field_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records per topic and number of ';'-separated fields."""
    return feeds.feed_field_counts(read_feeds(spark, root))


def distinct_feed_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct payload per topic partition."""
    return feeds.distinct_feed_records(read_feeds(spark, root))


def records_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Feed volume per topic and hour, with empty and repeated deliveries."""
    return feeds.records_per_hour(read_feeds(spark, root))


def late_record_report(spark: SparkSession, root: str) -> DataFrame:
    """Records more than a minute behind the time already seen in their partition."""
    return feeds.late_record_report(read_feeds(spark, root))


def quarantine_feed_records(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the three feeds and return the quarantine table: every dropped record, with the reason."""
    base = run_dir(spark, "quarantine")
    warehouse = f"{base}/warehouse"
    create_tables(spark, warehouse, tuple(spec.table for spec in FEEDS.values()))
    for topic, spec in FEEDS.items():
        records = stream_feed(spark, feed_table_path(root, topic))
        drain(start_checked_ingest(records, spec, warehouse, f"{base}/checkpoint-{topic}", available_now=True))
    return read_quarantine(spark, warehouse)


# -- stream ingests and stream reports ------------------------------------------
#
# These jobs drain the staged feeds with an ``availableNow`` trigger into a
# fresh folder under the shared checkpoint folder, then read the result back.
# Live deployments start the same queries on Kafka with a processing-time
# trigger (``streaming.ingest.start_ingest`` with ``read_topic``).

def _ingest(spark: SparkSession, root: str, spec: FeedSpec) -> DataFrame:
    base = run_dir(spark, f"ingest-{spec.table}")
    warehouse = f"{base}/warehouse"
    create_tables(spark, warehouse, (spec.table,))
    records = stream_feed(spark, feed_table_path(root, spec.topic))
    drain(start_ingest(records, spec, warehouse, f"{base}/checkpoint", available_now=True))
    return read_ingested(spark, warehouse, spec)


def ingest_movies(spark: SparkSession, root: str) -> DataFrame:
    """Stream the movie feed into the movies table; rows with a usable score."""
    return _ingest(spark, root, MOVIES)


def ingest_roles(spark: SparkSession, root: str) -> DataFrame:
    """Stream the role feed into the roles table; rows with a role field."""
    return _ingest(spark, root, ROLES)


def ingest_movie_directors(spark: SparkSession, root: str) -> DataFrame:
    """Stream the movie-director links into movies_directors; rows with a director."""
    return _ingest(spark, root, MOVIE_DIRECTORS)


def _drain_report(spark: SparkSession, name: str, sdf: DataFrame, output_mode: str, transform=None) -> DataFrame:
    base = run_dir(spark, name)
    out = f"{base}/result"
    drain(stream_to_folder(sdf, out, f"{base}/checkpoint", output_mode=output_mode, transform=transform))
    if output_mode == "complete":
        return spark.read.parquet(out)
    return read_batches(spark, out, sdf.schema if transform is None else transform(sdf).schema)


def _drain_keyed(spark: SparkSession, name: str, sdf: DataFrame, keys: list[str]) -> DataFrame:
    base = run_dir(spark, name)
    out = f"{base}/result"
    drain(stream_to_keyed_table(sdf, out, f"{base}/checkpoint", keys))
    return read_keyed(spark, out, sdf.schema, keys)


def windowed_record_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records per topic in 15-minute windows, counted over the three feed streams.

    Runs in update mode: each trigger writes only the windows it changed.
    """
    sdf = reports.windowed_record_counts(stream_feeds(spark, root))
    return _drain_keyed(spark, "windowed-counts", sdf, ["topic", "window_start"])


def sliding_score_average(spark: SparkSession, root: str) -> DataFrame:
    """Mean incoming movie score over one-hour windows sliding every 15 minutes (update mode)."""
    sdf = reports.sliding_score_average(stream_feed(spark, feed_table_path(root, "movies")))
    return _drain_keyed(spark, "sliding-scores", sdf, ["window_start"])


def feed_activity_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Producer activity sessions per topic partition, split at five silent minutes."""
    return _drain_report(spark, "feed-sessions", reports.feed_activity_sessions(stream_feeds(spark, root)), "complete")


def feed_silence_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Times of a minute or more in which a topic partition sent nothing, noted as the three feeds stream in."""
    base = run_dir(spark, "feed-silences")
    drain(start_silence_alerts(stream_feeds(spark, root), f"{base}/alerts", f"{base}/checkpoint", available_now=True))
    return read_silences(spark, f"{base}/alerts")


def daily_top_movies_by_roles(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day, the ten movies with the most role records in the stream.

    The stream keeps (day, movie) counts in update mode; the ranking runs on
    the counts table when it is read.
    """
    sdf = reports.role_records_per_day(stream_feed(spark, feed_table_path(root, "roles")))
    return reports.top_movies_per_day(_drain_keyed(spark, "daily-top", sdf, ["day", "id"]))


def dedupe_role_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream roles into the roles table, dropping producer redeliveries."""
    base = run_dir(spark, "dedupe-roles")
    warehouse = f"{base}/warehouse"
    create_tables(spark, warehouse, ("roles",))
    records = stream_feed(spark, feed_table_path(root, "roles"))
    drain(
        append_without_repeats(
            records, table_location(warehouse, "roles"), f"{base}/checkpoint",
            lambda rows: conform(ingested_roles(rows), "roles"), available_now=True,
        )
    )
    return read_ingested(spark, warehouse, ROLES)


def stream_roles_with_actors(spark: SparkSession, root: str) -> DataFrame:
    """Streamed role rows enriched with the actor's name and gender class."""
    actors = f"{run_dir(spark, 'actors')}/people"  # folded once, not in every micro-batch
    actor_records(spark, root).write.parquet(actors)
    sdf = reports.roles_with_actors(stream_feed(spark, feed_table_path(root, "roles")), spark.read.parquet(actors))
    return _drain_report(spark, "roles-with-actors", sdf, "append")


def stream_movie_director_join(spark: SparkSession, root: str) -> DataFrame:
    """Movie and director-link records joined on id when produced within an hour of each other."""
    base = run_dir(spark, "movie-director-join")
    out = f"{base}/result"
    movies_feed, links_feed = (stream_feed(spark, feed_table_path(root, topic)) for topic in ("movies", "directors"))
    drain(append_movie_director_pairs(movies_feed, links_feed, out, f"{base}/checkpoint", available_now=True))
    return read_batches(spark, out, StructType.fromDDL(PAIR_DDL))


def upsert_movies_table(spark: SparkSession, root: str) -> DataFrame:
    """Merge the movie stream into a table keyed by id; returns the table after draining."""
    base = run_dir(spark, "movie-upsert")
    table = f"{base}/movies_by_id"
    records = stream_feed(spark, feed_table_path(root, "movies"))
    drain(start_movie_upsert(records, table, f"{base}/checkpoint", available_now=True))
    return read_movie_table(spark, table)


# -- graph analyses -------------------------------------------------------------

def costar_components(spark: SparkSession, root: str) -> DataFrame:
    """Co-star networks: each actor with the smallest actor id linked to it."""
    return graphs.costar_components(cast_pairs(spark, root))


def degrees_of_separation(spark: SparkSession, root: str) -> DataFrame:
    """Co-star distance from the most prolific actor."""
    return graphs.degrees_of_separation(cast_pairs(spark, root))


def actor_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of every actor on the actor-movie graph."""
    return graphs.actor_pagerank(cast_pairs(spark, root))


# -- learned models and sampling ------------------------------------------------

def predict_missing_gender(spark: SparkSession, root: str) -> DataFrame:
    """Gender learned from first names, scored for every person."""
    return models.predict_missing_gender(directors_export(spark, root), actors_export(spark, root))


def movie_score_model(spark: SparkSession, root: str) -> DataFrame:
    """Movie scores predicted from genre, year and cast size."""
    return models.movie_score_model(
        movie_state(spark, root), canonical_genres(spark, root), cast.cast_size_per_movie(role_records(spark, root))
    )


def movie_genre_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Movies grouped by genre mix, year and cast size."""
    return models.movie_genre_clusters(
        movie_state(spark, root), canonical_genres(spark, root), cast.cast_size_per_movie(role_records(spark, root))
    )


def actor_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Actors suggested to each director from their past collaborations."""
    return models.actor_recommendations(cast_pairs(spark, root), director_links(spark, root), movie_state(spark, root))


def stratified_movie_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A one-percent Bernoulli sample of (genre, movie) pairs, decided per pair by a seeded hash."""
    pairs = canonical_genres(spark, root).select("genre", "id")
    return bernoulli_sample(pairs, fraction, seed, ["genre", "id"])
