"""Small learned models over the catalogue, trained and applied with Spark ML.

All features are built with JVM expressions and hashed or assembled into
vectors; training runs distributed (logistic regression, gradient-boosted
trees, k-means), and scoring is a plain projection over every row.
Hold-out rows are those whose id is a multiple of five, so the split is
reproducible and independent of partitioning.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions import gender_class, lenient_int
from reelhouse.operators.relational import spread_out
from reelhouse.plans.movies import finite_score
from reelhouse.plans.people import people_with_kind


def held_out(id_col: str = "id"):
    return F.col(id_col) % 5 == 0


def people_first_names(raw_directors: DataFrame, raw_actors: DataFrame) -> DataFrame:
    """One row per kind and person id: gender class and first name of its chosen export row."""
    people = people_with_kind(raw_directors, raw_actors).select(
        "kind",
        lenient_int("id").cast("bigint").alias("id"),
        F.struct(F.col("index").try_cast("bigint").isNull().alias("no_idx"), F.col("index").try_cast("bigint").alias("idx"), "index", "first_name", "last_name", "gender", "year").alias("row"),
    )
    chosen = people.where(F.col("id").isNotNull()).groupBy("kind", "id").agg(F.min("row").alias("row"))
    return chosen.select(
        "kind", "id", gender_class("row.gender").alias("gender_class"), F.col("row.first_name").alias("first_name")
    )


def name_tokens(first_name, kind):
    """Sparse features of a first name: the name, its endings and beginnings, its inner
    character bi- and trigrams, and the kind."""
    name = F.lower(F.trim(first_name))
    padded = F.concat(F.lit("^"), name, F.lit("$"))
    feats = [F.concat(F.lit("n="), name), F.concat(F.lit("k="), kind)]
    for k in (1, 2, 3, 4):
        feats.append(F.concat(F.lit(f"s{k}="), F.substring(name, -k, k)))
        feats.append(F.concat(F.lit(f"p{k}="), F.substring(name, 1, k)))
    grams = [
        F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(padded) - (g - 1), F.lit(1))),
            lambda i, g=g: F.concat(F.lit(f"g{g}="), F.substring(padded, i, g)),
        )
        for g in (2, 3)
    ]
    return F.concat(F.array(*feats), *grams)


def name_shares(train: DataFrame) -> DataFrame:
    """Smoothed share of women per name, for names with a clear majority."""
    counts = train.groupBy("name").agg(F.sum("label").alias("women"), F.count(F.lit(1)).alias("people"))
    clear = counts.where(F.col("women") * 2 != F.col("people"))
    return clear.select("name", ((F.col("women") + 1) / (F.col("people") + 2)).alias("name_share"))


def _gender_scores(train: DataFrame, people: DataFrame) -> DataFrame:
    """``people`` with the shares of women that their name, the spelling model and all of ``train`` suggest."""
    model = LogisticRegression(maxIter=100, regParam=0.003, elasticNetParam=0.0).fit(train)
    overall = train.agg(F.avg("label")).first()[0]
    scored = model.transform(people).withColumns(
        {"model_share": vector_to_array("probability")[1], "overall_share": F.lit(overall)}
    )
    return scored.join(name_shares(train), "name", "left")


def predict_missing_gender(raw_directors: DataFrame, raw_actors: DataFrame) -> DataFrame:
    """Learn gender from first names and score every person with a first name.

    Training rows are people of class F or M whose id is not a multiple of
    five.  A name that mostly one class bears there gets its own smoothed share
    of women.  For other names a logistic regression on the spelling decides,
    unless the share of women among all is right more often for the new names in
    a quarter of the training rows, as can be when they are few.
    ``predicted_class`` is 'F' from a ``p_female`` of 0.5 up.
    """
    people = people_first_names(raw_directors, raw_actors).where(F.col("first_name").isNotNull())
    people = people.withColumns(
        {"name": F.lower(F.trim("first_name")), "tokens": name_tokens(F.col("first_name"), F.col("kind"))}
    )
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 18)
    featured = tf.transform(people)
    train = featured.where(F.col("gender_class").isin("F", "M") & ~held_out()).withColumn(
        "label", (F.col("gender_class") == "F").cast("double")
    )
    quarter = F.col("id") % 5 == 1
    tried = _gender_scores(train.where(~quarter), train.where(quarter)).where("name_share IS NULL")

    def right(share: str):
        return F.count_if((F.col(share) >= 0.5) == (F.col("label") == 1))

    by_model, by_overall = tried.agg(right("model_share"), right("overall_share")).first()
    otherwise = "model_share" if by_model >= by_overall else "overall_share"
    p_female = F.coalesce("name_share", otherwise)
    return _gender_scores(train, featured).select(
        "kind",
        "id",
        "gender_class",
        p_female.alias("p_female"),
        F.when(p_female >= 0.5, "F").otherwise("M").alias("predicted_class"),
    )


def movie_features(state: DataFrame, genres: DataFrame, cast_sizes: DataFrame) -> tuple[DataFrame, list[str]]:
    """Per movie state: year, whether it is missing, genre code, cast size and the hashed genre mix.

    A missing year takes the mean of all years.  Genres are hashed into a
    fixed number of 0/1 features, however many names the data holds.
    """
    mixes = genres.groupBy("id").agg(F.collect_set("genre").alias("genres"))
    middle = state.agg(F.avg("year")).first()[0] or 0.0
    feats = (
        state.join(cast_sizes.select("id", "distinct_actors"), "id", "left")
        .join(mixes, "id", "left")
        .withColumn("genres", F.coalesce("genres", F.array().cast("array<string>")))
        .withColumn("cast_size", F.coalesce(F.col("distinct_actors"), F.lit(0)).cast("double"))
        .withColumn("genre_code", F.coalesce(F.col("genre_id"), F.lit(0)).cast("double"))
        .withColumn("year_d", F.coalesce(F.col("year").cast("double"), F.lit(float(middle))))
        .withColumn("year_missing", F.col("year").isNull().cast("double"))
    )
    mixed = HashingTF(inputCol="genres", outputCol="genre_mix", numFeatures=64, binary=True).transform(feats)
    return mixed, ["year_d", "year_missing", "genre_code", "cast_size", "genre_mix"]


def movie_score_model(state: DataFrame, genres: DataFrame, cast_sizes: DataFrame) -> DataFrame:
    """Gradient-boosted trees predicting a movie's score from genre, year and cast size.

    Rows are states with a finite score and a known year; the model never
    sees score or title as a feature.  Trained on ids that are not
    multiples of five; every row gets a prediction.
    """
    rows = state.where(finite_score() & F.col("year").isNotNull())
    feats, inputs = movie_features(rows, genres, cast_sizes)
    assembled = VectorAssembler(inputCols=inputs, outputCol="features").transform(feats)
    train = assembled.where(~held_out()).withColumn("label", F.col("score"))
    model = GBTRegressor(maxIter=20, maxDepth=4, stepSize=0.1, lossType="absolute", seed=7).fit(train)
    return model.transform(assembled).select("id", "score", F.col("prediction").alias("predicted"))


def movie_genre_clusters(state: DataFrame, genres: DataFrame, cast_sizes: DataFrame, k: int = 8) -> DataFrame:
    """Group movies by genre mix, release year and cast size with k-means.

    Features are scaled but not centred: distances are the same, and the mostly
    empty genre mixes stay sparse in the rows that k-means keeps in memory.
    """
    feats, inputs = movie_features(state, genres, cast_sizes)
    feats = feats.withColumn("cast_size", F.log1p("cast_size"))
    assembled = VectorAssembler(inputCols=inputs, outputCol="raw").transform(feats)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True).fit(assembled).transform(assembled)
    model = KMeans(k=k, seed=11, maxIter=30).fit(scaled)
    return model.transform(scaled).select(
        "id", "title", "year", F.col("cast_size").alias("log_cast_size"), F.col("prediction").alias("cluster")
    )


def actor_recommendations(pairs: DataFrame, links: DataFrame, state: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` actors to suggest to each director, from all of their past collaborations.

    Actors rank by the number of movies made together, then by the mean score
    of these movies, then by the latest year, then by id.  Unscored movies and
    movies without a year count as shared all the same.
    """
    known = state.select("id", F.when(finite_score(), F.col("score")).alias("score"), "year")
    together = (
        pairs.join(links.select("id", "director_id").distinct(), "id")
        .join(known, "id", "left")
        .select("director_id", "actor_id", "score", "year")
    )
    together = spread_out(together, "director_id", "actor_id").groupBy("director_id", "actor_id").agg(
        F.count(F.lit(1)).alias("shared_movies"), F.avg("score").alias("mean_score"), F.max("year").alias("latest_year")
    )
    order = Window.partitionBy("director_id").orderBy(
        F.desc("shared_movies"), F.desc_nulls_last("mean_score"), F.desc_nulls_last("latest_year"), "actor_id"
    )
    ranked = together.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(
        "director_id", F.col("rank").cast("int").alias("rank"), "actor_id", "shared_movies", "mean_score", "latest_year"
    )
