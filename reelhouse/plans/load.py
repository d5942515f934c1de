"""The batch load and the bulk feed publisher.

``load_batch`` reads the three CSV exports and appends the directors,
actors, movies_genres and female_count tables, in that order; a table is
written only after the one before it succeeded, so a failure leaves the
earlier tables loaded.  Reruns append the same rows again, as an
append-only warehouse does; ``refresh_batch_tables`` brings the tables up to
date instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans.exports import female_count, female_people, movie_genres
from reelhouse.schemas import FEEDS, TABLE_DDL
from reelhouse.sources.exports import read_csv
from reelhouse.sources.warehouse import (
    LOAD_COLUMN,
    PARQUET,
    BatchLoad,
    TableFormat,
    append_table,
    batch_loads,
    conform,
    create_tables,
    file_names,
    file_writer,
    path_exists,
    read_warehouse_table,
    table_location,
)
from reelhouse.streaming.ingest import ingest_all
from reelhouse.streaming.sinks import write_batch

LOAD_ORDER = ("directors", "actors", "movies_genres", "female_count")
#: The loads of exports are numbered under this name, so that a refresh can replace them.
EXPORTS = "exports"


def export_tables(spark: SparkSession, directors_csv: str, actors_csv: str, genres_csv: str) -> dict[str, DataFrame]:
    """The rows that the three exports give for each table, in load order."""
    directors = read_csv(spark, directors_csv)
    actors = read_csv(spark, actors_csv)
    return {
        "directors": female_people(directors),
        "actors": female_people(actors),
        "movies_genres": movie_genres(read_csv(spark, genres_csv)),
        "female_count": female_count(directors, actors),
    }


def next_load(spark: SparkSession, warehouse: str, table: str, stored: TableFormat) -> int:
    """The number of a table's next load of exports; only one job at a time may load them."""
    path = table_location(warehouse, table)
    if not path_exists(spark, path):
        return 0
    loads = batch_loads(file_names(spark, path, stored))[0]
    return max((load.last + 1 for load in loads if load.stream == EXPORTS), default=0)


def load_batch(
    spark: SparkSession,
    directors_csv: str,
    actors_csv: str,
    genres_csv: str,
    warehouse: str,
    stored: TableFormat = PARQUET,
) -> DataFrame:
    """Load the three exports; returns ``table_name, rows_appended`` per written table.

    The yearly counts read the exports before the NULL-name filter, so
    nameless and repeated female rows count there but are not stored in
    the people tables.
    """
    frames = export_tables(spark, directors_csv, actors_csv, genres_csv)
    written = []
    for name in LOAD_ORDER:
        number = next_load(spark, warehouse, name, stored)
        load = BatchLoad(EXPORTS, number, number)
        written.append((name, append_table(frames[name], warehouse, name, stored, load.load_id)))
    return spark.createDataFrame(written, "table_name STRING, rows_appended BIGINT")


def row_changes(old: DataFrame, new: DataFrame) -> tuple[int, int, int]:
    """Rows of ``old``, rows that ``new`` has more of, and rows that it has fewer of.

    Whole rows are compared with their number of copies; NULLs are equal.
    """
    sides = old.withColumn("change", F.lit(-1)).unionByName(new.withColumn("change", F.lit(1)))
    copies = sides.groupBy(*old.columns).agg(F.sum("change").alias("change"), F.count_if(F.col("change") < 0).alias("before"))
    figures = copies.agg(
        F.sum("before"), F.sum(F.greatest("change", F.lit(0))), F.sum(F.greatest(-F.col("change"), F.lit(0)))
    ).first()
    return tuple(n or 0 for n in figures)


def refresh_batch_tables(
    spark: SparkSession,
    directors_csv: str,
    actors_csv: str,
    genres_csv: str,
    warehouse: str,
    stored: TableFormat = PARQUET,
) -> DataFrame:
    """Bring the four tables of ``load_batch`` to what newer exports say.

    Afterwards each table holds what a load of these exports alone would have
    written.  Returns ``table_name, rows_before, added, removed, rows_after``;
    a changed row counts as one removed and one added.

    A table that differs gets one new load that takes the place of all earlier
    loads of exports in the moment its write commits, so readers never see a
    half-refreshed or doubled table, and a refresh that stopped can run again.
    A table that doesn't differ isn't written.  The replaced files stay on disk
    for readers that still use them; a retention job of the storage may remove
    them.
    """
    frames = export_tables(spark, directors_csv, actors_csv, genres_csv)
    create_tables(spark, warehouse, LOAD_ORDER, stored)
    figures = []
    for name in LOAD_ORDER:
        before, added, removed = row_changes(read_warehouse_table(spark, warehouse, name, stored), conform(frames[name], name))
        after = before + added - removed
        if added or removed:
            load_id = BatchLoad(EXPORTS, 0, max(1, next_load(spark, warehouse, name, stored))).load_id
            path = table_location(warehouse, name)
            if after:
                write_batch(conform(frames[name], name), path, load_id, stored)
            else:  # a partitioned write of no rows would leave no load behind
                file_writer(conform(frames[name], name), stored).save(f"{path}/{LOAD_COLUMN}={load_id}")
        figures.append((name, before, added, removed, after))
    ddl = "table_name STRING, rows_before BIGINT, added BIGINT, removed BIGINT, rows_after BIGINT"
    return spark.createDataFrame(figures, ddl)


def publish_lines(spark: SparkSession, path: str, sink: str, *, kafka: dict[str, str] | None = None) -> DataFrame:
    """Publish every line of a text file as one keyless record.

    Lines are split on '\\n' only; header, empty and repeated lines are all
    sent, as UTF-8 bytes without the terminator.  With ``kafka`` options
    (``kafka.bootstrap.servers``, ``topic``) the records go to Kafka, whose
    writer fails the job on a send error; otherwise ``sink`` is a Parquet
    folder of ``value`` records.  Returns the published records read back
    from a Parquet sink.
    """
    records = spark.read.option("lineSep", "\n").text(path).select(F.encode("value", "UTF-8").alias("value"))
    if kafka:
        writer = records.write.format("kafka")
        for key, value in kafka.items():
            writer = writer.option(key, value)
        writer.save()
        return records
    records.write.mode("errorifexists").parquet(sink)
    return spark.read.parquet(sink)


def run_all_loads(
    spark: SparkSession,
    directors_csv: str,
    actors_csv: str,
    genres_csv: str,
    feeds: dict[str, DataFrame],
    warehouse: str,
    checkpoints: str,
    *,
    available_now: bool = True,
    stored: TableFormat = PARQUET,
) -> DataFrame:
    """Create the seven tables, run the batch load, then the three stream ingests.

    ``feeds`` maps topic ('movies', 'roles', 'directors') to a record
    stream.  With ``available_now`` the streams drain their backlog and
    stop; a failing stream stops the others and fails the run.  Returns
    ``table_name, rows`` for every table afterwards.
    """
    create_tables(spark, warehouse, stored=stored)
    load_batch(spark, directors_csv, actors_csv, genres_csv, warehouse, stored)
    ingest_all(feeds, warehouse, checkpoints, available_now=available_now, stored=stored)
    counts = [(name, read_warehouse_table(spark, warehouse, name, stored).count()) for name in TABLE_DDL]
    return spark.createDataFrame(counts, "table_name STRING, rows BIGINT")


def stored_figures(spark: SparkSession, warehouse: str, stored: TableFormat = PARQUET) -> DataFrame:
    """What each of the seven tables holds when read back: rows, NULL values and characters of text."""
    out = None
    for name in TABLE_DDL:
        table = read_warehouse_table(spark, warehouse, name, stored)
        nulls = sum((F.col(c).isNull().cast("int") for c in table.columns), F.lit(0))
        texts = [F.coalesce(F.char_length(c), F.lit(0)) for c, kind in table.dtypes if kind == "string"]
        figures = table.select(nulls.alias("nulls"), sum(texts, F.lit(0)).cast("bigint").alias("length")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum("nulls"), F.lit(0)).alias("null_values"),
            F.coalesce(F.sum("length"), F.lit(0)).alias("text_length"),
        )
        row = figures.select(F.lit(stored.name).alias("format"), F.lit(name).alias("table_name"), "*")
        out = row if out is None else out.unionByName(row)
    return out
