"""Round trips through the CSV exports, the line publisher and the warehouse tables."""

from __future__ import annotations

import tempfile
from collections import Counter
from unittest.mock import MagicMock

import pytest

from reelhouse.plans.load import load_batch, publish_lines, stored_figures
from reelhouse.schemas import table_schema
from reelhouse.sources.exports import read_csv, write_csv
from reelhouse.sources.feeds import read_topic
from reelhouse.sources.warehouse import CSV, JSON, ORC, PARQUET, append_table, create_tables, read_warehouse_table
from reelhouse.streaming.sinks import write_batch

# Names and values below are made up for the test.
ROWS = [
    ("0", "1", "Ada", "Stone", "F", "1999"),
    ("1", "2", " Bea", "O'Neil ", " F", "1999.9"),
    ("2", "3", None, "Vale", "F", None),
    ("3", "4", "", "Comma, Jr.", "F", "n/a"),
    ("4", "5", 'Quote "Q"', "NULL", "female", "  2001 "),
    ("5", "6", "Łucja", "李", "f", "19xx"),
]
SCHEMA = "index string, id string, first_name string, last_name string, gender string, year string"


def test_csv_export_round_trip_keeps_every_value(spark):
    base = tempfile.mkdtemp(prefix="csv-test-")
    df = spark.createDataFrame(ROWS, SCHEMA)
    write_csv(df, f"{base}/actors.csv")
    back = read_csv(spark, f"{base}/actors.csv")
    assert back.columns == df.columns
    # an empty field means NULL in the exports, so the empty first name comes back as NULL
    expected = [tuple(None if v == "" else v for v in r) for r in ROWS]
    assert Counter(map(tuple, back.collect())) == Counter(expected)


def test_publish_lines_sends_every_line(spark):
    base = tempfile.mkdtemp(prefix="publish-test-")
    lines = ["id;title;year;score;genre_id", "1;Dawn;1999;7.3;4", "", "1;Dawn;1999;7.3;4", "2;Été;2001;8.5;1"]
    with open(f"{base}/lines.txt", "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    got = publish_lines(spark, f"{base}/lines.txt", f"{base}/topic")
    assert Counter(bytes(r.value) for r in got.collect()) == Counter(line.encode("utf-8") for line in lines)


def test_warehouse_create_is_idempotent_and_append_counts(spark):
    base = tempfile.mkdtemp(prefix="warehouse-test-")
    create_tables(spark, base)
    create_tables(spark, base)
    assert read_warehouse_table(spark, base, "movies").count() == 0
    rows = spark.createDataFrame([(1, "Dawn", 1999, 7.3, 4)], "id int, title string, year int, score float, genre_id int")
    assert append_table(rows, base, "movies") == 1
    assert append_table(rows, base, "movies") == 1
    stored = read_warehouse_table(spark, base, "movies")
    assert stored.schema.simpleString() == "struct<index:bigint,id:bigint,title:string,year:bigint,score:double,genre_id:bigint>"
    assert [tuple(r) for r in stored.collect()] == [(None, 1, "Dawn", 1999, 7.300000190734863, 4)] * 2


def test_load_batch_appends_in_order_and_reruns_append_again(spark):
    base = tempfile.mkdtemp(prefix="load-test-")
    people = spark.createDataFrame(ROWS, SCHEMA)
    write_csv(people.withColumn("_c0", people["index"]), f"{base}/directors.csv")
    write_csv(people, f"{base}/actors.csv")
    write_csv(spark.createDataFrame([("0", "1", "Drama", "1999"), ("1", "2", None, "2000")], "index string, id string, genre string, year string"), f"{base}/genres.csv")
    first = {r.table_name: r.rows_appended for r in load_batch(spark, f"{base}/directors.csv", f"{base}/actors.csv", f"{base}/genres.csv", f"{base}/wh").collect()}
    assert first == {"directors": 1, "actors": 1, "movies_genres": 1, "female_count": 1}
    load_batch(spark, f"{base}/directors.csv", f"{base}/actors.csv", f"{base}/genres.csv", f"{base}/wh")
    assert read_warehouse_table(spark, f"{base}/wh", "female_count").count() == 2
    assert [tuple(r) for r in read_warehouse_table(spark, f"{base}/wh", "female_count").limit(1).collect()] == [(1999, 1, 1)]


def test_kafka_source_is_requested_by_name(spark):
    # no Kafka connector is installed here: the reader must ask Spark for the "kafka" source
    with pytest.raises(Exception, match="(?i)kafka"):
        read_topic(spark, "broker:9092", "roles", min_partitions=4, max_offsets_per_trigger=1000)


@pytest.mark.parametrize("stored", [PARQUET, ORC, JSON, CSV], ids=lambda f: f.name)
def test_formats_keep_every_value(spark, tmp_path, stored):
    """Batch appends and stream batches share a table and read back exactly, in any format."""
    # Texts made up for this test.
    texts = [None, "", " a ", 'say "hi"', 'back\\slash\\"', "line\r\n", "a\nb\rc", ",;'", "é漢", "\t", "null", "#x", "\\", '"']
    rows = [(None, i, t, 2000 + i, float("inf") if i % 2 else 7.300000190734863, None) for i, t in enumerate(texts)]
    movies = spark.createDataFrame(rows, table_schema("movies"))
    create_tables(spark, str(tmp_path), stored=stored)
    assert append_table(movies, str(tmp_path), "movies", stored) == len(rows)
    write_batch(movies, f"{tmp_path}/movies", "stream-0", stored)
    write_batch(movies, f"{tmp_path}/movies", "stream-0", stored)
    got = Counter(tuple(r) for r in read_warehouse_table(spark, str(tmp_path), "movies", stored).collect())
    assert got == Counter(rows + rows)
    figures = {r.table_name: tuple(r)[2:] for r in stored_figures(spark, str(tmp_path), stored).collect()}
    assert len(figures) == 7 and figures["roles"] == (0, 0, 0)
    assert figures["movies"] == (2 * len(rows), 4 * len(rows) + 2, 2 * sum(len(t or "") for t in texts))


def test_topic_options_reach_the_reader():
    """A stand-in for the session records what the reader is asked for."""
    session = MagicMock()
    reader = session.readStream.format.return_value
    reader.option.return_value = reader
    read_topic(session, "broker:9092", "roles", min_partitions=4, max_offsets_per_trigger=1000, options={"failOnDataLoss": "false"})
    session.readStream.format.assert_called_once_with("kafka")
    assert {call.args for call in reader.option.call_args_list} == {
        ("kafka.bootstrap.servers", "broker:9092"), ("subscribe", "roles"), ("startingOffsets", "earliest"),
        ("minPartitions", 4), ("maxOffsetsPerTrigger", 1000), ("failOnDataLoss", "false"),
    }
    reader.load.return_value.select.assert_called_once_with("offset", "partition", "timestamp", "value")
