"""The typed, append-only warehouse tables, kept as Parquet folders or in another file format.

A warehouse is a root folder holding one sub-folder per table.  Writers
cast to the declared schema with ``DataFrame.to`` (which also adds the
always-NULL ``movies.index`` column and widens ints and floats).
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelhouse.schemas import TABLE_DDL, table_schema


@dataclass(frozen=True)
class TableFormat:
    """A file format of Spark and the options that its writer and its reader get.

    With ``escaped``, backslashes and line ends in text are written as ``\\\\``,
    ``\\n`` and ``\\r``, so that each row stays on one line.
    """

    name: str = "parquet"
    write_options: dict[str, str] = field(default_factory=dict)
    read_options: dict[str, str] = field(default_factory=dict)
    escaped: bool = False


PARQUET = TableFormat()
ORC = TableFormat("orc")
JSON = TableFormat("json")
#: NULL is ``\N``, which no escaped text can be; quotes are doubled and spaces kept.
CSV = TableFormat(
    "csv",
    {"nullValue": "\\N", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"},
    {"nullValue": "\\N", "escape": '"'},
    escaped=True,
)


def _escape(text: Column) -> Column:
    for plain, code in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def _unescape(text: Column) -> Column:
    def line_ends(piece: Column) -> Column:
        return F.replace(F.replace(piece, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))

    return F.array_join(F.transform(F.split(text, r"\\\\", -1), line_ends), "\\")


def _texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    return df.withColumns({c: change(F.col(c)) for c, kind in df.dtypes if kind == "string"})


def file_writer(df: DataFrame, stored: TableFormat = PARQUET) -> DataFrameWriter:
    """A writer of ``df`` in the given format."""
    rows = _texts(df, _escape) if stored.escaped else df
    return rows.write.format(stored.name).options(**stored.write_options)


def table_location(warehouse: str, table: str) -> str:
    return f"{warehouse.rstrip('/')}/{table}"


def create_tables(
    spark: SparkSession, warehouse: str, tables: tuple[str, ...] = tuple(TABLE_DDL), stored: TableFormat = PARQUET
) -> list[str]:
    """Create each warehouse table as an empty typed folder unless it already exists."""
    for name in tables:
        file_writer(spark.createDataFrame([], table_schema(name)), stored).mode("ignore").save(table_location(warehouse, name))
    return list(tables)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Reorder, widen and complete columns to the table's declared schema."""
    return df.to(table_schema(table))


LOAD_COLUMN = "load_id"


def save_table(df: DataFrame, table: str, format: str, mode: str = "append", **options: str) -> None:
    """Append ``df`` to ``table`` through any Spark data source, such as a warehouse connector.

    ``options`` go to the source as they are (its table name, staging
    folder, credentials and so on).
    """
    conform(df, table).write.format(format).mode(mode).options(**options).save()


def append_table(
    df: DataFrame, warehouse: str, table: str, stored: TableFormat = PARQUET, load_id: str | None = None
) -> int:
    """Append ``df`` to a table and return the number of rows this write added.

    Each append lands in its own ``load_id=<id>`` folder, so the input is
    computed once and the rows of this load are counted in that folder alone
    (for Parquet, from its footers); readers hide the column.
    """
    load_id = load_id or uuid.uuid4().hex
    location = table_location(warehouse, table)
    rows = conform(df, table).withColumn(LOAD_COLUMN, F.lit(load_id))
    file_writer(rows, stored).mode("append").partitionBy(LOAD_COLUMN).save(location)
    written = f"{location}/{LOAD_COLUMN}={load_id}"
    if not path_exists(df.sparkSession, written):
        return 0
    return read_files(df.sparkSession, written, table_schema(table), stored).count()


#: The load id of a stream's batch, or of all batches from one to another after they have been merged.
BATCHES = re.compile(rf"/{LOAD_COLUMN}=([^/]+)-(\d+)(?:\.\.(\d+))?/[^/]+$")


class BatchLoad(NamedTuple):
    """A stream's batches from ``first`` to ``last``, stored in one folder."""

    stream: str
    first: int
    last: int

    @property
    def load_id(self) -> str:
        return f"{self.stream}-{self.first}" + (f"..{self.last}" if self.last > self.first else "")


def batch_loads(files: Iterable[str]) -> tuple[list[BatchLoad], list[BatchLoad]]:
    """The loads that make up the streams' part of a table, in order, and those that a merged load has replaced."""
    found = {BatchLoad(m[1], int(m[2]), int(m[3] or m[2])) for m in map(BATCHES.search, files) if m}
    current, replaced = [], []
    for load in sorted(found, key=lambda b: (b.stream, b.first, -b.last)):
        inside = current and current[-1].stream == load.stream and load.last <= current[-1].last
        (replaced if inside else current).append(load)
    return current, replaced


def file_names(spark: SparkSession, path: str, stored: TableFormat = PARQUET) -> list[str]:
    """All data files under ``path``, those of replaced loads included."""
    return spark.read.schema("none INT").format(stored.name).load(path).inputFiles()


def read_files(spark: SparkSession, path: str, schema: StructType, stored: TableFormat = PARQUET) -> DataFrame:
    """The rows under ``path`` with the columns of ``schema``; bookkeeping columns and replaced loads are hidden.

    Which loads are replaced is read from the same listing of files as the
    rows, so a merge that ends meanwhile neither hides nor doubles any.
    """
    files = spark.read.schema(schema).format(stored.name).options(**stored.read_options).load(path)
    if LOAD_COLUMN in files.columns:
        replaced = batch_loads(files.inputFiles())[1]
        if replaced:
            files = files.where(~F.col(LOAD_COLUMN).isin([b.load_id for b in replaced]))
    files = files.select(*schema.fieldNames())
    return _texts(files, _unescape) if stored.escaped else files


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path``, on whatever file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def read_hours(spark: SparkSession, path: str, schema: StructType, hours: Iterable[int]) -> DataFrame:
    """Rows of the given hours of a table partitioned by ``hour``; no other hour's files are even listed."""
    found = [folder for h in sorted(hours) if path_exists(spark, folder := f"{path}/hour={h}")]
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*found).select(*schema.fieldNames())


def read_warehouse_table(spark: SparkSession, warehouse: str, table: str, stored: TableFormat = PARQUET) -> DataFrame:
    """Read a table back with its declared schema."""
    return read_files(spark, table_location(warehouse, table), table_schema(table), stored)


def create_warehouse_tables(spark: SparkSession, warehouse: str) -> list[str]:
    """Create all seven warehouse tables that are absent (directors, actors, movies_genres,
    female_count, movies, roles, movies_directors)."""
    return create_tables(spark, warehouse)
