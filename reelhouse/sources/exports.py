"""Spreadsheet exports: CSV with a header, every column read as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.sources.tables import read_table

EXPORTS = ("director_extract", "actor_extract", "genre_extract")


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a comma-separated export with a header.

    No schema is declared or inferred: columns bind by header name and all
    are strings.  Empty fields are NULL, spaces are kept, the text ``NULL``
    stays text, and a blank header becomes ``_c0``.  A record ends with
    its line, so large files are read by many tasks.
    """
    return (
        spark.read.option("header", True)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a text-only frame as a CSV export that ``read_csv`` reads back unchanged.

    Leading and trailing spaces are kept (Spark trims them by default when
    writing) and quotes and commas are quoted.  NULL is written as an empty
    field; as in the spreadsheet exports an empty field reads back as NULL,
    so an empty string does too.
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escapeQuotes", True)
        .csv(path)
    )


def read_export(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read an export kept as a Parquet table of text columns."""
    return read_table(spark, root, name)
