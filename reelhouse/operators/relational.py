"""Thin relational helpers used by the load pipelines.

Each is one DataFrame call; they exist so the pipelines read as the steps
of the load, while Spark does the work (filters reach the scan, projections
collapse, counts aggregate map-side).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_columns(df: DataFrame, *cols: str | Column) -> DataFrame:
    """Project and reorder columns."""
    return df.select(*cols)


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Keep rows whose column equals a literal exactly (NULL never matches)."""
    return df.where(F.col(col) == F.lit(value))


def drop_missing(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows whose listed columns are NULL or NaN; empty strings are kept."""
    return df.na.drop(subset=cols)


def count_by(df: DataFrame, key: str | Column, alias: str) -> DataFrame:
    """``COUNT(*)`` per key, NULL a group of its own; partial counts run before the shuffle."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(alias))


def join_on_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner equi-join keeping one copy of the key; rows with a NULL key drop out."""
    return left.join(right, key, "inner")


def spread_out(df: DataFrame, *keys: str) -> DataFrame:
    """Rows with equal keys in one partition, over all of the session's shuffle partitions.

    Adaptive execution merges partitions up to a compressed size, whose rows can
    take very much more memory in a hash map or sort; it leaves these as they are.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Global ascending sort on a key, NULLs first."""
    return df.orderBy(F.asc_nulls_first(key))


def sort_by_count(df: DataFrame, count_col: str) -> DataFrame:
    """Global descending sort of group counts (no tie-break)."""
    return df.orderBy(F.desc(count_col))
