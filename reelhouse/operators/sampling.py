"""Reproducible sampling that does not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPAN = 1 << 53


def uniform_hash(seed: int, *cols: str) -> Column:
    """A value in [0, 1) computed from the row's key columns and ``seed``.

    Unlike ``rand(seed)``, which depends on each row's position within its
    task, the value follows the key alone, so the same seed and input give
    the same sample however the data is split.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(_SPAN)).cast("double") / F.lit(float(_SPAN))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key: list[str]) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by its key."""
    return df.where(uniform_hash(seed, *key) < F.lit(fraction))
