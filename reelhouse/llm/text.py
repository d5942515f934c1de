"""Text helpers shared by the operators: ASCII case folding, word splitting, lineage cuts."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.session import shared_dir

#: Everything but letters, digits and characters beyond ASCII separates words.
SYMBOLS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: ASCII white space.
SPACES = r"[\x20\x09-\x0D]+"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is; NULL becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_words(text: Column, separators: str = SYMBOLS) -> Column:
    """The words between runs of ``separators``; an empty array for NULL and for text without words."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder.

    Later steps read the stored rows, so they survive lost executors, and a
    join that reads them on one side can still have its hot keys split by
    adaptive execution, which an aggregate directly below the join prevents.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def words_of(text: str | None) -> list[bytes]:
    """In a Python worker, what ``split_words(lower_ascii(text))`` gives in Spark."""
    return _WORD.findall((text or "").encode("utf-8", "surrogatepass").translate(_LOWER))
