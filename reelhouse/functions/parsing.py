"""Scalar column expressions for cleaning exports and parsing feed payloads.

Every function returns a ``Column`` built from Spark built-ins, so the
expressions stay inside whole-stage code generation and behave the same
whether ANSI mode is on or off.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

WHITE_SPACE = " \t\r\n\x0b\x0c"

# Text accepted as an integer: optional sign and digits, optionally a '.'
# and more digits, with surrounding white space.  Group 1 is the integer part.
LENIENT_INT_PATTERN = r"^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$"

# Text accepted as a score: a decimal number with an optional exponent, NaN or Infinity.
FLOAT_PATTERN = r"^(?i:[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|[+-]?infinity)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: Column | str) -> Column:
    """Text to a 32-bit integer, truncating a decimal part.

    ``'1999.9'`` gives 1999, ``' 12 '`` gives 12; junk, ``'1e3'``, NULL
    and values outside the 32-bit range give NULL.
    """
    digits = F.regexp_extract(_col(c), LENIENT_INT_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("int"))


def lenient_float(c: Column | str) -> Column:
    """Text to a 32-bit float, widened exactly to double.

    Surrounding white space (line terminators included) is ignored;
    ``NaN`` and ``Infinity`` are accepted, anything else gives NULL, so
    ``'7.3'`` becomes 7.300000190734863, and ``'7,3'`` and ``'inf'`` NULL.
    """
    text = F.trim(_col(c), F.lit(WHITE_SPACE))
    return F.when(text.rlike(FLOAT_PATTERN), text.try_cast("float").cast("double"))


def payload_text(c: Column | str) -> Column:
    """Message bytes read as UTF-8; invalid bytes become U+FFFD."""
    return F.make_valid_utf8(_col(c).cast("string"))


def split_fields(c: Column | str, sep: str = ";") -> Column:
    """Split on every ``sep`` with no quoting; empty pieces are kept."""
    return F.split(_col(c), re.escape(sep), -1)


def field_at(fields: Column | str, i: int) -> Column:
    """Zero-based array element, NULL past the end (never throws)."""
    return F.get(_col(fields), F.lit(i))


def full_name(first: Column | str, last: Column | str) -> Column:
    """``first + ' ' + last`` verbatim; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def gender_class(c: Column | str) -> Column:
    """Unify gender spellings: 'F' for f/female, 'M' for m/male, else NULL.

    Comparison ignores surrounding white space and case.
    """
    g = F.lower(F.trim(_col(c), F.lit(WHITE_SPACE)))
    return F.when(g.isin("f", "female"), F.lit("F")).when(g.isin("m", "male"), F.lit("M"))


def _fold_text(s: str | None) -> str | None:
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFC", s).split()).casefold()


@F.pandas_udf(StringType())
def _fold(texts: pd.Series) -> pd.Series:
    """Unicode NFC, trimmed, inner white-space runs made one space, case-folded.

    Spark has no Unicode normalisation built-in, so this one step runs as an
    Arrow-batched pandas UDF; everything around it stays in the JVM.
    """
    return texts.map(_fold_text, na_action="ignore")


def title_key(c: Column | str) -> Column:
    """Key under which titles that differ only in case or spacing match."""
    return _fold(_col(c))


def name_key(first: Column | str, last: Column | str) -> Column:
    """Key under which person names that differ in case, accents' encoding or spacing match."""
    return _fold(full_name(first, last))
