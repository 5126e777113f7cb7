"""Lenient casts from CSV text, as the loader applies them.

Bad text never raises: it becomes NULL, the way a non-ANSI cast behaves, so
one malformed value cannot stop a load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole text of an integer column: optional spaces, optional sign, digits,
# an optional fraction that is dropped, optional spaces.
INT_TEXT_PATTERN = r"^ *([+-]?[0-9]+)([.][0-9]*)? *$"

# A decimal or scientific number with optional sign, after trimming.
FLOAT_TEXT_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Special floating-point spellings, compared in lower case.
FLOAT_SPECIAL_PATTERN = r"^[+-]?(nan|inf|infinity)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_as_null(c: Column | str) -> Column:
    """An empty field is NULL, as a CSV reader gives it."""
    return F.nullif(_col(c), F.lit(""))


def lenient_int(c: Column | str) -> Column:
    """Integer part of a plain decimal text; NULL for anything else.

    '42.7' gives 42, ' 37 ' gives 37, '+7' gives 7; 'abc', '.5', '1e2' and
    values outside the 32-bit range give NULL.
    """
    digits = F.regexp_extract(_col(c), INT_TEXT_PATTERN, 1)
    return F.nullif(digits, F.lit("")).try_cast("int")


def lenient_float32(c: Column | str) -> Column:
    """Text to a 32-bit float after trimming white space; NULL when not a number."""
    text = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    ok = text.rlike(FLOAT_TEXT_PATTERN) | F.lower(text).rlike(FLOAT_SPECIAL_PATTERN)
    return F.when(ok, text.try_cast("float"))
