"""String rules of the data set: names, categories, genders and keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Titles that imply a gender, compared trimmed and in lower case.
MALE_TITLES = ["mr"]
FEMALE_TITLES = ["mrs", "ms", "miss"]

# Canonical lower-case version-4 UUID: 8-4-4-4-12 hex digits, version digit 4,
# variant digit one of 8, 9, a, b.
UUID_V4_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_token(c: Column | str, index: int) -> Column:
    """Token ``index`` (0-based) of a name split at every single space.

    'Mary Ann Lee' gives 'Mary' and 'Ann'; 'Al  Bo' gives 'Al' and '';
    a missing token is NULL.
    """
    return F.get(F.split(_col(c), " ", -1), index)


def name_token_count(c: Column | str) -> Column:
    """Number of parts of a name split at every single space; NULL for NULL or ''."""
    c = _col(c)
    return F.when(c != "", F.size(F.split(c, " ", -1)))


def name_concat(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name; nothing trimmed."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def first_category(c: Column | str) -> Column:
    """Text before the first comma, untrimmed; all of it without a comma."""
    return F.substring_index(_col(c), ",", 1)


def normalise_gender(c: Column | str) -> Column:
    """Trimmed, lower-cased gender with 'f' and 'm' spelled out."""
    g = F.lower(F.trim(_col(c)))
    return (
        F.when(g == "f", F.lit("female"))
        .when(g == "m", F.lit("male"))
        .otherwise(g)
    )


def gender_from_title(c: Column | str) -> Column:
    """Gender a title implies, or NULL when it implies none."""
    t = F.lower(F.trim(_col(c)))
    return (
        F.when(t.isin(MALE_TITLES), F.lit("male"))
        .when(t.isin(FEMALE_TITLES), F.lit("female"))
    )


def is_canonical_uuid(c: Column | str) -> Column:
    return _col(c).rlike(UUID_V4_PATTERN)
