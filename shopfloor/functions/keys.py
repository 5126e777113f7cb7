"""Seeded, partition-independent random draws and surrogate keys.

``rand(seed)`` and ``uuid()`` change with the partitioning and on a task
retry, so a lost executor could hand out different keys the second time.
These expressions hash the row's own identity with a seed instead: the same
seed gives the same values on any cluster size and after any retry.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Stands for a NULL part, so that a NULL neither nulls the whole key nor
# collides with a real value (text holds no NUL character).
NULL_PART = "\u0000"


def _token(seed: str | int, stream: str, *parts: Column) -> Column:
    cols = [F.lit(f"{seed}:{stream}")]
    for p in parts:
        cols += [F.lit(":"), F.coalesce(p.cast("string"), F.lit(NULL_PART))]
    return F.md5(F.concat(*cols))


def hash_draw(seed: str | int, stream: str, *parts: Column) -> Column:
    """A uniform non-negative BIGINT below 16**15 for the given row identity."""
    return F.conv(F.substring(_token(seed, stream, *parts), 1, 15), 16, 10).cast("bigint")


def uuid_v4(seed: str | int, stream: str, *parts: Column) -> Column:
    """A version-4 UUID string laid out from an MD5 of seed, stream and parts.

    Hex digit 13 becomes '4' and digit 17 one of '8', '9', 'a', 'b', so the
    result is a canonical version-4 UUID.
    """
    h = _token(seed, stream, *parts)
    variant = F.element_at(
        F.array(*[F.lit(v) for v in "89ab"]),
        (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1,
    )
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"),
        F.substring(h, 9, 4), F.lit("-4"),
        F.substring(h, 14, 3), F.lit("-"),
        variant, F.substring(h, 18, 3), F.lit("-"),
        F.substring(h, 21, 12),
    )
