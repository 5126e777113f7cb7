"""Column expressions shared by the jobs.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation.
"""

from shopfloor.functions.casts import lenient_float32, lenient_int, empty_as_null
from shopfloor.functions.keys import hash_draw, uuid_v4
from shopfloor.functions.text import (
    first_category,
    gender_from_title,
    is_canonical_uuid,
    name_concat,
    name_token,
    name_token_count,
    normalise_gender,
)

__all__ = [
    "empty_as_null",
    "first_category",
    "gender_from_title",
    "hash_draw",
    "is_canonical_uuid",
    "lenient_float32",
    "lenient_int",
    "name_concat",
    "name_token",
    "name_token_count",
    "normalise_gender",
    "uuid_v4",
]
