"""Column rules and helpers shared by the text operators."""

from __future__ import annotations

import string

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType


def folded(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is; null becomes empty."""
    return F.translate(
        F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )


@F.arrow_udf(LongType())
def word_count(text: pa.Array) -> pa.Array:
    """Words in UTF-8 text given as binary, split at space and the ASCII controls 9 to 13."""
    return pa.array([len(t.split()) if t else 0 for t in text.to_pylist()], pa.int64())
