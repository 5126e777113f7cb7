"""Joins of a fact table to a dimension that hold up under skewed keys.

Two tools, both plain DataFrame plans:

``bounded_broadcast`` broadcasts a side only after counting it against a row
limit; beyond the limit it leaves the strategy to Catalyst and AQE.

``hot_key_join`` joins a fact table to a dimension with one row per key when
a few keys may hold a large share of the fact rows (one product in ten
purchases, one buyer in a third of them, or worse).  ``hot_keys`` finds the
keys above ``1 / max_hot_keys`` of the rows from a Bernoulli sample of a fixed
number of rows, so detection costs one single-column scan and a small
aggregate rather than a shuffle of every distinct key.  The hot list has a
proven size bound (at most ``2 * max_hot_keys`` keys) and is broadcast; each
hot key is spread over ``salts`` sub-keys.  Only the dimension rows of hot
keys are replicated, ``salts`` times each; cold keys join as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.operators.lineage import as_table

DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_SALTS = 32
DEFAULT_MAX_HOT_KEYS = 256
DEFAULT_SAMPLE_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    The count is one small job over an already reduced side; it is the
    explicit size check that makes the broadcast safe at any scale.  The
    side is written once to shared storage, so the join does not compute it
    again and no later query meets a cached copy of it.
    """
    df = as_table(df, "broadcast-side")
    if df.count() <= max_rows:  # read from the stored files' footers
        return F.broadcast(df)
    return df


def hot_keys(
    source: DataFrame,
    key: str,
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
    sample_rows: int = DEFAULT_SAMPLE_ROWS,
) -> DataFrame:
    """Keys of ``source`` likely to hold more than ``1 / max_hot_keys`` of its rows.

    Up to ``sample_rows`` rows every key is counted exactly and a key is hot
    above ``rows // max_hot_keys``.  Beyond that the counts come from a
    Bernoulli sample of about ``sample_rows`` rows and a key is hot above half
    its expected sample count at the limit share.  A key at the limit then
    expects thousands of sampled rows, so missing it is vanishingly unlikely,
    and at most (sample size / threshold), about ``2 * max_hot_keys``, keys
    can pass.  NULL keys are never hot (they match nothing).
    """
    keys = source.select(key).where(F.col(key).isNotNull())
    n_rows = keys.count()
    if n_rows <= sample_rows:
        sample, threshold = keys, max(1, n_rows // max_hot_keys)
    else:
        fraction = sample_rows / n_rows
        sample = keys.sample(withReplacement=False, fraction=fraction, seed=1729)
        threshold = max(1, sample_rows // (2 * max_hot_keys))
    counts = sample.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") > threshold).select(key)


def hot_key_join(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    how: str = "left",
    salts: int = DEFAULT_SALTS,
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
    key_source: DataFrame | None = None,
    sample_rows: int = DEFAULT_SAMPLE_ROWS,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join ``fact`` to ``dim`` (unique on ``dim_key``) with hot keys salted.

    Column names of the two sides must not overlap apart from the keys; the
    result holds the fact columns followed by the dimension columns other
    than ``dim_key``.  ``how`` is 'inner' or 'left'.

    Hot keys are found on ``key_source`` (a DataFrame with a ``fact_key``
    column; the fact itself by default).  Passing the raw table the fact
    derives from lets detection read one column of a scan instead of
    recomputing the fact.  ``hot`` takes a list found earlier with
    ``hot_keys`` instead, for loops that join the same fact many times.
    Detection only decides where to salt: a key misjudged either way still
    joins correctly.
    """
    if hot is None:
        source = key_source if key_source is not None else fact
        hot = hot_keys(source, fact_key, max_hot_keys, sample_rows)
    hot = F.broadcast(hot.select(F.col(fact_key).alias("_hk")))

    fact_s = (
        fact.join(hot, fact[fact_key] == F.col("_hk"), "left")
        .withColumn(
            "_salt",
            F.when(
                F.col("_hk").isNotNull(),
                F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]), F.lit(salts)),
            ).otherwise(F.lit(0)),
        )
        .drop("_hk")
    )
    dim_s = (
        dim.join(hot, dim[dim_key] == F.col("_hk"), "left")
        .withColumn(
            "_salt",
            F.explode(
                F.when(F.col("_hk").isNotNull(), F.sequence(F.lit(0), F.lit(salts - 1)))
                .otherwise(F.array(F.lit(0)))
            ),
        )
        .drop("_hk")
        .withColumnRenamed(dim_key, "_dk")
        .withColumnRenamed("_salt", "_ds")
    )
    joined = fact_s.join(
        dim_s,
        (fact_s[fact_key] == dim_s["_dk"]) & (fact_s["_salt"] == dim_s["_ds"]),
        how,
    )
    return joined.drop("_dk", "_salt", "_ds")
