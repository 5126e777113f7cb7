"""Skew-safe joins against plain joins on a skewed fact table built here."""

import pytest
from pyspark.sql import functions as F

from shopfloor.operators.joins import bounded_broadcast, hot_key_join, hot_keys


@pytest.fixture(scope="module")
def skewed(spark):
    # One buyer holds a third of the rows, one a tenth; the rest are spread
    # over 2,000 keys.  Odd rows: NULL keys, keys with no dimension row and
    # repeated fact rows.
    n = 30_000
    fact = spark.range(n).select(
        F.col("id").cast("string").alias("ID"),
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .when(F.col("id") % 10 == 1, F.lit("warm"))
        .when(F.col("id") % 97 == 5, F.lit(None))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 2_003).cast("string")))
        .alias("KEY"),
    )
    fact = fact.unionAll(fact.where(F.col("ID").endswith("7")))
    dim = spark.range(2_000).select(
        F.concat(F.lit("k"), F.col("id").cast("string")).alias("DKEY"),
        (F.col("id") * 2).alias("VALUE"),
    ).unionAll(spark.createDataFrame([("hot", -1), ("warm", -2)], "DKEY string, VALUE long"))
    return fact, dim


def test_sampled_detection_finds_only_hot_keys(spark, skewed):
    fact, _ = skewed
    found = {r["KEY"] for r in hot_keys(fact, "KEY", max_hot_keys=256, sample_rows=20_000).collect()}
    assert found == {"hot", "warm"}


def test_small_sample_still_finds_hot_keys_within_the_bound(spark, skewed):
    fact, _ = skewed
    found = {r["KEY"] for r in hot_keys(fact, "KEY", max_hot_keys=16, sample_rows=3_000).collect()}
    assert {"hot", "warm"} <= found
    assert len(found) <= 2 * 16


def test_exact_detection_on_small_input(spark, skewed):
    fact, _ = skewed
    found = {r["KEY"] for r in hot_keys(fact, "KEY", max_hot_keys=256).collect()}
    assert found == {"hot", "warm"}


@pytest.mark.parametrize("how", ["left", "inner"])
def test_hot_key_join_equals_plain_join(spark, skewed, how):
    fact, dim = skewed
    salted = hot_key_join(fact, dim, "KEY", "DKEY", how=how, salts=8, sample_rows=3_000)
    plain = fact.join(dim, fact["KEY"] == dim["DKEY"], how).select("ID", "KEY", "VALUE")
    assert salted.columns == ["ID", "KEY", "VALUE"]
    assert sorted(salted.collect()) == sorted(plain.collect())


def test_bounded_broadcast_respects_the_limit(spark):
    assert _hinted(bounded_broadcast(spark.range(10), max_rows=50))
    assert not _hinted(bounded_broadcast(spark.range(100), max_rows=50))


def _hinted(df):
    return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()
