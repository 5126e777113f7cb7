import os

import pytest
from pyspark.sql import functions as F

from shopfloor.functions import empty_as_null
from shopfloor.operators.keyassign import assign_keys
from shopfloor.plans import generate as gen
from shopfloor.sources.csv import read_csv

SEED = "42"


def _ords(spark, catalogue, column, n=20):
    rows = assign_keys(spark, n, SEED, catalogue).orderBy("ROW_NO").collect()
    return [r[column] for r in rows]


def test_ordinals_follow_the_seeded_draws(spark):
    assert _ords(spark, 10**9, "PERSON_ORD") == [0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 1, 0, 1, 2, 1, 3, 3, 3, 1]
    assert _ords(spark, 10**9, "ITEM_ORD") == [0, 0, 1, 2, 1, 1, 0, 1, 0, 1, 0, 1, 1, 3, 0, 3, 1, 1, 3, 3]
    assert _ords(spark, 2, "ITEM_ORD") == [0, 0, 1, 1, 1, 1, 1, 0, 0, 0, 0, 1, 1, 0, 0, 1, 1, 1, 1, 1]


@pytest.mark.parametrize("catalogue,items", [(10**9, 304), (200, 200), (1, 1)])
def test_entity_counts(spark, catalogue, items):
    keys = assign_keys(spark, 3000, SEED, catalogue)
    stats = keys.agg(F.sum(F.col("PERSON_NEW").cast("int")).alias("p"),
                     F.sum(F.col("ITEM_NEW").cast("int")).alias("i")).first()
    assert stats["p"] == 556
    assert stats["i"] == items


def test_assignment_is_independent_of_partitioning(spark):
    a = assign_keys(spark, 5000, SEED, 300, partitions=1, bucket_rows=65_536)
    b = assign_keys(spark, 5000, SEED, 300, partitions=7, bucket_rows=97)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_no_row_refers_to_a_later_entity(spark):
    keys = assign_keys(spark, 4000, "7", 50)
    first_use = keys.groupBy("PERSON_ORD").agg(F.min("ROW_NO").alias("first"))
    intro = keys.where("PERSON_NEW").select("PERSON_ORD", F.col("ROW_NO").alias("intro"))
    assert first_use.join(intro, "PERSON_ORD").where(F.col("first") != F.col("intro")).count() == 0
    assert keys.where("PERSON_NEW").count() == first_use.count()


def test_size_zero_and_empty_catalogue(spark):
    assert assign_keys(spark, 0, SEED, 10).count() == 0
    with pytest.raises(ValueError):
        assign_keys(spark, 5, SEED, 0)


def test_generated_dataset_is_consistent(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "gen")
    persons, items = gen.feed_inputs(spark, sf001, SEED)
    facts = gen.generate_dataset(spark, persons, items, 3000, SEED, out, max_rows=1000)
    rows = facts.collect()
    assert len(rows) == 3000
    assert rows and min(r["ROW_NO"] for r in rows) == 0
    assert len({r["ID"] for r in rows}) == 3000
    assert [r["ID"] for r in rows if r["ROW_NO"] == 0] == ["7b3469c3-040f-4f94-a47c-4d39479abb06"]
    people = read_csv(spark, f"{out}/person")
    items_back = read_csv(spark, f"{out}/item")
    txn = read_csv(spark, f"{out}/transaction")
    assert people.columns == ["ID", "TITLE", "NAME", "AGE", "GENDER"]
    assert items_back.columns == ["ID", "PRICE", "CATEGORY"]
    assert txn.count() == 3000
    assert people.select("ID").distinct().count() == people.count()
    used_p = txn.select(F.col("PERSON_ID").alias("ID")).distinct()
    assert used_p.join(people, "ID", "left_anti").count() == 0
    assert people.join(used_p, "ID", "left_anti").count() == 0
    used_i = txn.select(F.col("ITEM_ID").alias("ID")).distinct()
    assert used_i.join(items_back, "ID", "left_anti").count() == 0
    assert items_back.select("ID").distinct().count() == items_back.count()
    assert items_back.select("PRICE").distinct().collect()[0][0] == "1.0"
    n_people = people.count()
    assert abs(n_people - (1 + 2999 * 0.2)) <= 4 * (2999 * 0.2 * 0.8) ** 0.5
    for kind in ["person", "item", "transaction"]:
        for f in os.listdir(f"{out}/{kind}"):
            if f.endswith(".csv"):
                with open(f"{out}/{kind}/{f}", encoding="utf-8") as fh:
                    assert sum(1 for _ in fh) - 1 <= 1000


@pytest.mark.parametrize("checkpoints", [True, False])
def test_rows_are_numbered_in_their_order(spark, monkeypatch, checkpoints):
    if not checkpoints:  # intermediate rows then go through Parquet files
        monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    rows = spark.range(200_000, numPartitions=7).select(F.pmod(F.col("id") * 7919, F.lit(200_000)).alias("X"))
    indexed, total = gen.numbered(rows, ["X"], "ORD")
    assert total == 200_000
    assert indexed.where("ORD = X").count() == total


def test_a_repeated_product_is_written_once(spark, scratch_dir):
    # Made-up feed rows for the test.
    persons = spark.sql("""SELECT 1L AS PAGE_NO, TIMESTAMP '2026-03-01' AS FETCHED_AT, 0 AS POS, 'Ms' AS TITLE,
        'Ada' AS FIRST_NAME, 'Byron' AS LAST_NAME, 36 AS AGE, 'female' AS GENDER""")
    items = spark.createDataFrame([(3, "b", "Teas", 1.0), (1, "a", "Snacks", 1.0), (2, "a", "Pies", 1.0)],
                                  "SEQ BIGINT, ID STRING, CATEGORY STRING, PRICE DOUBLE")
    out = os.path.join(scratch_dir, "gen")
    gen.generate_dataset(spark, persons, items, 500, SEED, out)
    written = sorted((r["ID"], r["CATEGORY"]) for r in read_csv(spark, f"{out}/item").collect())
    assert written == [("a", "Snacks"), ("b", "Teas")]


def test_dimensions_match_the_written_files(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "gen")
    persons, items = gen.feed_inputs(spark, sf001, SEED)
    gen.generate_dataset(spark, persons, items, 2000, SEED, out)
    dims = gen.materialize_dimension(spark, sf001, 2000, SEED)
    assert dims.columns == ["TABLE", "ORD", "FIRST_ROW", "ID", "TITLE", "NAME", "AGE", "GENDER",
                            "PRICE", "CATEGORY"]
    # a CSV reader gives an empty field as NULL
    people = dims.where("TABLE = 'person'").select(
        *[empty_as_null(c).alias(c) for c in ["ID", "TITLE", "NAME", "AGE", "GENDER"]]
    )
    written = read_csv(spark, f"{out}/person")
    assert people.exceptAll(written).count() == 0 and written.exceptAll(people).count() == 0
    item_rows = dims.where("TABLE = 'item'")
    written = read_csv(spark, f"{out}/item")
    got = item_rows.select(*[empty_as_null(c).alias(c) for c in ["ID", "PRICE", "CATEGORY"]])
    assert got.exceptAll(written).count() == 0 and written.exceptAll(got).count() == 0

    # ordinals are 0..n-1 in order of first use, and the items are a prefix of the catalogue
    for table in ["person", "item"]:
        rows = dims.where(F.col("TABLE") == table).orderBy("ORD").collect()
        assert [r["ORD"] for r in rows] == list(range(len(rows)))
        assert [r["FIRST_ROW"] for r in rows] == sorted(r["FIRST_ROW"] for r in rows)
        assert rows[0]["FIRST_ROW"] == 0
    catalogue = list(dict.fromkeys(r["ID"] for r in items.orderBy("SEQ").select("ID").collect()))
    item_ids = [r["ID"] for r in item_rows.orderBy("ORD").collect()]
    assert item_ids == catalogue[: len(item_ids)]


def test_dimensions_default_to_the_transaction_count(spark, sf001):
    dims = gen.materialize_dimension(spark, sf001)
    size = spark.read.parquet(f"{sf001}/txn_csv.parquet").count()
    last = dims.agg(F.max("FIRST_ROW")).first()[0]
    assert last is not None and last < size
    assert dims.where("TABLE = 'person'").count() > 0


def test_subsample_keeps_whole_buyers(spark, sf001, scratch_dir):
    a = gen.dataset_subsample(spark, sf001, 0.1, "s", os.path.join(scratch_dir, "a"))
    b = gen.dataset_subsample(spark, sf001, 0.1, "s", os.path.join(scratch_dir, "b"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    txn = spark.read.parquet(f"{sf001}/txn_csv.parquet").select("ID", "PERSON_ID", "ITEM_ID").distinct()
    kept_buyers = a.select("PERSON_ID").distinct()
    whole = txn.join(kept_buyers, "PERSON_ID", "left_semi")
    assert whole.exceptAll(a.select(*whole.columns)).count() == 0
    assert a.select(*whole.columns).exceptAll(whole).count() == 0
    buyers = txn.where("PERSON_ID IS NOT NULL").select("PERSON_ID").distinct().count()
    k = kept_buyers.count()
    assert abs(k - 0.1 * buyers) <= 4 * (buyers * 0.1 * 0.9) ** 0.5


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_exports_round_trip(spark, request, which, scratch_dir):
    from shopfloor.plans.feeds import PERSON_FEED_PERSONS_SQL
    from tests.oracle import assert_same, duck

    base = request.getfixturevalue(which)
    assert_same(gen.item_export(spark, base, os.path.join(scratch_dir, "i")), duck(base, gen.ITEM_EXPORT_SQL))
    assert_same(gen.transaction_export(spark, base, os.path.join(scratch_dir, "t")),
                duck(base, gen.TRANSACTION_EXPORT_SQL))
    people = gen.person_export(spark, base, os.path.join(scratch_dir, "p"))
    expected = duck(base, f"""SELECT PAGE_NO, FETCHED_AT, POS, TITLE, FIRST_NAME || ' ' || LAST_NAME AS NAME,
        AGE::VARCHAR AS AGE, GENDER FROM ({PERSON_FEED_PERSONS_SQL})""")
    assert_same(people.drop("ID"), expected)
