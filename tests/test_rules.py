import pytest
from pyspark.sql import functions as F

from shopfloor.functions import is_canonical_uuid
from shopfloor.plans import rules
from tests.oracle import assert_same, duck

CASES = [
    (rules.people_transform, rules.PEOPLE_TRANSFORM_SQL),
    (rules.items_transform, rules.ITEMS_TRANSFORM_SQL),
    (rules.transactions_transform, rules.TRANSACTIONS_TRANSFORM_SQL),
    (rules.name_split, rules.NAME_SPLIT_SQL),
    (rules.cast_int, rules.CAST_INT_SQL),
    (rules.cast_float, rules.CAST_FLOAT_SQL),
    (rules.first_category_rule, rules.FIRST_CATEGORY_SQL),
    (rules.page_status_check, rules.PAGE_STATUS_CHECK_SQL),
    (rules.facet_filter, rules.FACET_FILTER_SQL),
    (rules.assign_person_keys, rules.ASSIGN_PERSON_KEYS_SQL),
    (rules.assign_item_keys, rules.ASSIGN_ITEM_KEYS_SQL),
    (rules.sample_existing_keys, rules.SAMPLE_EXISTING_KEYS_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_rule_matches_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same(query(spark, base), duck(base, sql))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_feed_rules(spark, request, which):
    base = request.getfixturevalue(which)
    fields = rules.json_fields(spark, base)
    kept = rules.nationality_filter(spark, base)
    assert kept.where(F.lower("NAT") != "gb").count() == 0
    complete_gb = kept.where("COMPLETE").count()
    names = rules.name_concat_rule(spark, base)
    assert names.count() == complete_gb
    assert names.where(F.col("NAME") != F.concat_ws(" ", "FIRST_NAME", "LAST_NAME")).count() == 0
    assert fields.count() >= kept.count()


def test_surrogate_keys_are_canonical_and_distinct(spark, sf001):
    keys = rules.uuid_key(spark, sf001, seed="k")
    stats = keys.agg(F.count("KEY").alias("n"), F.count_distinct("KEY").alias("d"),
                     F.sum(is_canonical_uuid("KEY").cast("int")).alias("ok")).first()
    assert stats["n"] == stats["d"] == stats["ok"] == keys.count()
