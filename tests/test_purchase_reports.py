import pytest

from shopfloor.plans import purchases as p
from tests.oracle import assert_same, duck

REPORTS = [
    (p.transactions_enriched, p.TRANSACTIONS_ENRICHED_SQL),
    (p.purchases_per_person, p.PURCHASES_PER_PERSON_SQL),
    (p.purchases_per_item, p.PURCHASES_PER_ITEM_SQL),
    (p.purchases_per_category, p.PURCHASES_PER_CATEGORY_SQL),
    (p.top_items, p.TOP_ITEMS_SQL),
    (p.top_buyers, p.TOP_BUYERS_SQL),
    (p.top_items_per_category, p.TOP_ITEMS_PER_CATEGORY_SQL),
    (p.category_share, p.CATEGORY_SHARE_SQL),
    (p.revenue_by_category, p.REVENUE_BY_CATEGORY_SQL),
    (p.age_band_category, p.AGE_BAND_CATEGORY_SQL),
    (p.gender_category_mix, p.GENDER_CATEGORY_MIX_SQL),
    (p.favourite_category, p.FAVOURITE_CATEGORY_SQL),
    (p.repeat_purchases, p.REPEAT_PURCHASES_SQL),
    (p.item_reuse_histogram, p.ITEM_REUSE_HISTOGRAM_SQL),
    (p.key_reuse_rates, p.KEY_REUSE_RATES_SQL),
    (p.purchases_per_person_median, p.PURCHASES_PER_PERSON_MEDIAN_SQL),
    (p.hot_key_report, p.HOT_KEY_REPORT_SQL),
    (p.daily_file_activity, p.DAILY_FILE_ACTIVITY_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", REPORTS, ids=[q.__name__ for q, _ in REPORTS])
def test_report_matches_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same(query(spark, base), duck(base, sql))
