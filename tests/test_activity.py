import datetime as dt

import pytest

from shopfloor.plans import activity as a
from tests.oracle import assert_same, duck

REPORTS = [
    (a.buyer_retention, a.BUYER_RETENTION_SQL),
    (a.transactions_by_buyer_session, a.TRANSACTIONS_BY_BUYER_SESSION_SQL),
    (a.daily_revenue, a.DAILY_REVENUE_SQL),
    (a.category_affinity, a.CATEGORY_AFFINITY_SQL),
    (a.category_path_purchases, a.CATEGORY_PATH_PURCHASES_SQL),
    (a.people_history, a.PEOPLE_HISTORY_SQL),
    (a.repurchase_survival, a.REPURCHASE_SURVIVAL_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", REPORTS, ids=[q.__name__ for q, _ in REPORTS])
def test_report_matches_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same(query(spark, base), duck(base, sql))


def _day(n, hour=0):
    return dt.datetime(2026, 3, n, hour, tzinfo=dt.timezone.utc)


def test_price_in_force_and_returning_state(spark, scratch_dir):
    # Made-up rows: a product whose price changes, bought before, between and after its item files.
    spark.createDataFrame(
        [("a", "p", "i", "t1", _day(1)), ("b", "p", "i", "t2", _day(4)), ("c", "p", "i", "t3", _day(5)),
         ("c", "p", "i", "t9", _day(9)), ("d", "p", "none", "t3", _day(5)), ("e", None, None, "t3", _day(5))],
        "ID STRING, PERSON_ID STRING, ITEM_ID STRING, SRC_FILE STRING, FILE_TIME TIMESTAMP",
    ).write.parquet(f"{scratch_dir}/txn_csv.parquet")
    spark.createDataFrame(
        [("i", "2.0", "x", "i1", _day(2)), ("i", "3.0", "x", "i2", _day(5)), (None, "9", "x", "i2", _day(2))],
        "ID STRING, PRICE STRING, CATEGORY STRING, SRC_FILE STRING, FILE_TIME TIMESTAMP",
    ).write.parquet(f"{scratch_dir}/item_csv.parquet")
    spark.createDataFrame(
        [("1", t, "Ann B", "30", "f", f"p{n}", _day(n)) for n, t in enumerate(["Ms", "Ms", "Dr", "Ms"], 1)],
        "ID STRING, TITLE STRING, NAME STRING, AGE STRING, GENDER STRING, SRC_FILE STRING, FILE_TIME TIMESTAMP",
    ).write.parquet(f"{scratch_dir}/person_csv.parquet")
    revenue = {r.DAY.day: (r.PURCHASES, r.PRICED, r.REVENUE) for r in a.daily_revenue(spark, scratch_dir).collect()}
    assert revenue == {1: (1, 1, 2.0), 4: (1, 1, 2.0), 5: (3, 1, 3.0)}
    sessions = a.transactions_by_buyer_session(spark, scratch_dir).collect()
    assert sorted((r.PURCHASES, r.ITEMS) for r in sessions) == [(1, 1), (3, 2)]
    titles = a.people_history(spark, scratch_dir).orderBy("VALID_FROM").collect()
    assert [r.TITLE for r in titles] == ["Ms", "Dr", "Ms"]
    assert [r.VALID_TO for r in titles] == [titles[1].VALID_FROM, titles[2].VALID_FROM, None]
