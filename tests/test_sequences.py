import datetime as dt

import pytest

from shopfloor.plans import sequences
from shopfloor.plans.sequences import CATEGORY_SEQUENCES_SQL, category_sequences, frequent_sequences
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(category_sequences(spark, base), duck(base, CATEGORY_SEQUENCES_SQL))


def test_order_gaps_and_recurring_categories(spark):
    # Made-up buyers: one goes tea, (tea and milk), tea; one goes milk, jam, tea; one buys everything at once.
    sessions = {"p": ["tea", "tea milk", "tea"], "q": ["milk", "jam", "tea"], "r": ["tea milk jam"]}
    rows = [(who, dt.datetime(2026, 3, day), name)
            for who, days in sessions.items() for day, names in enumerate(days, 1) for name in names.split()]
    visits = spark.createDataFrame(rows, "PERSON_ID STRING, SESSION_START TIMESTAMP, CATEGORY STRING")
    both = {tuple(r.SEQUENCE): r.BUYERS for r in frequent_sequences(visits, 2).collect()}
    assert both == {("milk", "tea"): 2}
    every = {tuple(r.SEQUENCE): r.BUYERS for r in frequent_sequences(visits, 1).collect()}
    assert every == {
        ("tea", "tea"): 1, ("tea", "milk"): 1, ("milk", "tea"): 2, ("milk", "jam"): 1, ("jam", "tea"): 1,
        ("tea", "tea", "tea"): 1, ("tea", "milk", "tea"): 1, ("milk", "jam", "tea"): 1,
    }
    assert frequent_sequences(visits.limit(0), 0).count() == 0


def test_sequences_with_a_rare_end_are_not_followed(spark, monkeypatch):
    # Made-up buyers: ten go a, b, then a category c that only two reach after b; three others go a, c.
    stored = []

    def as_table(df, purpose):
        stored.append((purpose, df.count()))
        return plain(df, purpose)

    plain = sequences.as_table
    monkeypatch.setattr(sequences, "as_table", as_table)
    paths = ["abc"] * 2 + ["ab"] * 8 + ["ac"] * 3 + ["c"] * 3
    rows = [(f"p{i}", dt.datetime(2026, 3, day), c) for i, path in enumerate(paths) for day, c in enumerate(path, 1)]
    visits = spark.createDataFrame(rows, "PERSON_ID STRING, SESSION_START TIMESTAMP, CATEGORY STRING")
    found = {tuple(r.SEQUENCE): r.BUYERS for r in frequent_sequences(visits, 3).collect()}
    assert found == {("a", "b"): 10, ("a", "c"): 5}
    assert [n for purpose, n in stored if purpose == "followed-sequences"] == [len(rows), 17, 0]
