import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopfloor.plans import rollup
from shopfloor.sources import tables
from shopfloor.sources.targets import FolderTarget
from tests.oracle import duck


def assert_close(rows, exact):
    """At most one row in a hundred is off by more than 5%, none by more than 15%."""
    assert set(rows) == set(exact)
    errors = sorted(abs(rows[key] - count) / max(count, 1) for key, count in exact.items())
    assert errors[-1] <= 0.15 and errors[int(0.99 * len(errors)) - 1] <= 0.05


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_trailing_buyers_are_close_to_exact_counts(spark, request, which, scratch_dir):
    base = request.getfixturevalue(which)
    found = {(r.ITEM_ID, r.DAY): r.BUYERS_7D for r in rollup.buyer_sketch_rollup(spark, base, scratch_dir).collect()}
    assert_close(found, {row[:2]: row[2] for row in duck(base, rollup.EXACT_TRAILING_BUYERS_SQL).rows})


def test_files_added_later_merge_into_the_same_answers(spark, sf001, scratch_dir):
    txn = tables.transactions(spark, sf001)
    parts = F.pmod(F.hash("SRC_FILE"), F.lit(3))
    whole, grown = FolderTarget(spark, f"{scratch_dir}/whole"), FolderTarget(spark, f"{scratch_dir}/grown")
    rollup.add_transactions(whole, txn, run="all")
    added = [rollup.add_transactions(grown, txn.where(parts == part), run=f"part {part}") for part in (0, 1, 2, 1)]
    assert added == [True, True, True, False]
    expected = sorted(map(tuple, rollup.trailing_buyers(whole, 30).collect()))
    assert sorted(map(tuple, rollup.trailing_buyers(grown, 30).collect())) == expected
    rollup.compact(grown)
    assert grown.read(rollup.SUMMARIES).count() == whole.read(rollup.SUMMARIES).count()
    assert sorted(map(tuple, rollup.trailing_buyers(grown, 30).collect())) == expected


def test_any_range_of_days_is_answered(spark, sf001, scratch_dir):
    target = FolderTarget(spark, scratch_dir)
    rollup.add_transactions(target, tables.transactions(spark, sf001), run="all")
    first, last = dt.date(2026, 3, 10), dt.date(2026, 4, 9)
    exact = duck(sf001, f"""SELECT ITEM_ID, count(DISTINCT PERSON_ID) AS N FROM txn_csv WHERE ITEM_ID IS NOT NULL
        AND timezone('UTC', FILE_TIME)::DATE BETWEEN '{first}' AND '{last}' GROUP BY 1""")
    assert_close({r.ITEM_ID: r.BUYERS for r in rollup.buyers_between(target, first, last).collect()}, dict(exact.rows))
