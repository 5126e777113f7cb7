import pytest

from shopfloor.plans import exports
from shopfloor.sources import tables
from shopfloor.sources.targets import FolderTarget
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_changes_lead_from_the_old_export_to_the_new_one(spark, request, which, scratch_dir):
    base = request.getfixturevalue(which)
    changes = exports.directory_change_feed(spark, base, scratch_dir)
    assert_same(changes, duck(base, exports.DIRECTORY_CHANGE_FEED_SQL))
    new, _ = exports.latest_exports(tables.person_exports(spark, base))
    people, wanted = FolderTarget(spark, scratch_dir).read("people"), exports.people_in(new)
    assert sorted(map(str, people.collect())) == sorted(map(str, wanted.select(*people.columns).collect()))


def test_without_an_old_export_everyone_is_added(spark, sf001):
    new, old = exports.latest_exports(tables.person_exports(spark, sf001))
    only, none = exports.latest_exports(new)
    assert {r.CHANGE for r in exports.export_changes(only, none).collect()} == {"added"}
    new, old = exports.latest_exports(new.limit(0))
    assert exports.export_changes(new, old).count() == 0
