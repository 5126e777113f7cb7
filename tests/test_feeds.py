import json

import pytest
from pyspark.sql import functions as F

from shopfloor.functions import is_canonical_uuid
from shopfloor.plans import feeds as fp
from shopfloor.sources import feeds
from shopfloor.sources.targets import FolderTarget
from tests.oracle import assert_same, duck

REPORTS = [
    (fp.page_status_report, fp.PAGE_STATUS_REPORT_SQL),
    (fp.page_refetch_report, fp.PAGE_REFETCH_REPORT_SQL),
    (fp.nationality_mix, fp.NATIONALITY_MIX_SQL),
    (fp.feed_age_profile, fp.FEED_AGE_PROFILE_SQL),
    (fp.item_feed_quarantine, fp.ITEM_FEED_QUARANTINE_SQL),
    (fp.product_duplicate_ids, fp.PRODUCT_DUPLICATE_IDS_SQL),
    (fp.category_vocabulary, fp.CATEGORY_VOCABULARY_SQL),
    (lambda s, b: fp.latest_catalogue_items(__import__("shopfloor.sources.tables", fromlist=["t"]).product_feed(s, b)),
     fp.ITEM_CATALOGUE_REFRESH_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", REPORTS, ids=[str(i) for i in range(len(REPORTS))])
def test_feed_report_matches_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same(query(spark, base), duck(base, sql))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quarantined_persons_match_sql_and_get_fresh_keys(spark, request, which):
    base = request.getfixturevalue(which)
    persons = fp.person_feed_quarantine(spark, base, seed="s1")
    cols = [c for c in persons.columns if c != "ID"]
    assert_same(persons.select(cols), duck(base, fp.PERSON_FEED_PERSONS_SQL))
    stats = persons.agg(
        F.count("ID").alias("n"), F.count_distinct("ID").alias("d"),
        F.sum(is_canonical_uuid("ID").cast("int")).alias("ok"),
    ).first()
    assert stats["n"] == stats["d"] == stats["ok"]
    again = fp.person_feed_quarantine(spark, base, seed="s2")
    assert again.join(persons, "ID").count() == 0


def test_what_is_set_aside_is_written_beside_the_good_rows(spark, sf001, scratch_dir):
    target = FolderTarget(spark, scratch_dir)
    persons = fp.person_feed_quarantine(spark, sf001, root=scratch_dir)
    assert persons.count() == target.read("persons").count()
    reasons = {r.REASON for r in target.read("persons_quarantine").select("REASON").distinct().collect()}
    assert reasons and reasons <= {"status", "body", "person"}
    products = fp.item_feed_quarantine(spark, sf001, root=scratch_dir)
    aside = target.read("products_quarantine")
    matching = duck(sf001, f"SELECT count(*) AS n FROM product_feed WHERE {fp._MATCH_SQL}")
    assert products.count() + aside.count() == matching.rows[0][0]


def test_strict_jobs_take_the_feeds_of_generator_runs(spark, sf001):
    persons = fp.person_feed_ingest(spark, sf001)
    cols = [c for c in persons.columns if c != "ID"]
    sql = fp.PERSON_FEED_PERSONS_SQL.replace("person_pages", "run_pages")
    assert_same(persons.select(cols), duck(sf001, sql))
    assert persons.select("ID").distinct().count() == persons.count() > 0
    assert_same(fp.item_feed_ingest(spark, sf001), duck(sf001, fp.ITEM_FEED_INGEST_SQL))


def _pages(spark, rows):
    return spark.createDataFrame(
        rows, "page_no BIGINT, fetched_at TIMESTAMP, status INT, body STRING"
    )


def _person(first="Ada", nat="GB", age=36, drop_first=False):
    # Made-up person record for the test.
    p = {"gender": "female", "name": {"title": "Ms", "first": first, "last": "Byron"},
         "dob": {"age": age}, "nat": nat, "email": "x@mail.test"}
    if drop_first:
        del p["name"]["first"]
    return p


def test_strict_ingest_fails_on_bad_page_and_incomplete_person(spark):
    import datetime as dt

    t = dt.datetime(2026, 3, 2, 10, 0)
    good = json.dumps({"results": [_person(), _person(" Al", nat="gb"), _person(nat="FR")]})
    ok = _pages(spark, [(1, t, 200, good), (1, t, 200, good), (2, t, 200, json.dumps({"results": []}))])
    out = feeds.ingest_person_pages(ok, "seed")
    rows = out.orderBy("PAGE_NO", "POS").collect()
    # Stored twice, so both copies yield their persons; FR is filtered away.
    assert len(rows) == 4
    assert len({r["ID"] for r in rows}) == 4
    assert sorted(r["FIRST_NAME"] for r in rows) == [" Al", " Al", "Ada", "Ada"]

    for bad_row in [
        (3, t, 429, "<html>Too Many Requests</html>"),
        (3, t, 503, None),
        (3, t, 200, '{"results": [{"gender": "fe'),
        (3, t, 200, json.dumps({"results": [_person(first=None)]})),
        (3, t, 200, json.dumps({"results": [_person(drop_first=True)]})),
        (3, t, 200, json.dumps({"results": [_person(age=33.5)]})),
    ]:
        with pytest.raises(feeds.FeedError):
            feeds.ingest_person_pages(ok.unionByName(_pages(spark, [bad_row])), "seed")


@pytest.mark.parametrize("value", [1, 2.5, True, {"x": 1}, ["Ms"], None])
@pytest.mark.parametrize("field", ["title", "first", "last", "gender"])
def test_texts_of_a_person_must_be_strings(spark, field, value):
    import datetime as dt

    person = _person()
    (person if field == "gender" else person["name"])[field] = value
    pages = _pages(spark, [(1, dt.datetime(2026, 3, 2), 200, json.dumps({"results": [_person(), person]}))])
    with pytest.raises(feeds.FeedError, match="person 1 of page 1"):
        feeds.ingest_person_pages(pages, "seed")
    persons, quarantine = feeds.quarantine_person_pages(pages, "seed")
    assert persons.count() == 1 and [(r.pos, r.reason) for r in quarantine.collect()] == [(1, "person")]


def test_quarantine_sorts_pages_and_persons(spark):
    import datetime as dt

    t = dt.datetime(2026, 3, 2, 10, 0)
    rows = [
        (1, t, 429, "rate limited"),
        (1, t + dt.timedelta(seconds=30), 200, json.dumps({"results": [_person(), _person(age=None)]})),
        (2, t, 200, "null"),
        (3, t, 200, json.dumps({"info": {}})),
    ]
    persons, quarantine = feeds.quarantine_person_pages(_pages(spark, rows), "seed")
    assert persons.count() == 1
    reasons = sorted((r["page_no"], r["reason"]) for r in quarantine.collect())
    assert reasons == [(1, "person"), (1, "status"), (2, "body"), (3, "body")]


def test_product_ingest(spark):
    rows = [
        (1, "007", "Snacks, Sweet", (["united kingdom"], ["groceries"])),
        (2, "007", " Teas,Herbs", (["united kingdom", "spain"], ["groceries", "teas"])),
        (3, "8", "", (["united kingdom"], ["groceries"])),
        (4, "9", "Rice", (["United Kingdom"], ["groceries"])),
        (5, "10", "Rice", (["united kingdom"], None)),
        (6, "11", "Rice", None),
    ]
    schema = ("seq BIGINT, id STRING, categories STRING, "
              "facets STRUCT<country: ARRAY<STRING>, category: ARRAY<STRING>>")
    products = spark.createDataFrame(rows, schema)
    items = feeds.ingest_products(products).orderBy("SEQ").collect()
    assert [(r["ID"], r["CATEGORY"], r["PRICE"]) for r in items] == [
        ("007", "Snacks", 1.0), ("007", " Teas", 1.0), ("8", "", 1.0)]
    bad = products.unionByName(spark.createDataFrame(
        [(7, None, "Rice", (["united kingdom"], ["groceries"]))], schema))
    with pytest.raises(feeds.FeedError):
        feeds.ingest_products(bad)
    items, quarantine = feeds.quarantine_products(bad)
    assert items.count() == 3
    assert [(r["seq"], r["reason"]) for r in quarantine.collect()] == [(7, "id")]


def test_one_odd_person_does_not_void_its_page(spark):
    import datetime as dt

    # Made-up persons for the test: only the first and the last are complete.
    ages = [36, "34", 99999999999, 10**30, 33.5, True, None, -1]
    odd = [5, None, "text", [1], {"name": "Ada", "dob": 3}]
    body = json.dumps({"results": [_person(age=a) for a in ages] + odd + [_person("Last")]})
    twice = body.replace('"nat": "GB"', '"nat": "GB", "nat": "GB"', 1)
    when = dt.datetime(2026, 3, 2, 10, 0)
    persons, quarantine = feeds.quarantine_person_pages(_pages(spark, [(1, when, 200, body)]), "seed")
    assert sorted((r["POS"], r["AGE"]) for r in persons.collect()) == [(0, 36), (7, -1), (13, 36)]
    assert sorted(r["pos"] for r in quarantine.collect()) == [1, 2, 3, 4, 5, 6, 8, 9, 10, 11, 12]
    repeated_field, _ = feeds.quarantine_person_pages(_pages(spark, [(1, when, 200, twice)]), "seed")
    repeated_field.collect()
