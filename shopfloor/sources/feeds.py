"""Stored entity feeds: person-feed pages and the product catalogue.

A person page is one stored HTTP response: ``page_no``, ``fetched_at``,
``status`` and the response ``body``.  A good page's body is a JSON object
with a ``results`` array of persons.  Parsing is one ``from_json`` per page
and one ``posexplode`` of its results; no Python touches a row.

The catalogue is a table of products with a barcode ``id``, comma-separated
``categories`` and search ``facets`` (country and category arrays).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions import first_category, uuid_v4

# Shape of a person page body.  Persons are read as they are, so that one of an
# unexpected shape is caught by the checks below instead of voiding the page.
PAGE_BODY_SCHEMA = "results ARRAY<VARIANT>"

# The nationality the person feed is requested for.
DEFAULT_NATIONALITY = "gb"

# The facets the catalogue is requested for.
DEFAULT_COUNTRY = "united kingdom"
DEFAULT_CATEGORY = "groceries"

# Every ingested item gets this price.
CONSTANT_PRICE = 1.0

PERSON_COLUMNS = [
    "PAGE_NO", "FETCHED_AT", "POS", "ID", "TITLE", "FIRST_NAME", "LAST_NAME", "AGE", "GENDER",
]


def distinct_fetches(pages: DataFrame) -> DataFrame:
    """One row per stored fetch: rows equal in page_no and fetched_at are copies."""
    return pages.dropDuplicates(["page_no", "fetched_at"])


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Pages with the parsed body and the reason a page is unusable, if any.

    ``RESULTS`` is NULL unless the body is a JSON object holding a results
    array; ``PAGE_REASON`` is 'status' for a non-2xx response, 'body' for an
    unusable body, NULL for a good page.
    """
    parsed = pages.withColumn("_body", F.from_json("body", PAGE_BODY_SCHEMA))
    results = F.when(F.col("body").isNotNull(), F.col("_body.results"))
    ok_status = F.col("status").between(200, 299)
    return parsed.select(
        "*",
        results.alias("RESULTS"),
        F.when(~ok_status, F.lit("status"))
        .when(results.isNull(), F.lit("body"))
        .alias("PAGE_REASON"),
    ).drop("_body")


def person_complete(elem: Column) -> Column:
    """True when a person has title, first and last name and gender as texts and a 32-bit integer age."""
    return (
        elem["name"]["title"].isNotNull()
        & elem["name"]["first"].isNotNull()
        & elem["name"]["last"].isNotNull()
        & elem["gender"].isNotNull()
        & F.coalesce(elem["dob"]["whole"], F.lit(False))
        & elem["dob"]["age"].try_cast("int").isNotNull()
    )


def page_persons(good_pages: DataFrame) -> DataFrame:
    """One row per element of results of every good page, with its position.

    ``P`` holds the fields read from it, NULL where absent or, the age aside,
    not a JSON string; ``P.dob.whole`` tells whether the age is written as a
    whole number.
    """
    extra = ["_copy"] if "_copy" in good_pages.columns else []
    elements = good_pages.select(
        "page_no", "fetched_at", *extra, F.posexplode("RESULTS").alias("POS", "_person")
    )
    return elements.withColumn("P", person_fields()).drop("_person")


def person_fields() -> Column:
    """The fields of the JSON element ``_person`` as ``page_persons`` gives them."""

    def kind(path: str) -> Column:
        return F.schema_of_variant(F.try_variant_get("_person", f"$.{path}", "variant"))

    def text(path: str) -> Column:
        return F.when(kind(path) == "STRING", F.try_variant_get("_person", f"$.{path}", "string"))

    age = F.try_variant_get("_person", "$.dob.age", "string")
    return F.struct(
        text("gender").alias("gender"),
        F.struct(*[text(f"name.{part}").alias(part) for part in ("title", "first", "last")]).alias("name"),
        F.struct(age.alias("age"), (kind("dob.age") == "BIGINT").alias("whole")).alias("dob"),
        text("nat").alias("nat"),
    )


def person_rows(elements: DataFrame, seed: str) -> DataFrame:
    """Person records of complete elements, each with a fresh version-4 ID.

    The ID hashes the run seed with the element's page, fetch time and
    position (and copy number, when stored copies are kept apart), so a
    retried task gives the same ID again.
    """
    p = F.col("P")
    identity = [F.col("page_no"), F.unix_micros("fetched_at"), F.col("POS")]
    if "_copy" in elements.columns:
        identity.append(F.col("_copy"))
    return elements.select(
        F.col("page_no").alias("PAGE_NO"),
        F.col("fetched_at").alias("FETCHED_AT"),
        F.col("POS").cast("int").alias("POS"),
        uuid_v4(seed, "person", *identity).alias("ID"),
        p["name"]["title"].alias("TITLE"),
        p["name"]["first"].alias("FIRST_NAME"),
        p["name"]["last"].alias("LAST_NAME"),
        p["dob"]["age"].try_cast("int").alias("AGE"),
        p["gender"].alias("GENDER"),
    )


def nationality_is(nat: str) -> Column:
    return F.lower(F.col("P")["nat"]) == nat.lower()


def checked_persons(pages: DataFrame) -> DataFrame:
    """Every person of the good pages, and a row for every bad page, with the ``reason`` against it or NULL.

    Each stored fetch counts once.  Bad pages have the reason 'status' or
    'body' and no ``POS``; persons missing a required field have 'person'.
    """
    parsed = parsed_pages(distinct_fetches(pages))
    good = F.when(F.col("PAGE_REASON").isNull(), F.col("RESULTS"))
    rows = parsed.select(
        "page_no", "fetched_at", "status", "PAGE_REASON", F.posexplode_outer(good).alias("POS", "_person")
    ).where(F.col("POS").isNotNull() | F.col("PAGE_REASON").isNotNull())
    incomplete = F.when(~person_complete(F.col("P")), F.lit("person"))
    return rows.withColumn("P", person_fields()).select(
        "page_no", "fetched_at", F.when(F.col("PAGE_REASON").isNotNull(), F.col("status")).alias("status"),
        "POS", "P", F.coalesce("PAGE_REASON", incomplete).alias("reason"),
    )


def split_persons(
    checked: DataFrame, seed: str, nationality: str = DEFAULT_NATIONALITY
) -> tuple[DataFrame, DataFrame]:
    """``(persons, quarantine)`` of ``checked_persons``; good persons of other nationalities are dropped."""
    persons = person_rows(checked.where(F.col("reason").isNull() & nationality_is(nationality)), seed)
    quarantine = checked.where(F.col("reason").isNotNull()).select(
        "page_no", "fetched_at", "status", F.col("POS").cast("int").alias("pos"), "reason"
    )
    return persons, quarantine


def quarantine_person_pages(
    pages: DataFrame, seed: str, nationality: str = DEFAULT_NATIONALITY
) -> tuple[DataFrame, DataFrame]:
    """Split stored pages into good persons and a quarantine, never failing.

    Whoever writes both stores ``checked_persons`` first and splits that, so
    the pages are parsed once.
    """
    return split_persons(checked_persons(pages), seed, nationality)


class FeedError(RuntimeError):
    """A stored feed holds a failed page or an incomplete record."""


def ingest_person_pages(
    pages: DataFrame, seed: str, nationality: str = DEFAULT_NATIONALITY
) -> DataFrame:
    """Person records from stored pages, strictly.

    Every stored row counts, copies included.  Any failed page (non-2xx,
    null or unusable body) or incomplete person raises ``FeedError`` before
    anything is returned; the message carries the body of a failed page when
    it is JSON.  One scan checks the whole feed and reports the first
    problem in feed order.
    """
    # Copies of a stored row are separate inputs: number them so that their
    # persons get distinct keys.  Pages are few next to persons, so the
    # window over (page_no, fetched_at) is cheap.
    copy_no = F.row_number().over(
        Window.partitionBy("page_no", "fetched_at").orderBy("status", "body")
    )
    parsed = parsed_pages(pages).withColumn("_copy", copy_no)
    first_bad_page = (
        parsed.where(F.col("PAGE_REASON").isNotNull())
        .select(
            "page_no", "fetched_at", "status", "PAGE_REASON",
            F.when(F.col("body").startswith("{"), F.col("body")).alias("json_body"),
        )
        .orderBy("page_no", "fetched_at")
        .limit(1)
        .collect()
    )
    if first_bad_page:
        r = first_bad_page[0]
        detail = f"; body: {r['json_body']}" if r["json_body"] is not None else ""
        raise FeedError(
            f"person page {r['page_no']} fetched at {r['fetched_at']} failed "
            f"(status {r['status']}, {r['PAGE_REASON']}){detail}"
        )
    elements = page_persons(parsed)
    first_bad_person = (
        elements.where(~person_complete(F.col("P")))
        .select("page_no", "fetched_at", "POS")
        .orderBy("page_no", "fetched_at", "POS")
        .limit(1)
        .collect()
    )
    if first_bad_person:
        r = first_bad_person[0]
        raise FeedError(
            f"person {r['POS']} of page {r['page_no']} fetched at {r['fetched_at']} "
            "lacks a required field"
        )
    return person_rows(elements.where(nationality_is(nationality)), seed)


# ---------------------------------------------------------------- catalogue


def facet_match(country: str = DEFAULT_COUNTRY, category: str = DEFAULT_CATEGORY) -> Column:
    """True when the product's facets contain both values exactly."""
    return F.coalesce(
        F.array_contains(F.col("facets.country"), country)
        & F.array_contains(F.col("facets.category"), category),
        F.lit(False),
    )


def item_rows(products: DataFrame) -> DataFrame:
    return products.select(
        F.col("seq").alias("SEQ"),
        F.col("id").alias("ID"),
        first_category("categories").alias("CATEGORY"),
        F.lit(CONSTANT_PRICE).alias("PRICE"),
    )


def quarantine_products(
    products: DataFrame, country: str = DEFAULT_COUNTRY, category: str = DEFAULT_CATEGORY
) -> tuple[DataFrame, DataFrame]:
    """Matching products as items, and the ones lacking id or categories aside.

    Returns ``(items, quarantine)``; quarantine rows are ``seq`` and
    ``reason`` ('id' checked first, then 'categories').
    """
    matching = products.where(facet_match(country, category))
    reason = (
        F.when(F.col("id").isNull(), F.lit("id"))
        .when(F.col("categories").isNull(), F.lit("categories"))
    )
    tagged = matching.withColumn("_reason", reason)
    items = item_rows(tagged.where(F.col("_reason").isNull()))
    quarantine = tagged.where(F.col("_reason").isNotNull()).select(
        "seq", F.col("_reason").alias("reason")
    )
    return items, quarantine


def ingest_products(
    products: DataFrame, country: str = DEFAULT_COUNTRY, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Matching products as items, strictly: a missing id or categories raises."""
    items, quarantine = quarantine_products(products, country, category)
    bad = quarantine.orderBy("seq").limit(1).collect()
    if bad:
        raise FeedError(f"product at seq {bad[0]['seq']} has no {bad[0]['reason']}")
    return items
