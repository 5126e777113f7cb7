"""SQL fragments that state the data set's rules in DuckDB's dialect.

Each report module composes these into one SQL statement per report; the
tests run that query in DuckDB over the same Parquet tables and compare it
with the Spark result.  Views carry the table names: txn_csv, person_csv,
item_csv, person_pages, product_feed, landing_lines.
"""

# Integer part of a plain decimal text, else NULL (the load's AGE rule).
def lenient_int_sql(expr: str) -> str:
    return (
        "TRY_CAST(NULLIF(regexp_extract(" + expr
        + ", '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1), '') AS INTEGER)"
    )


# Trimmed number text to a 32-bit float, else NULL (the load's PRICE rule).
def lenient_float_sql(expr: str) -> str:
    t = "regexp_replace(" + expr + ", '^\\s+|\\s+$', '', 'g')"
    return (
        "CASE WHEN regexp_matches(" + t
        + ", '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')"
        + " OR regexp_matches(lower(" + t + "), '^[+-]?(nan|inf|infinity)$')"
        + " THEN TRY_CAST(" + t + " AS FLOAT) END"
    )


def normalise_gender_sql(expr: str) -> str:
    g = "lower(trim(" + expr + "))"
    return f"CASE WHEN {g} = 'f' THEN 'female' WHEN {g} = 'm' THEN 'male' ELSE {g} END"


PURCHASES_CTE = "purchases AS (SELECT DISTINCT ID, PERSON_ID, ITEM_ID FROM txn_csv)"

CURRENT_PERSON_CTE = """person_cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ID ORDER BY FILE_TIME DESC, SRC_FILE DESC,
      AGE DESC NULLS LAST, NAME DESC NULLS LAST, TITLE DESC NULLS LAST, GENDER DESC NULLS LAST) AS rn
    FROM person_csv) WHERE rn = 1)"""

CURRENT_ITEM_CTE = """item_cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ID ORDER BY FILE_TIME DESC, SRC_FILE DESC,
      PRICE DESC NULLS LAST, CATEGORY DESC NULLS LAST) AS rn
    FROM item_csv) WHERE rn = 1)"""

PEOPLE_LOAD_COLUMNS = (
    "NULLIF(ID, '') AS ID, NULLIF(TITLE, '') AS TITLE, NULLIF(NAME, '') AS NAME, "
    + lenient_int_sql("NULLIF(AGE, '')") + " AS AGE, NULLIF(GENDER, '') AS GENDER, "
    + "string_split(NULLIF(NAME, ''), ' ')[1] AS FIRST_NAME, "
    + "string_split(NULLIF(NAME, ''), ' ')[2] AS LAST_NAME"
)

ITEMS_LOAD_COLUMNS = (
    "NULLIF(ID, '') AS ID, " + lenient_float_sql("NULLIF(PRICE, '')") + " AS PRICE, "
    + "NULLIF(CATEGORY, '') AS CATEGORY"
)
