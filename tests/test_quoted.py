import random

import pytest

from shopfloor.plans import quoted
from shopfloor.sources import tables


def read_by_character(lines):
    """The records of one file, found by walking through its text."""
    text = "\n".join(line.removesuffix("\r") for _, line in lines)
    line_no, inside, records, fields, field = 0, False, [], [], ""
    start = 0
    for c in text + "\n":
        if not inside and c in ",\n":
            fields.append(field)
            field = ""
            if c == "\n":
                records.append((lines[start][0], fields))
                fields, start = [], line_no + 1
        else:
            field += c
            inside ^= c == '"'
        line_no += c == "\n"
    if inside:  # a quote never closed: the added line feed is no part of the text
        records.append((lines[start][0], fields + [field[:-1]]))
    records = [(no, fields) for no, fields in records if fields != [""]]

    def value(field):
        if field[:1] == '"' == field[-1:] and field.count('"') % 2 == 0:
            return field[1:-1].replace('""', '"')
        return field or None

    return [(no, [value(f) for f in fields]) for no, fields in records[1:]]


def expected(rows):
    files = {}
    for path, line_no, text in rows:
        files.setdefault(path, []).append((line_no, text))
    return sorted((path, no, fields) for path, lines in files.items() for no, fields in read_by_character(sorted(lines)))


def found(lines, **options):
    return sorted((r.PATH, r.LINE_NO, r.FIELDS) for r in quoted.read_quoted_lines(lines, **options).collect())


@pytest.mark.parametrize("which, block_lines", [("sf001", 100_000), ("odd", 7)])
def test_records_equal_those_of_a_walk_through_the_text(spark, request, which, block_lines):
    lines = tables.quoted_lines(spark, request.getfixturevalue(which)).select("path", "line_no", "text")
    want = expected(map(tuple, lines.collect()))
    assert any("\n" in (f or "") for _, _, fields in want for f in fields)
    assert found(lines, block_lines=block_lines) == want


def test_text_made_to_break_readers(spark):
    # Lines of quotes, commas and backslashes in random order, made up for the test.
    rng = random.Random(2)
    pieces = ['"', '""', ",", "a", "\\", "\\n", "b c", "\r", "", '"x,y"', ",,"]
    rows = [
        (f"f{i}.csv", no, "".join(rng.choice(pieces) for _ in range(rng.randrange(5))))
        for i in range(150) for no in range(1, rng.randrange(2, 14))
    ]
    lines = spark.createDataFrame(rows, "path STRING, line_no INT, text STRING")
    assert found(lines, block_lines=3) == expected(rows)
    assert found(lines.limit(0)) == []
