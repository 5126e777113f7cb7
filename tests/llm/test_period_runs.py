"""Runs of repeated passages, compared with a search over all periods; all texts are made up for the test."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopfloor.llm import period_runs


def runs_by_search(words):
    """Every run, found by walking through the words once for every period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        equal = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, same in enumerate(equal):
            if not same:
                length = i - start + period
                if length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def looping_words(rng):
    words = [b"w%d" % rng.randrange(rng.choice([1, 2, 3, 40])) for _ in range(rng.randrange(150))]
    if words and rng.random() < 0.6:
        start = rng.randrange(len(words))
        period = 1 + (len(words) - start) // rng.randint(3, 10)
        words = [words[i if i < start else start + (i - start) % period] for i in range(len(words))]
    return words


def test_runs_equal_those_of_a_search_over_all_periods():
    rng = random.Random(3)
    for _ in range(60):
        texts = [looping_words(rng) for _ in range(8)]
        assert period_runs.runs_of_texts(texts) == [runs_by_search(words) for words in texts]


def test_blocks_shorter_than_their_scale_find_the_same_runs(monkeypatch):
    monkeypatch.setattr(period_runs, "LONGEST_BLOCK", 4)
    rng = random.Random(4)
    texts = [looping_words(rng) for _ in range(100)]
    assert period_runs.runs_of_texts(texts) == [runs_by_search(words) for words in texts]


@pytest.mark.parametrize("size", [2, 16, 64, 256, 8192])
def test_transform_is_exact_and_reversible(size):
    root = pow(period_runs.ROOT, (period_runs.PRIME - 1) // size, period_runs.PRIME)
    rows = np.random.default_rng(size).integers(0, period_runs.PRIME, (2, size)).astype(float)
    changed = period_runs.Transform(size, root)(rows)
    one = sum(int(x) * pow(root, i, period_runs.PRIME) for i, x in enumerate(rows[0])) % period_runs.PRIME
    assert changed[0, 1] == one
    back = period_runs.Transform(size, pow(root, -1, period_runs.PRIME))(changed)
    assert (back == rows * size % period_runs.PRIME).all()


def test_documents_keep_one_period_of_each_run(spark):
    schema = "doc_id long, text string, runs int, start string, collapsed string"
    loop = "to begin " + "round and round it goes " * 40 + "the end"
    texts = [None, "", " \t\n", "one", loop, loop, "A a a a a a", "é x " * 6, "word " * 30_000]
    docs = spark.createDataFrame([(i if i != 3 else None, t, 1, "s", "c") for i, t in enumerate(texts)], schema)
    rows = {r.doc_id: r for r in period_runs.periodic_runs(docs).collect()}
    assert len(rows) == len(texts)
    assert [tuple(run) for run in rows[4].runs] == [(2, 200, 5)] and rows[5][1:] == rows[4][1:]
    assert rows[4].collapsed == "to begin round and round it goes the end"
    assert [rows[i].runs for i in (0, 1, 2, None, 6)] == [[]] * 5 and rows[None].collapsed == "one"
    assert [tuple(run) for run in rows[7].runs] == [(0, 6, 1)] and rows[7].collapsed == "é x"
    assert [tuple(run) for run in rows[8].runs] == [(0, 30_000, 1)] and rows[8].collapsed == "word"
    digests = {r.doc_id: r for r in period_runs.run_digests(docs).collect()}
    assert digests[4][1:6] == (1, 2, 200, 5, 40_000) and digests[0][1:6] == (0, None, None, None, None)
    assert digests[0].runs_sha256 == digests[0].collapsed_sha256
    assert period_runs.run_digests(docs.where(F.lit(False))).count() == 0
