"""The mix compared with blocks awarded one by one; all rows are made up for the test."""

import random

from shopfloor.llm import mixing


def awarded_singly(targets, limits, blocks):
    won = [0] * len(targets)
    for _ in range(blocks):
        open_sources = [i for i, target in enumerate(targets) if target > 0 and won[i] < limits[i]]
        if open_sources:
            won[max(open_sources, key=lambda i: (targets[i] / (2 * won[i] + 1), -i))] += 1
    return won


def test_blocks_equal_those_awarded_one_by_one():
    rng = random.Random(1)
    for _ in range(500):
        targets = [rng.choice([0, 5, 10, rng.random() * 50]) for _ in range(rng.randint(1, 6))]
        limits = [rng.randint(0, 60) for _ in targets]
        blocks = rng.randint(0, 150)
        assert mixing.award_blocks(targets, limits, blocks) == awarded_singly(targets, limits, blocks)


def test_the_mix_takes_what_was_awarded(spark, monkeypatch):
    rows = [(i, "word " * (i % 9), "abc"[i % 3] if i % 10 else None) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")

    def taken():
        found = {}
        for row, source in zip(sorted(mixing.mix_sources(docs).collect(), key=lambda r: r.doc_id), (r[2] for r in rows)):
            found.setdefault(source, [row.target, row.source_size, 0])[2] += row.taken
        return found

    sources = taken()
    targets, sizes, words = zip(*(sources[name] for name in ("a", "b", "c", None)))
    assert list(words) == awarded_singly(targets, [3 * size for size in sizes], sum(sizes))
    monkeypatch.setattr(mixing, "award_blocks", lambda targets, limits, blocks: [0] * len(targets))
    assert {words for _, _, words in taken().values()} == {0}
