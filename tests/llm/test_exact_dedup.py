"""Groups of equal texts compared with plain Python; all rows are made up for the test."""

import hashlib
from collections import Counter

from shopfloor.llm import exact_dedup


def test_the_largest_id_of_a_group_stays_once(spark):
    texts = ["A b", "a B", "a b ", None, "", "É", "é", "x" * 100_000]
    rows = [(i, text) for i, text in enumerate(texts)] + [(1, "a B"), (1, "a B"), (7, "other"), (None, "É"), (None, "É")]
    docs = spark.createDataFrame([(*row, 1, "h") for row in rows], "doc_id long, text string, times int, hash string")
    found = exact_dedup.label_copies(docs, keep="largest").collect()

    groups = {}
    for doc_id, text in rows:
        body = (text or "").encode().lower()
        groups.setdefault(hashlib.sha256(body).hexdigest(), []).append(doc_id)
    expected = Counter()
    for digest, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        for at, doc_id in enumerate(ids):
            expected[doc_id, keep, len(ids), doc_id == keep and at == ids.index(keep), digest] += 1
    assert Counter(map(tuple, found)) == expected
    assert sum(r.kept for r in found) == len(groups)
