"""Licence detection on notices made up for the test."""

import re

import pytest

from shopfloor.llm import license_scan

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "gpl-3",
    "GNU Lesser General Public License v2.1": "lgpl-2.1",
    "SPDX-License-Identifier: Apache-2.0": "apache-2",
    "Veröffentlicht unter der MIT-Lizenz": "mit",
    "Sous licence MIT": "mit",
    "BSD 3-Clause License": "bsd-3-clause",
    "Tous droits réservés.": "all-rights-reserved",
    "dedicated to the public domain": "public-domain",
    "nur mit Lizenz erlaubt; commits to a general apache": "",
}


def labels(text):
    return ",".join(sorted({found["label"] for found in license_scan.detections(text.encode())[1]}))


@pytest.mark.parametrize("text", NOTICES)
def test_notices_have_their_label(text):
    assert labels(text) == NOTICES[text]


def test_keywords_lose_no_match():
    """Without the keyword check every rule runs over every text; the result is the same."""
    everything = " . ".join(NOTICES) + " . Licensed under CC BY-NC-SA 4.0, (c) Mozilla Public License 2.0, GPLv2"
    line = b" ".join(everything.encode().translate(license_scan.WORD_BYTES).split())
    words = set(line.split())
    for rule in license_scan.rules():
        for match in rule.pattern.finditer(line):
            assert rule.keyword in words and rule.keyword in match[0].split(), (rule, match[0])


def test_a_detection_within_an_earlier_one_is_suppressed():
    _, found = license_scan.detections(b"Under the GNU Affero General Public License version 3 or the GNU GPL")
    assert [(f["label"], f["start"], f["length"]) for f in found] == [("agpl-3", 2, 7), ("gpl", 11, 2)]


def test_fixed_phrases_are_found_wherever_they_stand(spark):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    texts = [
        None, "", "...", "Released under the MIT License.", "CC BY-NC 4.0; cc-by-nc! " * 3, "under the mit licenses",
        "Apache License, Version 2.0 " + "word " * 50_000 + "(cc) by/nc", "under\nthe\tMIT license under the MIT license",
    ]
    schema = "doc_id long, text string, labels string, n_words string, start int"
    docs = spark.createDataFrame([(i, t, "x", "y", 1) for i, t in enumerate(texts)] + [(None, texts[3], "", "", 0)], schema)
    rows = {r.doc_id: r for r in license_scan.license_labels(docs).collect()}
    assert len(rows) == len(texts) + 1 and rows[None][1:] == rows[3][1:]
    for i, text in enumerate(texts):
        lowered = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [
            (at, label) for phrase, label in phrases.items() for at in range(len(words))
            if words[at : at + len(phrase.split())] == phrase.split()
        ]
        starts = [at for at, _ in places]
        expected = (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert tuple(rows[i])[1:5] == expected
        assert rows[i].base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, rows[i].base_labels.split(","))) <= set(rows[i].labels.split(","))
        assert rows[i].score == (1.0 if places else 0.0)
    assert license_scan.license_labels(docs.limit(0)).count() == 0
