"""Licence notices in documents, found by ordered signature rules.

Texts are compared as words: A-Z in lower case, punctuation and white space
between words left out.  A rule is a regular expression over these words with
a label and a confidence.  Three things keep hundreds of rules cheap and their
results clean:

- every rule names a keyword that each of its matches holds, and runs only
  over texts with that word;
- rules are ordered, the more telling first: fixed phrases, then licences
  named in a statement ("released under the ..."), then bare names and
  identifiers, then hints;
- a detection that lies within one of an earlier rule, or of an earlier match
  of its own, is suppressed, so "GNU Lesser General Public License" is not
  reported as the General Public License too.

``NAMES`` gives the names of the licences, most specific first; ``FORMS`` the
ways in which a text can name one.  Every name is tried in every form.

Defined cases: a null text is empty and has no words and no detections.
Every row counts for itself, repeated ones too.  An empty table gives an
empty result.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Label | keyword | phrase whose places are always reported.
PHRASES = """
mit       | mit    | under the mit license
apache-2  | apache | apache license version 2
cc-by-nc  | cc     | cc by nc
"""

# Label | keyword | expression for the name.  L stands for the word licence in four languages, V for an optional "version" or "v".
NAMES = """
agpl-3            | affero       | (?:gnu )?affero general public L V3(?: 0)?
agpl-3            | agpl         | (?:gnu )?agpl V3(?: 0)?
agpl              | affero       | (?:gnu )?affero general public L
agpl              | agpl         | (?:gnu )?agpl
lgpl-2.1          | lesser       | (?:gnu )?lesser general public L V2 1
lgpl-3            | lesser       | (?:gnu )?lesser general public L V3(?: 0)?
lgpl-2.1          | lgpl         | (?:gnu )?lgpl V2 1
lgpl-3            | lgpl         | (?:gnu )?lgpl V3(?: 0)?
lgpl-2            | library      | (?:gnu )?library general public L(?: V2(?: 0)?)?
lgpl              | lesser       | (?:gnu )?lesser general public L
lgpl              | lgpl         | (?:gnu )?lgpl
gfdl-1.3          | documentation | (?:gnu )?free documentation L V1 3
gfdl-1.2          | documentation | (?:gnu )?free documentation L V1 2
gfdl              | documentation | (?:gnu )?free documentation L
gpl-3             | general      | (?:gnu )?general public L V3(?: 0)?
gpl-2             | general      | (?:gnu )?general public L V2(?: 0)?
gpl-3             | gpl          | (?:gnu )?gpl V3(?: 0)?
gpl-2             | gpl          | (?:gnu )?gpl V2(?: 0)?
agpl-3            | agplv3       | (?:gnu )?agplv3
lgpl-3            | lgplv3       | (?:gnu )?lgplv3
gpl-3             | gplv3        | (?:gnu )?gplv3
gpl-2             | gplv2        | (?:gnu )?gplv2
gpl               | gnu          | gnu general public L
gpl               | gnu          | gnu gpl
apache-2          | apache       | apache(?: software)? L V2(?: 0)?
apache-2          | apache       | apache V2(?: 0)?(?: L)?
apache-1.1        | apache       | apache(?: software)? L V1 1
apache-2          | apache       | L apache V2(?: 0)?
apache            | apache       | apache(?: software)? L
bsd-2-clause      | bsd          | (?:simplified|2 clause|two clause|freebsd) bsd(?: L)?
bsd-2-clause      | bsd          | bsd 2 clause(?: L)?
bsd-3-clause      | bsd          | (?:new|revised|modified|3 clause|three clause) bsd(?: L)?
bsd-3-clause      | bsd          | bsd 3 clause(?: L)?
bsd-4-clause      | bsd          | (?:original|4 clause|four clause) bsd(?: L)?
0bsd              | 0bsd         | 0bsd
bsd               | bsd          | bsd L
mit-0             | attribution  | mit no attribution(?: L)?
mit               | mit          | mit (?:license|licence|licencia)
mit               | mit          | (?:licence|licencia) mit
mit               | expat        | expat L
isc               | isc          | isc L
mpl-2             | mozilla      | mozilla public L V2(?: 0)?
mpl-1.1           | mozilla      | mozilla public L V1 1
mpl               | mozilla      | mozilla public L
mpl-2             | mpl          | mpl V2(?: 0)?
epl-2             | eclipse      | eclipse public L V2(?: 0)?
epl-1             | eclipse      | eclipse public L V1(?: 0)?
epl               | eclipse      | eclipse public L
edl-1             | eclipse      | eclipse distribution L(?: V1(?: 0)?)?
cddl-1.1          | cddl         | cddl V1 1
cddl-1            | cddl         | cddl(?: V1(?: 0)?)?
cddl-1            | distribution | common development and distribution L
cpl-1             | common       | common public L(?: V1(?: 0)?)?
eupl-1.2          | eupl         | eupl V1 2
eupl              | eupl         | eupl
eupl              | union        | european union public L
artistic-2        | artistic     | artistic L V2(?: 0)?
artistic          | artistic     | artistic L
bsl-1             | boost        | boost software L(?: V1(?: 0)?)?
busl-1.1          | business     | business source L(?: V1 1)?
sspl-1            | side         | server side public L(?: V1)?
elastic-2         | elastic      | elastic L V2(?: 0)?
zlib              | zlib         | zlib L
zlib              | libpng       | (?:zlib )?libpng L
unlicense         | unlicense    | (?:the )?unlicense
wtfpl             | wtfpl        | wtfpl
cc0-1             | cc0          | (?:creative commons )?cc0(?: 1 0)?(?: universal)?
cc0-1             | zero         | creative commons zero(?: 1 0)?
cc-by-nc-nd       | cc            | cc by nc nd(?: [1-4] [05])?
cc-by-nc-sa       | cc            | cc by nc sa(?: [1-4] [05])?
cc-by-nc          | cc            | cc by nc(?: [1-4] [05])?
cc-by-nd          | cc            | cc by nd(?: [1-4] [05])?
cc-by-sa          | cc            | cc by sa(?: [1-4] [05])?
cc-by             | cc            | cc by(?: [1-4] [05])
cc-by-nc-nd       | noncommercial | creative commons attribution noncommercial no ?derivatives(?: [1-4] [05])?
cc-by-nc-sa       | noncommercial | creative commons attribution noncommercial share ?alike(?: [1-4] [05])?
cc-by-nc          | noncommercial | creative commons attribution noncommercial(?: [1-4] [05])?
cc-by-nc          | commercial   | creative commons attribution non commercial(?: [1-4] [05])?
cc-by-nd          | attribution  | creative commons attribution no ?derivatives(?: [1-4] [05])?
cc-by-sa          | attribution  | creative commons attribution share ?alike(?: [1-4] [05])?
cc-by             | attribution  | creative commons attribution(?: [1-4] [05])?
creative-commons  | commons      | creative commons L
odbl-1            | database     | open (?:data commons open )?database L(?: V1(?: 0)?)?
odbl-1            | odbl         | odbl(?: V1(?: 0)?)?
odc-by-1          | odc          | odc by(?: V1(?: 0)?)?
pddl-1            | pddl         | pddl(?: V1(?: 0)?)?
ogl-uk-3          | government   | open government L V3(?: 0)?
ogl-uk            | government   | open government L
etalab-2          | ouverte      | L ouverte(?: etalab)?(?: V2(?: 0)?)?
dl-de-by-2        | datenlizenz  | datenlizenz deutschland namensnennung(?: V2(?: 0)?)?
dl-de-zero-2      | datenlizenz  | datenlizenz deutschland zero(?: V2(?: 0)?)?
ofl-1.1           | font         | (?:sil )?open font L(?: V1 1)?
openrail-m        | openrail     | (?:creativeml |bigscience )?openrail(?: m)?(?: L)?
llama-2           | llama        | llama 2 community L
llama-3           | llama        | llama 3(?: [1-3])? community L
gemma             | gemma        | gemma terms of use
python-2          | python       | python software foundation L(?: V2(?: 0)?)?
php-3             | php          | php L(?: V3 0?1)?
ruby              | ruby         | ruby L
postgresql        | postgresql   | postgresql L
openssl           | openssl      | openssl L
curl              | curl         | curl L
mulan-psl-2       | mulan        | mulan (?:psl|permissive software L)(?: v?2(?: 0)?)?
ms-pl             | microsoft    | microsoft public L
ms-rl             | microsoft    | microsoft reciprocal L
"""

# Confidence and the words around a name, most telling first.  NAME stands for the name.
FORMS = (
    (1.0, "spdx license identifier NAME"),
    (0.95, "(?:licensed|released|distributed|published|available|provided|covered|governed|redistributed|shared|offered) "
           "(?:by|under|with) (?:the )?(?:terms of )?(?:the )?NAME"),
    (0.95, "(?:unter|sous|bajo) (?:(?:der|la) )?NAME"),
    (0.8, "NAME"),
)

# Rules for texts that name no licence: label | keyword | confidence | expression.
NOTICES = """
mit                  | lizenz     | 0.95 | unter (?:der )?mit lizenz
mit                  | hereby     | 0.95 | permission is hereby granted free of charge to any person obtaining a copy
isc                  | permission | 0.9  | permission to use copy modify and or distribute this software for any purpose with or without fee
bsd                  | binary     | 0.9  | redistribution and use in source and binary forms with or without modification are permitted
zlib                 | warranty   | 0.9  | this software is provided as is without any express or implied warranty
unlicense            | unencumbered | 0.9 | this is free and unencumbered software released into the public domain
gpl                  | redistribute | 0.7 | you can redistribute it and or modify it under the terms of the gnu
public-domain        | domain     | 0.8  | (?:released|dedicated|placed) (?:in|into|to) the public domain
public-domain        | domain     | 0.5  | (?:is|are) in the public domain
all-rights-reserved  | reserved   | 0.8  | (?:copyright|©) (?:[^ ]+ ){0,8}all rights reserved
all-rights-reserved  | reserved   | 0.7  | all rights reserved
all-rights-reserved  | vorbehalten | 0.7 | alle rechte vorbehalten
all-rights-reserved  | réservés   | 0.7  | tous droits réservés
all-rights-reserved  | reservados | 0.7  | todos los derechos reservados
proprietary          | proprietary | 0.6 | (?:confidential and proprietary|proprietary and confidential)
no-redistribution    | redistribution | 0.6 | redistribution (?:is )?(?:prohibited|forbidden|not permitted)
non-commercial       | commercial | 0.5  | for non commercial use only
"""

LICENCE_WORD = "(?:license|licence|lizenz|licencia)"
# Bytes between words become spaces and A-Z lower case; letters beyond ASCII belong to words.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: bytes
    score: float
    pattern: re.Pattern[bytes]
    fixed: bool = False


def _rule(label: str, keyword: str, score: float, words: str, fixed: bool = False) -> Rule:
    return Rule(label, keyword.encode(), score, re.compile(f"(?<![^ ])(?:{words})(?![^ ])".encode()), fixed)


def _table(text: str, columns: int = 3) -> list[list[str]]:
    return [[cell.strip() for cell in line.split("|", columns - 1)] for line in text.strip().split("\n")]


@cache
def rules() -> tuple[Rule, ...]:
    """All rules, the first to decide first."""
    listed = [_rule(label, keyword, 1.0, phrase, fixed=True) for label, keyword, phrase in _table(PHRASES)]
    spelled = {"L": LICENCE_WORD, "V": "(?:version )?v?"}
    names = [(*rule, re.sub("[LV]", lambda short: spelled[short[0]], name)) for *rule, name in _table(NAMES)]
    for score, form in FORMS:
        listed += [_rule(label, keyword, score, form.replace("NAME", f"(?:{name})")) for label, keyword, name in names]
    listed += [_rule(label, keyword, float(score), words) for label, keyword, score, words in _table(NOTICES, 4)]
    return tuple(listed)


class Kept:
    """Detections that stand, as places in the text, and whether a new one lies within any of them."""

    def __init__(self) -> None:
        self.found: list[tuple[int, int, Rule]] = []
        self.starts: list[int] = []
        self.ends: list[int] = []  # the furthest end of all that start here or before

    def add(self, rule: Rule, line: bytes) -> None:
        new = [
            (match.start(), match.end(), rule)
            for match in rule.pattern.finditer(line)
            if rule.fixed or not self._covers(*match.span())
        ]
        if new:
            self.found = sorted(self.found + new, key=lambda found: found[:2])
            self.starts = [start for start, _, _ in self.found]
            self.ends = list(accumulate((end for _, end, _ in self.found), max))

    def _covers(self, start: int, end: int) -> bool:
        at = bisect_right(self.starts, start)
        return at > 0 and self.ends[at - 1] >= end


def detections(text: bytes) -> tuple[int, list[dict]]:
    """How many words UTF-8 ``text`` has, and its detections in order."""
    words = text.translate(WORD_BYTES).split()
    line, present, kept = b" ".join(words), KEYWORDS.intersection(words), Kept()
    if present:
        for rule in rules():
            if rule.keyword in present:
                kept.add(rule, line)
    if not kept.found:
        return len(words), []
    places = list(accumulate((len(word) + 1 for word in words), initial=0))
    rows = []
    for start, end, rule in kept.found:
        first, last = bisect_left(places, start), bisect_left(places, end)
        rows.append({"start": first, "length": last - first, "label": rule.label, "score": rule.score, "phrase": rule.fixed})
    return len(words), rows


KEYWORDS = frozenset(rule.keyword for rule in rules())
FOUND = pa.list_(pa.struct([
    ("start", pa.int64()), ("length", pa.int64()), ("label", pa.string()), ("score", pa.float64()), ("phrase", pa.bool_()),
]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [detections(text.as_py() or b"") for text in batch.column(1)]
        columns = [batch.column(0), pa.array([n for n, _ in found], pa.int64()), pa.array([rows for _, rows in found], FOUND)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "licenses"])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words`` and ``licenses`` of every row of ``docs``.

    A licence has its first word's number ``start`` (from 0), its ``length``
    in words, a ``label``, a ``score`` from 0 to 1 and whether it is one of
    the fixed ``phrase``s.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(
        _scan,
        "doc_id long, n_words long, licenses array<struct<start: long, length: long, label: string, score: double, phrase: boolean>>",
    )


def _labels(found: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda f: f["label"]))), ",")


def license_labels(docs: DataFrame) -> DataFrame:
    """The labels of every document and where its fixed phrases stand.

    Columns: ``doc_id``, ``n_words``, ``n_base`` (places of fixed phrases),
    ``first_word`` and ``last_word`` (their smallest and largest start),
    ``base_labels``, ``labels`` (of all detections) and ``score``, that of
    the surest detection, 0 without any.
    """
    phrases = F.filter("licenses", lambda f: f["phrase"])
    starts = F.transform(phrases, lambda f: f["start"])
    return scan_licenses(docs).select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        _labels(phrases).alias("base_labels"),
        _labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda f: f["score"])), F.lit(0.0)).alias("score"),
    )
