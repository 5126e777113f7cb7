"""Ids of the word-wise encoder compared with those of the whole tokenizer; all texts are made up for the test."""

import json
import os
import sys

import pytest
import regex

from shopfloor.llm.packing import PieceEncoder


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def assert_same_ids(encoder, texts):
    got = encoder.encode(texts)
    want = encoder.full.encode_batch(texts, add_special_tokens=False)
    assert [text for text, ids, full in zip(texts, got, want) if ids.tolist() != full.ids] == []


def test_every_character_has_the_tokenizer_s_ids(tokenizer_json):
    encoder = PieceEncoder(tokenizer_json)
    assigned = regex.findall(r"[^\p{Cn}\p{Co}\p{Cs}]", "".join(map(chr, range(0xD800))) + "".join(map(chr, range(0xE000, sys.maxunicode))))
    assert len(assigned) > 140_000
    for start in range(0, len(assigned), 30_000):
        assert_same_ids(encoder, [f"a{c}b {c}1" for c in assigned[start : start + 30_000]])
    assert_same_ids(encoder, ["plain", "\U000323b0x \u0378", "plain \u0378", "a\nb"])


def test_other_tokenizers_are_followed_in_full(tokenizer_json):
    rules = json.loads(tokenizer_json)
    rules["normalizer"]["normalizers"].pop()  # keeps capitals
    encoder = PieceEncoder(json.dumps(rules))
    assert_same_ids(encoder, ["The River", "the river", "", "É 12"])
    assert encoder.encode(["The"])[0].tolist() != encoder.encode(["the"])[0].tolist()
