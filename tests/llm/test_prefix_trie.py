"""The prefix trie compared with one built from a list of every conversation's beginnings; all chats are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from shopfloor.llm import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth string, path int"


def nodes_by_listing(chats):
    members = defaultdict(list)
    for conv_id, turns in chats:
        turns = tuple((role or "", text or "") for role, text in turns or ())
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((conv_id, len(turns)))
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[child] for child in below) or 1
        saved[node] = sum(saved[child] for child in below) + (len(members[node]) - 1) * len(node[-1][1] if node else "")
        ends = sorted(conv_id for conv_id, depth in members[node] if depth == len(node))
        rows.append((
            min(members[node])[0], len(node), min(members[node[:-1]])[0] if node else None, len(members[node]),
            len(below), leaves[node], saved[node], hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


def chats_with_shared_beginnings():
    rng = random.Random(8)
    said = [("user", "hi"), ("assistant", "hi"), ("user", None), (None, "é 12"), ("user", "word " * 2000)]
    chats = [(i, [rng.choice(said[:3] if d < 2 else said) for d in range(rng.randrange(6))]) for i in range(300)]
    chats += [(1000 + i, chats[7][1]) for i in range(200)]  # many copies of one conversation
    return chats + [(5000, None), (5001, said * 60), (5002, said * 60 + said[:1]), (5002, said), (200_000, said)]


@pytest.mark.parametrize("stretch, id_block", [(250_000, 2**16), (10, 16)])
def test_nodes_equal_those_of_a_listing(spark, monkeypatch, stretch, id_block):
    monkeypatch.setattr(prefix_trie, "STRETCH_TURNS", stretch)
    monkeypatch.setattr(prefix_trie, "ID_BLOCK", id_block)
    chats = chats_with_shared_beginnings()
    table = spark.createDataFrame([(*chat, "x", 1) for chat in chats], SCHEMA).repartition(5)
    assert sorted(map(tuple, prefix_trie.prefix_nodes(table).collect()), key=str) == nodes_by_listing(chats)


def test_no_conversations_have_no_nodes(spark):
    assert prefix_trie.prefix_nodes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_conversations_without_an_id_count_but_name_nothing(spark):
    rows = prefix_trie.prefix_nodes(spark.createDataFrame([(None, [("user", "a")], "", 0), (4, [], "", 0)], SCHEMA)).collect()
    assert sorted((r.depth, r.conv_id, r.n_convs) for r in rows) == [(0, 4, 2), (1, None, 1)]
