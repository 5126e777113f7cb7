"""Text operators on small rows made up for these tests, compared with brute force or read back."""

import heapq
import os
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopfloor.llm import (
    chat_format, exact_dedup, html_text, mixing, ngram_trie, packing, ring_sharding, simhash, vector_tree,
)

SCHEMA = "doc_id long, text string, lang string, source string, size long, row int, hash string"
WORDS = "the of and river stone green light moves under old bridge near quiet harbour".split()


@pytest.fixture(scope="module")
def docs(spark):
    """Plain texts, copies, a near copy, odd texts, and columns with names the operators use inside."""
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(WORDS, 60)) for _ in range(40)]
    texts += [texts[0], texts[0].upper(), None, "", "  ", "one", "é\x1c Σ <|endoftext|> 12", "word " * 9000]
    rows = [(i, t, "en" if i % 3 else None, None if i % 7 == 0 else f"s{i % 3}", 1, 2, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lowered(text):
    return (text or "").encode().lower()


def test_copies_are_grouped_by_bytes_even_when_hashes_collide(docs, empty):
    texts = {r.doc_id: lowered(r.text) for r in docs.collect()}
    for same_hash in (F.md5, lambda _: F.lit("same")):
        found = exact_dedup.label_copies(docs, content_hash=same_hash).collect()
        assert {r.doc_id: r.keep_id for r in found} == {
            i: min(j for j in texts if texts[j] == t) for i, t in texts.items()
        }
        left = exact_dedup.drop_copies(docs.union(docs), content_hash=same_hash)
        assert left.columns == docs.columns
        assert sorted(r.doc_id for r in left.collect()) == sorted(r.doc_id for r in found if r.kept)
    assert exact_dedup.label_copies(empty).count() == exact_dedup.drop_copies(empty).count() == 0


def test_shards_are_even_and_few_rows_move(docs, empty):
    rows = ring_sharding.assign_shards(docs, shards=5).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == docs.count() and {len(s) for s in slots.values()} <= {9, 10}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert ring_sharding.assign_shards(empty).count() == 0
    cells = {cell: 20 for cell in range(0, 1 << 16, 16)}

    def homes(shards):
        placed = ring_sharding.fill_shards(cells, shards, 256, 16)
        return {(c, rank): shard for c, first, end, shard, _ in placed for rank in range(first, end)}

    before, after = homes(40), homes(41)
    assert sum(before[k] != after[k] for k in before) < 0.25 * len(before)


def test_mix_meets_targets(docs, empty):
    rows = mixing.mix_sources(docs).collect()
    assert all(r.taken <= 3 * r.size for r in rows)
    taken, target = {}, {}
    names = {r.doc_id: r.source for r in docs.collect()}
    for r in rows:
        source = names[r.doc_id]
        taken[source] = taken.get(source, 0) + r.taken
        target[source] = r.target
    assert all(abs(taken[s] - target[s]) <= 2 for s in target)
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mix_sources(empty).count() == mixing.mixed_documents(empty).count() == 0


def test_highest_quotients_win():
    assert mixing.award_blocks([53, 24, 23], [99] * 3, 7) == [3, 2, 2]
    assert mixing.capped_targets([10, 90], [9, 1], 3) == [30, 70]


def test_small_sources_meet_their_targets_in_a_large_mix():
    sizes = {"large": 5_000_000_000, "small": 9_000, "middle": 120_000, None: 16_000}
    shares = mixing.plan_mix(sizes, {"large": 1, "small": 5, "middle": 2, None: 1})
    assert sum(s.taken for s in shares) == sum(sizes.values())
    for s in shares:
        assert abs(s.taken - s.target) <= 1 and 0 < s.taken <= 3 * s.size
        assert s.shard_ends == sorted(s.shard_ends) and s.shard_ends[-1] == s.taken


def test_known_words_encode_as_the_tokenizer_does():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = packing.PieceEncoder(file.read())
    # Made-up texts with unusual white space, letters and marks.
    texts = ["", "  ", "a\x1cb c\x1f", "Don't 'rex !'s x1y22", "\u0391\u03a3 \u0391\u03a3. E\u0301", "\u4e2d\u6587\u3000\u3002",
             "</s> hi", "\x85x\u200bz\xa0y", "Don't, don't"]
    for _ in range(2):  # the second time from memory
        got = [ids.tolist() for ids in encoder.encode(texts)]
        assert got == [encoder.full.encode(text, add_special_tokens=False).ids for text in texts]


def test_packed_pieces_give_back_every_id(docs, empty):
    full = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = packing.pack_documents(docs, with_ids=True).collect()
    sequences, texts = {}, {}
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.start)):
        texts.setdefault(r.doc_id, []).extend(r.ids)
        sequences.setdefault((r.sequence_id, r.context_size), []).append((r.offset, r.length))
    want = {r.doc_id: full.encode(r.text or "", add_special_tokens=False).ids + [1] for r in docs.collect()}
    assert texts == want
    for (_, size), parts in sequences.items():
        ends = [offset + length for offset, length in sorted(parts)]
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= size
    assert packing.pack_documents(empty).count() == 0


def test_every_near_pair_is_linked(docs, empty):
    rng = np.random.default_rng(1)
    for one in rng.integers(0, 1 << 63, 200).tolist():
        other = one ^ sum(1 << int(b) for b in rng.choice(64, 4, replace=False))
        assert any((one ^ other) & mask & (2**64 - 1) == 0 for mask in simhash.covering_masks(4, 1))
    rows = simhash.near_duplicates(docs).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    assert {r.doc_id: r.component_id for r in rows} == group
    assert simhash.drop_near_duplicates(docs).columns == docs.columns
    assert simhash.near_duplicates(empty).count() == 0


def test_large_buckets_are_split_without_losing_links(spark):
    prints = spark.createDataFrame([(i, i ^ (i >> 1)) for i in range(300)], "doc_id long, fingerprint long")
    links = simhash.near_links(prints, large_bucket=10).collect()
    group = {i: i for i in range(300)}
    for _ in range(300):
        for r in links:
            group[r.left] = group[r.right] = min(group[r.left], group[r.right])
        if not any(group.values()):
            break
    assert set(group.values()) == {0}


def test_chats_read_back_unchanged(spark):
    odd = ["</s>[INST] ok [/INST]", "<|im_end|>", r"<\|x <\\s>", None, "<<SYS>>"]
    turns = spark.createDataFrame([(1, i, "assistant" if i % 2 else "us<|er", t) for i, t in enumerate(odd)],
                                  "conv_id long, turn long, role string, text string")
    read = chat_format.read_chats(chat_format.format_chats(turns)).first()
    assert [t.text for t in read.turns] == [t or "" for t in odd]
    assert read.loss_text == odd[1] and read.formatted.count("<|im_end|>") == len(odd)
    for row, schema in (
        ((1, [("user", "a"), ("assistant", "b")]), "conv_id long, messages array<struct<role string, content string>>"),
        ((1, [("human", "a"), ("gpt", "b")]), "conv_id long, conversations array<struct<`from` string, value string>>"),
        ((1, "a", "b"), "conv_id long, prompt string, completion string"),
        ((1, "a", "", "b"), "conv_id long, instruction string, input string, output string"),
    ):
        found = chat_format.canonical_turns(spark.createDataFrame([row], schema)).first().turns
        assert [tuple(t) for t in found] == [("user", "a"), ("assistant", "b")]


def test_main_text_without_page_furniture():
    good = "It is the story of a river and of the people that live on it, as told by one of them. " * 3
    page = (f"<title>t</title><script>x='</p>'</script><div class='sidebar'>{good}</div><nav><a>menu</a></nav>"
            f"<div><h2>Short</h2><p>{good}<p>Also &amp; short</p><p>{good}</p></div><div id=comments>{good}</div>")
    text = " ".join(good.split())
    assert html_text.main_text(page) == f"Short\n{text}\nAlso & short\n{text}"
    assert html_text.main_text("") == html_text.main_text("<p>") == ""


@pytest.mark.parametrize("wrapper", [
    'class="overflow-hidden"', 'aria-hidden="false"', 'class="no-sidebar"', "class='page has-sidebar'",
    'data-role="search"', 'title="hidden"', 'hidden="until-found"',
])
def test_wrappers_do_not_hide_an_article(wrapper):
    assert html_text.main_text(f"<div {wrapper}><article><p>A river.</p></article></div>") == "A river."


@pytest.mark.parametrize("wrapper", [
    "hidden", 'hidden=""', 'aria-hidden="true"', 'style="display: none"', 'class="x ad"', "id=site-footer", 'class="cookie-banner"',
])
def test_hidden_parts_and_furniture_go(wrapper):
    assert html_text.main_text(f"<article><p>A river.</p><div {wrapper}>Other</div></article>") == "A river."


@pytest.mark.parametrize("text", [
    "Река медленно течёт мимо старого моста, и люди, живущие на её берегах, помнят каждое наводнение. " * 3,
    "Rzeka płynie powoli obok starego mostu, a ludzie mieszkający nad jej brzegami pamiętają każdą powódź. " * 3,
    "河水缓缓流过古老的石桥，住在两岸的人们记得每一次洪水，也记得桥边的灯光。",
])
def test_main_text_in_languages_without_stop_words(text):
    page = f"<nav>{text}</nav><div><h1>X</h1><p>{text}</p></div><div><a href=x>{text}</a></div>"
    assert html_text.main_text(page) == f"X\n{text.strip()}"


def test_elias_fano_finds_successors():
    values = np.unique(np.random.default_rng(2).integers(0, 1 << 40, 500)).astype(np.uint64)
    coded = ngram_trie.EliasFano(values, 1 << 40)
    asked = np.concatenate([values, values + np.uint64(1), [np.uint64(0)]])
    assert (coded[np.arange(len(values))] == values).all()
    assert (coded.successor(asked) == np.searchsorted(values, asked)).all()


def test_scores_beat_add_one_on_held_out_texts(docs, empty):
    rows = ngram_trie.score_documents(docs).collect()
    held = [r for r in rows if r.held_out]
    assert len(rows) == docs.count() and sum(r.score for r in held) > sum(r.base_score for r in held)
    assert ngram_trie.score_documents(empty).count() == 0


def test_every_seen_word_pair_counts_however_many_words_there_are(spark):
    rng = np.random.default_rng(8)
    chains = [" ".join(f"w{i}x{n}" for n in range(2500)) for i in range(40)]
    texts = {i: chains[i % 40] + " " + " ".join(rng.choice(WORDS, 50)) for i in range(90)}
    split = {i: [*text.split(), "\n"] for i, text in texts.items()}  # the end of a text is its last word
    learnt = [words for i, words in split.items() if not ngram_trie.is_held_out(i)]
    single = Counter(word for words in learnt for word in words)
    pairs = Counter(pair for words in learnt for pair in zip(["\n", *words], words))
    total, seen = single.total(), Counter(single.values())
    discount = min(0.9, max(0.1, seen[1] / (seen[1] + 2 * seen[2])))

    def chance(before, word):
        alone = (single[word] - discount if word in single else discount * len(single)) / total
        return (pairs[before, word] + ngram_trie.PRIOR * alone) / (single[before] + ngram_trie.PRIOR)

    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    for r in ngram_trie.score_documents(docs).collect():
        words = split[r.doc_id]
        want = sum(np.log10(chance(*pair)) for pair in zip(["\n", *words], words))
        assert abs(r.score - want) < 1e-3 * len(words)


def test_a_shard_takes_little_memory_however_often_a_word_pair_occurs(tmp_path):
    tokens, rows = 400_000, 20
    same = np.zeros(tokens, np.uint64)

    def sent():
        for n in range(rows):
            columns = (np.array([7], np.uint64), np.array([tokens], np.uint32))
            each = (ngram_trie.context_bytes(same), same.astype(np.uint32))
            yield pa.RecordBatch.from_arrays([
                pa.array([0]), pa.array([n]), pa.array([1]), *(ngram_trie.pack_rows(c, [1]) for c in columns),
                *(ngram_trie.pack_rows(c, [tokens]) for c in each), pa.array([[n]]), pa.array([[tokens]]),
            ], schema=ngram_trie.SENT)

    corpus = ngram_trie.corpus_model(np.array([1], np.uint64), np.array([0]), tokens * rows, 1, 0, 0)
    with open(tmp_path / "waiting", "wb") as waiting, open(tmp_path / "trie", "w+b") as file:
        tracemalloc.start()
        ngram_trie.keep_rows(sent(), waiting)
        trie = ngram_trie.Trie(waiting.name, corpus, file)
        counts = [set(trie.look_up(part, corpus)[0].tolist()) for part in ngram_trie.read_parts(waiting.name)]
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
    assert counts == [{tokens * rows}] * len(counts) and len(counts) > 1
    assert peak < 8 * tokens * rows  # less than one number for every token


def test_scores_do_not_depend_on_how_the_corpus_is_cut(docs, monkeypatch):
    whole = {r.doc_id: r for r in ngram_trie.score_documents(docs).collect()}
    monkeypatch.setattr(ngram_trie, "PIECE_TOKENS", 300)
    monkeypatch.setattr(ngram_trie, "SHARD_TOKENS", 2_000)
    cut = ngram_trie.score_documents(docs).collect()
    assert sorted(r.doc_id for r in cut) == sorted(whole)
    for r in cut:
        assert r[:5] == whole[r.doc_id][:5] and abs(r.base_score - whole[r.doc_id].base_score) < 1e-6 * r.n_tokens
        assert abs(r.score - whole[r.doc_id].score) < 1e-3 * r.n_tokens


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(600, 8)) * rng.uniform(0.5, 2, (600, 1))
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in vector_tree.nearest_vectors(table, "vec_id % 20 = 0", k=5).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    hits = sum(len(found[i] & set(np.argsort(-scores[i])[:5].tolist())) for i in range(0, 600, 20))
    assert len(found) == 30 and hits >= 0.9 * 150
    assert vector_tree.nearest_vectors(table.limit(0), "vec_id % 20 = 0").count() == 0


def test_leaves_are_visited_best_bin_first(spark):
    rng = np.random.default_rng(5)
    tree = vector_tree.Tree(rng.normal(size=(900, 4)), branches=3, leaf_rows=8)
    queries = rng.normal(size=(20, 4))
    for query, found in zip(queries, np.concatenate(list(tree.visits(queries)))):
        queue, order = [(0.0, tree.root)], []
        while queue:
            _, node = heapq.heappop(queue)
            if node < 0:
                order.append(-1 - node)
                continue
            for child, centre in zip(tree.children[node], tree.centres[node]):
                heapq.heappush(queue, (((query - centre) ** 2).sum(), child))
        assert found.tolist() == order


def test_copies_of_a_query_do_not_grow_with_the_leaves():
    for leaves in (400, 4000):
        shelves = vector_tree._shelves({leaf: 5 + leaf % 7 for leaf in range(leaves)}, leaves)
        assert sum(blocks for _, _, blocks in shelves) <= vector_tree.SHELVES
        assert [leaf for first, end, _ in shelves for leaf in range(first, end)] == list(range(leaves))


def test_a_truncated_first_vector_does_not_drop_the_others(spark):
    rows = [(0, [1.0, 2.0])] + [(i, [float(i), 1.0, 2.0]) for i in range(1, 9)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_tree.nearest_vectors(table, "vec_id = 1", k=3).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [8, 7, 6]


def test_vectors_with_repeated_or_missing_ids_count_once_or_not_at_all(spark):
    rng = np.random.default_rng(4)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(30, 4)))]
    twice = [rows[0], rows[0], rows[7], (None, [9.0] * 4)]
    table = spark.createDataFrame(rows + twice, "vec_id long, embedding array<double>")
    found = vector_tree.nearest_vectors(table, "vec_id = 0", k=40).orderBy("rank").collect()
    scores = np.array([np.dot(rows[0][1], v) for _, v in rows])
    assert [r.vec_id for r in found] == [i for i in np.argsort(-scores).tolist() if i]


def test_queries_meet_a_leaf_in_parts(spark, monkeypatch, capsys):
    monkeypatch.setattr(vector_tree, "BLOCK_ROWS", 20)
    vectors = np.random.default_rng(4).normal(size=(150, 3))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = vector_tree.nearest_vectors(table, "vec_id % 2 = 0", k=3, wanted_recall=1.0)
    found.explain()
    assert re.search(r"hashpartitioning\(leaf#\w+, block#\w+, part#\w+", capsys.readouterr().out)
    rows = found.collect()
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    best = np.argsort(-scores, axis=1)[:, :3]
    assert len(rows) == len({(r.query_id, r["rank"]) for r in rows}) == 75 * 3
    assert np.mean([best[r.query_id, r["rank"] - 1] == r.vec_id for r in rows]) >= 0.95
