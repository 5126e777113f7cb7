import itertools
import math
from collections import defaultdict

import numpy as np
import pytest

from shopfloor.operators import baskets as operators
from shopfloor.operators.baskets import frequent_pairs, similar_set_candidates
from shopfloor.plans import baskets as bk
from tests.oracle import assert_same, duck

BASKETS_SQL = """SELECT DISTINCT PERSON_ID, ITEM_ID FROM (SELECT DISTINCT ID, PERSON_ID, ITEM_ID FROM txn_csv)
WHERE PERSON_ID IS NOT NULL AND ITEM_ID IS NOT NULL"""


def _baskets(base):
    out = defaultdict(set)
    for p, i in duck(base, BASKETS_SQL).rows:
        out[p].add(i)
    return out


def _brute_itemsets(baskets, min_support):
    n = len(baskets)
    min_count = math.ceil(min_support * n)
    counts = defaultdict(int)
    for items in baskets.values():
        for i in items:
            counts[(i,)] += 1
    frequent = {k: v for k, v in counts.items() if v >= min_count}
    level = sorted(frequent)
    size = 1
    while level:
        size += 1
        singles = sorted({i for k in level for i in k})
        cand = [c for c in itertools.combinations(singles, size)
                if all(tuple(s) in frequent for s in itertools.combinations(c, size - 1))]
        cc = defaultdict(int)
        for items in baskets.values():
            for c in cand:
                if set(c) <= items:
                    cc[c] += 1
        new = {k: v for k, v in cc.items() if v >= min_count}
        frequent.update(new)
        level = sorted(new)
    return frequent, n


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_co_purchase_pairs_match_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(bk.co_purchase_pairs(spark, base), duck(base, bk.CO_PURCHASE_PAIRS_SQL))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_triangles_match_sql(spark, request, which):
    base = request.getfixturevalue(which)
    expected = duck(base, bk.COPURCHASE_TRIANGLES_SQL)
    assert any(row[2] for row in expected.rows)
    assert_same(bk.copurchase_triangles(spark, base), expected)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_itemsets_and_rules_match_brute_force(spark, request, which):
    base = request.getfixturevalue(which)
    expected, n = _brute_itemsets(_baskets(base), 0.01)
    got = {tuple(r["ITEMS"]): (r["SIZE"], r["SUPPORT"]) for r in bk.frequent_itemsets(spark, base).collect()}
    assert got == {k: (len(k), v) for k, v in expected.items()}
    rules = {}
    for items, sup in expected.items():
        if len(items) < 2:
            continue
        for c in items:
            ante = tuple(x for x in items if x != c)
            conf = sup / expected[ante]
            if conf >= 0.5:
                rules[(ante, c)] = (sup, conf, conf / (expected[(c,)] / n))
    got_rules = {(tuple(r["ANTECEDENT"]), r["CONSEQUENT"]): (r["SUPPORT"], r["CONFIDENCE"], r["LIFT"])
                 for r in bk.association_rules(spark, base).collect()}
    assert set(got_rules) == set(rules)
    for k, v in rules.items():
        assert got_rules[k][0] == v[0]
        assert math.isclose(got_rules[k][1], v[1]) and math.isclose(got_rules[k][2], v[2])


def test_itemsets_on_made_up_baskets(spark):
    rows = [("p1", "a"), ("p1", "b"), ("p1", "c"), ("p2", "a"), ("p2", "b"), ("p3", "a"), ("p4", "d")]
    df = spark.createDataFrame(rows, "PERSON_ID STRING, ITEM_ID STRING")
    sets, n = bk.frequent_itemset_table(df, 0.5)
    got = {tuple(r["ITEMS"]): r["SUPPORT"] for r in sets.collect()}
    assert n == 4 and got == {("a",): 3, ("b",): 2, ("a", "b"): 2}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_similar_buyers_recall_and_precision(spark, request, which):
    base = request.getfixturevalue(which)
    exact = {(r[0], r[1]): r[2] for r in duck(base, bk.SIMILAR_BUYER_PAIRS_SQL).rows}
    got = {(r["PERSON_A"], r["PERSON_B"]): r["JACCARD"] for r in bk.similar_buyers(spark, base).collect()}
    high = {k for k, v in exact.items() if v >= 0.8}
    assert all(exact[k] >= 0.6 and math.isclose(v, exact[k]) for k, v in got.items())
    assert len(high & set(got)) >= 0.9 * len(high)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_similar_buyers_match_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(bk.similar_buyers(spark, base), duck(base, bk.SIMILAR_BUYERS_SQL))


def test_similar_set_candidates_cover_every_close_pair(spark):
    # Made-up sets: item "all" is held by nearly every set, a block of owners
    # share one identical set, and the rest are random, so both a hot member
    # and a large group of true pairs are present.
    rng = np.random.default_rng(7)
    sets = {}
    for o in range(300):
        size = int(rng.integers(1, 12))
        sets[f"o{o:03d}"] = {f"i{int(x)}" for x in rng.integers(0, 25, size)} | {"all"}
    for o in range(40):
        sets[f"same{o:02d}"] = {"all", "i1", "i2", "i3", "i4"}
    rows = [(o, i) for o, items in sets.items() for i in items]
    df = spark.createDataFrame(rows, "OWNER STRING, MEMBER STRING")
    for t in (0.5, 0.8, 1.0):
        got = {(r["A"], r["B"]) for r in similar_set_candidates(df, "OWNER", "MEMBER", t).collect()}
        owners = sorted(sets)
        close = {
            (a, b)
            for a, b in itertools.combinations(owners, 2)
            if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= t
        }
        assert close <= got
        assert len(got) < len(owners) * (len(owners) - 1) // 2


def test_sets_of_common_members_give_few_candidates(spark):
    # Every member is in hundreds of sets, so one in common says little.
    rng = np.random.default_rng(3)
    sets = {f"o{o:04d}": set(rng.choice(30, 6, replace=False).tolist()) for o in range(2000)}
    df = spark.createDataFrame([(o, f"i{i}") for o, items in sets.items() for i in items], "OWNER STRING, MEMBER STRING")
    got = {(r["A"], r["B"]) for r in similar_set_candidates(df, "OWNER", "MEMBER", 0.8).collect()}
    assert {(a, b) for a, b in itertools.combinations(sorted(sets), 2) if sets[a] == sets[b]} <= got
    assert len(got) < 5 * len(sets)


def test_copurchase_rank_matches_power_iteration(spark, sf001):
    baskets = _baskets(sf001)
    items = sorted({i for b in baskets.values() for i in b})
    idx = {v: k for k, v in enumerate(items)}
    n = len(items)
    w = np.zeros((n, n))
    for b in baskets.values():
        for x, y in itertools.permutations(sorted(b), 2):
            w[idx[x], idx[y]] += 1
    out = w.sum(axis=1)
    s = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = np.zeros(n)
        nz = out > 0
        flow += (s[nz, None] * w[nz] / out[nz, None]).sum(axis=0)
        new = 0.15 / n + 0.85 * (flow + s[~nz].sum() / n)
        if np.max(np.abs(new - s)) < 1e-15:
            s = new
            break
        s = new
    got = {r["ITEM_ID"]: r["SCORE"] for r in bk.item_copurchase_rank(spark, sf001).collect()}
    assert set(got) == set(items)
    assert abs(sum(got.values()) - 1) < 1e-6
    for it, k in idx.items():
        assert abs(got[it] - s[k]) <= 1e-4 * s[k]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_components_match_union_find(spark, request, which):
    base = request.getfixturevalue(which)
    baskets = _baskets(base)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p, items in baskets.items():
        for i in items:
            a, b = find(("person", p)), find(("item", i))
            if a != b:
                parent[a] = b
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    expected = {}
    for members in groups.values():
        label = min(v for t, v in members if t == "item")
        for t, v in members:
            expected[(t, v)] = (label, len(members))
    got = {(r["NODE_TYPE"], r["NODE_ID"]): (r["COMPONENT"], r["COMPONENT_SIZE"])
           for r in bk.buyer_item_components(spark, base).collect()}
    assert got == expected


def _listed_pairs(monkeypatch):
    """The tables of baskets whose pairs get listed from now on."""
    listed = []

    def noted(df, *args, **options):
        listed.append(df)
        return pairs_within_groups(df, *args, **options)

    pairs_within_groups = operators.pairs_within_groups
    monkeypatch.setattr(operators, "pairs_within_groups", noted)
    return listed


def test_frequent_pairs_do_not_list_those_of_the_largest_baskets(spark, monkeypatch):
    # Made-up baskets: two buyers hold the whole catalogue, the others three products each.
    baskets = {"all": range(40), "most": range(1, 40)} | {f"p{i}": (i % 7, i % 7 + 1, 39) for i in range(30)}
    rows = [(buyer, f"i{item:02d}") for buyer, items in baskets.items() for item in items]
    counts = defaultdict(int)
    for items in baskets.values():
        for pair in itertools.combinations(sorted(f"i{item:02d}" for item in items), 2):
            counts[pair] += 1
    df = spark.createDataFrame(rows, "PERSON_ID STRING, ITEM_ID STRING")
    listed = _listed_pairs(monkeypatch)
    for least in (1, 2, 3, 6):
        got = {(r.ITEM_A, r.ITEM_B): r.BUYERS for r in frequent_pairs(df, least).collect()}
        assert got == {pair: n for pair, n in counts.items() if n >= least}
    assert {r.PERSON_ID for r in listed[2].select("PERSON_ID").collect()}.isdisjoint({"all", "most"})


def test_copurchase_rank_lists_no_pairs(spark, scratch_dir, monkeypatch):
    # Made-up purchases: two products bought together and one bought alone.
    rows = [("t1", "p1", "a"), ("t2", "p1", "b"), ("t3", "p2", "c")]
    spark.createDataFrame(rows, "ID STRING, PERSON_ID STRING, ITEM_ID STRING").write.parquet(f"{scratch_dir}/txn_csv.parquet")
    listed = _listed_pairs(monkeypatch)
    scores = {r.ITEM_ID: r.SCORE for r in bk.item_copurchase_rank(spark, scratch_dir).collect()}
    alone = 0.15 / (3 - 0.85)
    assert scores == pytest.approx({"a": (1 - alone) / 2, "b": (1 - alone) / 2, "c": alone}) and not listed
