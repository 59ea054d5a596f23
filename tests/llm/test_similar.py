"""Similar groups against comparing every two documents."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from commentlens.llm import similar
from commentlens.llm.components import components


def shingles(text, size):
    words = [w for w in re.split(r"[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute(rows, size, percent):
    sets, root = {d: shingles(t, size) for d, t in rows}, {d: d for d, _ in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {d: (len(sets[d]), find(d)) for d in sets}


def made_up_rows():
    rng = random.Random(11)
    word = lambda: f"w{rng.randrange(400)}"
    passage = [word() for _ in range(40)]
    rows = [(0, None), (1, ""), (2, "One  two"), (3, "one\ttwo"), (4, "two one"), (5, "one")]
    for doc in range(6, 260):
        words = [word() for _ in range(rng.randrange(3, 120))]
        if doc % 4 == 0:
            words = passage + words[:12]
        if doc % 3 == 0:  # a near copy of an earlier text, which can be one itself
            words = (rows[rng.randrange(6, doc)][1] if doc > 6 else "x y").split()
            for _ in range(rng.randrange(0, 3)):
                words[rng.randrange(len(words))] = word()
        rows.append((doc, " ".join(words)))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("size, percent, common", [(4, 85, 8), (5, 80, 3)])
def test_equals_brute_force(spark, monkeypatch, size, percent, common):
    monkeypatch.setattr(similar, "COMMON_DOCS", common)
    monkeypatch.setattr(similar, "TOGETHER", 5)
    rows = made_up_rows()
    df = spark.createDataFrame([(d, t, 0) for d, t in rows], "doc_id long, text string, root int").repartition(3)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar.similar_groups(df, size=size, percent=percent).collect()}
    want = brute(rows, size, percent)
    assert got == want
    if size == 5:
        assert {r["doc_id"] for r in similar.one_of_each(df).collect()} == {d for d, (_, root) in want.items() if root == d}


def test_only_longer_lists_get_vectors(spark, monkeypatch):
    kept, stored = {}, similar.stored
    monkeypatch.setattr(similar, "stored", lambda df, name: kept.setdefault(name, stored(df, name)) if name == "mixed_lists" else stored(df, name))
    rows = []
    for k in range(40):  # two or three texts share half of their words, which doesn't link them
        half = [f"h{k}x{i}" for i in range(60)]
        rows += [(10 * k + j, " ".join(half + [f"o{k}x{j}x{i}" for i in range(60)])) for j in range(2 + k % 2)]
    rows += [(1000 + k, rows[k][1] + " end") for k in range(5)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar.similar_groups(df).collect()}
    assert got == brute(rows, 4, 85)
    members = [r["count"] for r in kept["mixed_lists"].groupBy("list").count().collect()]
    assert members and min(members) > 2


def test_search_equals_counting():
    rng = np.random.default_rng(1)
    for _ in range(40):
        query = np.unique(rng.integers(0, 60, 40))
        sets = [np.unique(np.append(rng.choice(query, rng.integers(1, 40)), rng.integers(0, 60, rng.integers(0, 8)))) for _ in range(12)]
        want = [k for k, s in enumerate(sets) if 100 * len(np.intersect1d(s, query)) >= 70 * len(np.union1d(s, query))]
        assert similar.t_occurrence(query, sets, 70) == want


def test_lists_keep_only_members_that_can_link():
    rng = np.random.default_rng(3)
    for _ in range(60):
        size = rng.integers(0, 60)
        route, n = np.sort(rng.integers(0, 12, size)).astype(np.uint32), rng.integers(1, 60, size)
        place = rng.integers(0, n * 15 // 100 + 1)
        fits = lambda i, j: i != j and route[i] == route[j] and 185 * min(n[i] - place[i], n[j] - place[j]) >= 85 * (n[i] + n[j])
        want = [any(fits(i, j) for j in range(size)) for i in range(size)]
        assert similar._has_partner(85, route, n, place).tolist() == want


def test_longer_vectors_part_long_sets_and_keep_links():
    rng = np.random.default_rng(5)
    for n in (1100, 2040, 2060, 9000):
        h = rng.integers(0, 1 << 63, 3 * n, dtype=np.uint64)
        one, cut, other = h[:n], h[:-(-85 * n // 100)], h[n:2 * n]
        fine = [similar._fine(x) for x in (one, cut, other)]
        assert similar._can_link_fine(85, n, len(cut), fine[0], fine[1])  # 85 percent in common
        assert not similar._can_link_fine(85, n, n, fine[0], fine[2])
    assert similar._fine(h[:1024]) is None and similar._can_link_fine(85, n, 1024, fine[0], None)


def test_sets_of_very_different_size_cannot_link():
    rng = np.random.default_rng(7)
    h = rng.integers(0, 1 << 63, 9500, dtype=np.uint64)
    small, large = (similar._odd_bits(x, 0, 1, similar.WORDS) for x in (h[:800], h[800:]))
    assert not similar._can_link(85, 800, 8700, small, large).any()
    table = similar._lists(85)(similar.pa.table({"bucket": [0], "entries": [similar.packing.pack(
        [np.zeros(4, np.uint32), np.arange(4)], [np.arange(4), np.array([800, 8700, 820, 8600]), np.zeros(4, np.int64)])]}))
    assert table["id"].to_pylist() == [0, 1, 2, 3]
    assert table["head"].to_pylist() == [0, 1, 0, 3]  # the long ones cannot link with the head


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, 300), (300, 7), (1, 1)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(101, 161)}, 300: 5, 7: 5}


def test_empty_table_and_missing_id(spark):
    schema = "doc_id long, text string"
    assert similar.similar_groups(spark.createDataFrame([], schema)).count() == 0
    got = similar.similar_groups(spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (9, "A b c d")], schema)).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in got) == [(0, None), (4, 4), (9, 4)]
