"""Benchmark windows in documents against a plain search."""

from __future__ import annotations

import re

import pytest

from commentlens.llm import leaks

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, size=10):
    out = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for item, item_text in items:
            b = words(item_text)
            n = min(size, len(b))
            windows = {tuple(b[i:i + n]) for i in range(len(b) - n + 1)} if n else set()
            for i in range(len(w) - n + 1):
                if n and tuple(w[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= {str(item)} - {"None"}
        out[doc] = (len(w), len(hit), sorted(found))
    return out


@pytest.mark.parametrize("limit", [1_000_000, 7])
def test_equals_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr(leaks, "SET_WINDOWS", limit)
    item = "The quick, BROWN fox jumps over the lazy dog and Éa runs away"
    items = [(1, item), (1, item), (12, "short item"), (3, None), (4, ""), (None, "no id here"), (5, item + " again today")]
    docs = [(0, None), (1, ""), (2, "x " * 50 + item.upper().replace("ÉA", "Éa") + " y"), (3, "the quick brown fox"), (4, "a SHORT-item; short"),
            (5, "short"), (6, "item no id here"), (7, "quick brown fox jumps over the lazy dog and éa"), (8, (item + " ") * 3)]
    df = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, items int").repartition(2)
    got = {r["doc_id"]: (r["n_words"], sum(x["end"] - x["start"] for x in r["runs"]), r["items"])
           for r in leaks.find_leaks(df, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert got == brute(docs, items)
    kept = {r["doc_id"] for r in leaks.without_leaks(df, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert kept == {d for d, (_, n, _) in brute(docs, items).items() if not n}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r)[1:] for r in leaks.find_leaks(docs, none).collect()] == [(2, [], [])]
    assert leaks.find_leaks(docs.filter("doc_id > 1"), none).count() == 0
