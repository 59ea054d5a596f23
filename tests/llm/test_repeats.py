"""Repeated byte strings against a brute-force search."""

from __future__ import annotations

import random

import numpy as np
import pytest

from commentlens.llm import repeats


def brute(rows, length):
    first = {}
    for doc, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            s = data[i:i + length]
            first[s] = min(first.get(s, doc), doc)
    out = {}
    for doc, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if first[data[i:i + length]] < doc:
                gone[i:i + length] = [True] * length
        runs = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out[doc] = (bytes(b for b, g in zip(data, gone) if not g), len(data), sum(gone), runs)
    return out


def made_up_rows():
    rng = random.Random(5)
    words = ["alpha", "beta", "gamma", "dëlta", "epsilon", "zeta", "ηtα", "the", "of"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, rows = text(40), [(0, None), (1, ""), (2, "a" * 300), (3, "a" * 700 + "b"), (4, "short")]
    for doc in range(5, 90):
        body = text(rng.randrange(5, 60))
        if doc % 3 == 0:
            body += passage + text(5)
        if doc % 7 == 0:
            body = rows[rng.randrange(5, len(rows))][1] if len(rows) > 8 else body
        if doc % 5 == 0 and len(rows) > 10:
            old = rows[rng.randrange(5, len(rows))][1]
            cut = rng.randrange(len(old) or 1)
            body = old[:cut] + "x" + old[cut:]
        rows.append((doc, body))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("wide", [4096, 1])
def test_equals_brute_force(spark, monkeypatch, wide):
    monkeypatch.setattr(repeats, "WIDE", wide)
    rows = made_up_rows()
    df = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, spans string").repartition(3)
    got = {r["doc_id"]: (bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"])
           for r in repeats.remove_repeats(df, length=50).collect()}
    assert got == brute(rows, 50)


def test_deep_shallow_sort_orders_suffixes():
    rng = np.random.default_rng(3)
    text = rng.integers(97, 99, 3000).astype(np.uint8)
    text[1000:1400] = text[200:600]
    padded = np.concatenate([text, np.zeros(60, np.uint8)])
    starts = rng.permutation(2900)
    order, begins = repeats.deep_shallow_sort(padded, starts, 50)
    strings = [padded[s:s + 50].tobytes() for s in starts[order]]
    assert strings == sorted(strings)
    assert begins.tolist() == [i for i, s in enumerate(strings) if i == 0 or strings[i - 1] != s]


def test_empty_table_missing_ids_and_copies(spark):
    schema = "doc_id long, text string"
    assert repeats.remove_repeats(spark.createDataFrame([], schema)).count() == 0
    long = "0123456789" * 9
    got = repeats.remove_repeats(spark.createDataFrame([(None, long), (3, long), (3, long), (8, long)], schema)).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in got) == [(0, 0), (3, 0), (3, 0), (8, 90)]
