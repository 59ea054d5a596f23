"""Targets against a plain water-filling loop; budgets met within one document."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from commentlens.llm import mixing


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + ([None] if None in sizes else [])
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = share * sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in full)
        open_ = sum(weight[s] for s in names if s not in full)
        out = {s: most * sizes[s] if s in full else left * weight[s] / open_ for s in names}
        over = {s for s in names if s not in full and out[s] > most * sizes[s]}
        if not over:
            return out
        full |= over


def test_sources_meet_their_targets(spark):
    rng = random.Random(2)
    names = ["b", "a", "Z", None, "é", "tiny", "hot"]
    rows = [(i, "w " * rng.randrange(0, 60), "hot" if rng.random() < 0.4 else rng.choice(names)) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clash"))
    run = lambda: {r["doc_id"]: r for r in mixing.mix(df, mixing.word_count(F.col("text"))).collect()}
    got = run()
    assert {k: r["copies"] for k, r in got.items()} == {k: r["copies"] for k, r in run().items()}
    sizes, taken, largest = {}, {}, {}
    for doc, text, source in rows:
        n = len(text.split())
        sizes[source] = sizes.get(source, 0) + n
        taken[source] = taken.get(source, 0) + n * got[doc]["copies"]
        assert got[doc]["size"] == n and 0 <= got[doc]["copies"] <= 2
    want = plain_targets(sizes)
    for doc, _, source in rows:
        assert got[doc]["target"] == pytest.approx(want[source])
        assert got[doc]["source_size"] == sizes[source]
    for source, target in want.items():
        assert abs(taken[source] - target) <= 30


def test_empty_and_wordless_tables(spark):
    schema = "doc_id long, text string, source string"
    size = mixing.word_count(F.col("text"))
    assert mixing.mix(spark.createDataFrame([], schema), size).count() == 0
    got = mixing.mix(spark.createDataFrame([(1, None, "a"), (1, "", None)], schema), size).collect()
    assert [(r["size"], r["target"]) for r in got] == [(0, 0.0), (0, 0.0)]
