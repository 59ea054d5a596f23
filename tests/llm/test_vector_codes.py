"""Codebooks, codes and errors against a plain search over all entries."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from commentlens.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_version(rows, parts, entries, rounds):
    """(id, code, error, label_error, digest) of all usable rows, entry by entry."""
    rows = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    rows.sort(key=lambda r: r[0])
    width = len(rows[0][1]) // parts
    cut = [[tuple(v[p * width:(p + 1) * width]) for p in range(parts)] for _, v, _ in rows]
    books = [[cut[i][p] for i in range(min(entries, len(rows)))] for p in range(parts)]

    def assign():
        far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
        return [[min((far(part, e), k) for k, e in enumerate(books[p])) for p, part in enumerate(v)] for v in cut]

    for _ in range(rounds):
        found = assign()
        for p in range(parts):
            members = {}
            for v, best in zip(cut, found):
                members.setdefault(best[p][1], []).append(v[p])
            for k, own in members.items():
                books[p][k] = tuple(sum(column) // len(own) for column in zip(*own))
    found = assign()
    errors = {}
    for (_, _, label), best in zip(rows, found):
        errors[label] = errors.get(label, 0) + sum(d for d, _ in best)
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return sorted((i, "".join(f"{k:02x}" for _, k in best), sum(d for d, _ in best), errors[label], digest)
                  for (i, _, label), best in zip(rows, found))


def test_codes_equal_the_plain_version(spark):
    rng = np.random.default_rng(8)
    rows = [(i * 3 % 401, [float(x) for x in rng.normal(0, 0.3, 8)], int(rng.integers(0, 4))) for i in range(400)]
    rows += [(1000 + i, rows[5][1], None) for i in range(100)]  # many copies of one vector
    rows += [(-5, [0.5] * 8, 1), (-4, [0.5] * 8, 1), (-3, None, 1), (-2, [None] + [0.1] * 7, 2),
             (-1, [float("nan")] * 8, None), (2000, [float("inf")] + [0.0] * 7, 0)]
    df = spark.createDataFrame(rows, SCHEMA).withColumns({"code": F.lit("clash"), "error": F.lit(1)})
    got = vector_codes.compress(df, parts=4, entries=16)
    assert sorted(map(tuple, got.collect())) == plain_version(rows, 4, 16, 2)


def test_nearest_finds_ties_and_far_sums():
    rng = np.random.default_rng(9)
    entries = rng.integers(-5, 6, (64, 3))
    points = np.concatenate([rng.integers(-9, 10, (3000, 3)), entries, [[1000, -1000, 0], [10**6, 10**6, 10**6]]])
    away = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    index, distance = vector_codes.nearest(points, entries)
    assert (index == away.argmin(axis=1)).all() and (distance == away.min(axis=1)).all()


def test_decoded_vectors_lie_as_near_as_the_error_says(spark, odd_dir):
    vectors = spark.read.parquet(f"{odd_dir}/embeddings.parquet")
    books = vector_codes.train(vectors)
    coded = vector_codes.encode(vectors, books).withColumn("back", vector_codes.decode(F.col("code"), books))
    for row in coded.collect():
        away = np.array(row["embedding"]) - np.array(row["back"])
        assert (away @ away) ** 0.5 == pytest.approx((row["error"] ** 0.5) / 256, abs=8 * 0.5 / 256 + 1e-6)


def test_small_tables(spark):
    assert vector_codes.compress(spark.createDataFrame([], SCHEMA)).count() == 0
    assert vector_codes.compress(spark.createDataFrame([(1, None, 1), (2, [], 1)], SCHEMA)).count() == 0
    one = vector_codes.compress(spark.createDataFrame([(1, [0.25] * 16, None), (1, [0.25] * 16, None)], SCHEMA)).collect()
    assert [(r["code"], r["error"], r["label_error"]) for r in one] == [("00" * 16, 0, 0)] * 2
    with pytest.raises(ValueError):
        vector_codes.compress(spark.createDataFrame([(1, [0.5] * 7, 1)], SCHEMA))
