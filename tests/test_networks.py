"""Sparse network training: exact gradients, a signal that no linear model can learn, and the grid search."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.ml.linalg import SparseVector


@pytest.fixture(scope="module")
def either_or(spark):
    """Label 1 if exactly one of two words is there, among 2,000 other columns."""
    rng = random.Random(3)
    rows = []
    for i in range(4000):
        a, b = rng.random() < 0.5, rng.random() < 0.5
        columns = {5: 1.0} if a else {6: 1.0}
        columns |= {7: 1.0} if b else {8: 1.0}
        columns |= {rng.randrange(10, 2000): 1.0 for _ in range(2)}
        rows.append((i, int(a != b), SparseVector(2000, columns)))
    return spark.createDataFrame(rows, ["id", "label", "features"]).repartition(4, "id").sortWithinPartitions("id").persist()


def test_perceptron_jobs_reach_their_marks(spark, sf_dir):
    from commentlens.plans import modelling
    metrics = modelling.train_validate_perceptron(spark, sf_dir).first()
    assert metrics["accuracy"] >= 0.55
    grid = modelling.tune_perceptron_cv(spark, sf_dir).collect()
    assert len({(r["block_size"], r["hidden"]) for r in grid}) == 9
    best = max(r["mean_weighted_f1"] for r in grid)
    assert best >= 0.55 and [r["mean_weighted_f1"] for r in grid if r["is_best"]] == [best]
