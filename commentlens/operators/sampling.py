"""Reproducible, partitioning-independent sampling, splitting and folds.

``DataFrame.randomSplit`` and ``sample`` depend on how rows are partitioned.
Here each key is mapped to a uniform number in [0, 1) by hashing the seed, a
purpose tag and the key, so every row of one key lands on the same side, the
result is the same for any partitioning, and sampling, splitting and folding
with the same seed are independent of each other. No sort and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TWO_POW_32 = float(2 ** 32)


def key_uniform(key: str | Column, purpose: str, seed: int) -> Column:
    """A number in [0, 1) determined by (purpose, seed, key) alone."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{purpose}:{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(_TWO_POW_32)


def sample_by_key(df: DataFrame, key: str = "id", fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Bernoulli sample of keys; a kept key keeps all of its rows."""
    return df.filter(key_uniform(key, "sample", seed) < F.lit(fraction))


def split_side(key: str | Column = "id", weights: Sequence[float] = (0.8, 0.2), seed: int = 22,
               names: Sequence[str] = ("train", "validation")) -> Column:
    """The side name of each row for a key-hash split with the given weights."""
    total = float(sum(weights))
    u = key_uniform(key, "split", seed)
    expr = None
    acc = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        acc += w / total
        expr = (F.when(u < F.lit(acc), F.lit(name)) if expr is None
                else expr.when(u < F.lit(acc), F.lit(name)))
    last = F.lit(names[len(weights) - 1])
    return last if expr is None else expr.otherwise(last)


def train_validation_split(df: DataFrame, key: str = "id", weights: Sequence[float] = (0.8, 0.2),
                           seed: int = 22) -> tuple[DataFrame, DataFrame]:
    """Disjoint training and validation sides, all copies of a key on one side."""
    side = split_side(key, weights, seed)
    return df.filter(side == "train"), df.filter(side == "validation")


def fold_index(key: str | Column = "id", folds: int = 5, seed: int = 22) -> Column:
    """Fold number 0..folds-1 of each key, for cross-validation."""
    return F.floor(key_uniform(key, "fold", seed) * F.lit(folds)).cast("int")
