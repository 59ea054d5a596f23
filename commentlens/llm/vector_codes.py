"""Product codes of vectors: a few bytes that name the nearest codebook entry of each part.

Every vector is cut into equal parts, and each part position has a codebook of its own. The
nearest entry is found by equal-average search: entries are sorted by the sum of their
components, and the search goes outward from the place of the part's own sum. No entry can
be nearer than the square of the gap between both sums, divided by the number of
components; so a side ends as soon as that exceeds the best distance found.

Components are whole steps of 1/256, so all distances and means are exact and every run
gives the same codes. Only codebooks and sums per entry leave the tasks; both have a fixed size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.llm.storage import stored
from commentlens.sources import tables

STEPS_PER_UNIT = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Beyond this size of a component, squared sums might not fit 64 bits.
LARGEST = float(1 << 16)
#: Error sums of at most so many labels are sent to every task.
BROADCAST_LABELS = 100_000


def usable(vector: Column, size: int | None = None) -> Column:
    """Whether a vector can be coded: not null, only finite components in range, and ``size`` of them."""
    fine = vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return fine & (F.size(vector) == size) if size else fine


def whole_steps(vectors: pa.Array, parts: int) -> np.ndarray:
    """Components in whole steps, by vector, part and position within the part."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * STEPS_PER_UNIT).astype(np.int64).reshape(len(vectors), parts, -1)


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point and its squared distance; of equally near ones, the first.

    All points take a step outward together: down and up the entries sorted by sum. A
    point leaves a side once the gap of sums rules out all that is left there.
    """
    order = np.argsort(entries.sum(axis=1), kind="stable")
    by_sum = entries[order]
    sums = by_sum.sum(axis=1)
    own = points.sum(axis=1)
    middle = np.searchsorted(sums, own)
    index = np.full(len(points), len(entries))
    distance = np.full(len(points), np.iinfo(np.int64).max)
    sides = [(np.arange(len(points)), -1), (np.arange(len(points)), 0)]
    for step in range(len(entries)):
        for side, (open_, shift) in enumerate(sides):
            place = middle[open_] + (shift - step if shift else step)
            inside = (place >= 0) & (place < len(entries))
            open_, place = open_[inside], place[inside]
            gap = sums[place] - own[open_]
            possible = -(-gap * gap // points.shape[1]) <= distance[open_]
            open_, place = open_[possible], place[possible]
            away = ((points[open_] - by_sum[place]) ** 2).sum(axis=1)
            found = order[place]
            better = (away < distance[open_]) | (away == distance[open_]) & (found < index[open_])
            distance[open_[better]], index[open_[better]] = away[better], found[better]
            sides[side] = open_, shift
        if not len(sides[0][0]) and not len(sides[1][0]):
            break
    return index, distance


def _sums(codebooks: np.ndarray) -> object:
    """A task's sums of the parts nearest to each entry."""
    parts, n_entries, width = codebooks.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((parts, n_entries, width), np.int64), np.zeros((parts, n_entries), np.int64)
        for batch in batches:
            points = whole_steps(batch.column(0), parts)
            for part in range(parts):
                index, _ = nearest(points[:, part], codebooks[part])
                np.add.at(total[part], index, points[:, part])
                count[part] += np.bincount(index, minlength=n_entries)
        part, entry = np.nonzero(count)
        columns = [part, entry, count[part, entry], *total[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "entry", "n", *(f"s{i}" for i in range(width))])

    return run


def train(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS,
          entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray | None:
    """Codebooks as whole numbers, by part, entry and position; None without usable vectors.

    They begin as the parts of the vectors with the smallest ids. Each round gives every
    part to its nearest entry, then moves each entry to the mean of its parts, rounded
    down; entries without parts stay. The first vector sets the number of components,
    which ``parts`` must divide; vectors of another length are left out.
    """
    fine = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v")).filter(usable(F.col("v")) & (F.size("v") > 0))
    first = fine.orderBy(F.col("id").asc_nulls_last(), "v").limit(1).select(F.size("v")).collect()
    if not first:
        return None
    size = first[0][0]
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    fine = fine.filter(F.size("v") == size)
    start = fine.orderBy(F.col("id").asc_nulls_last(), "v").limit(entries).select("v").collect()
    codebooks = whole_steps(pa.array([row["v"] for row in start]), parts).transpose(1, 0, 2)
    width = size // parts
    schema = ", ".join(f"{name} long" for name in ["part", "entry", "n", *(f"s{i}" for i in range(width))])
    for _ in range(rounds):
        sums = fine.select("v").mapInArrow(_sums(codebooks), schema).groupBy("part", "entry").agg(
            F.sum("n"), *(F.sum(f"s{i}") for i in range(width)))
        codebooks = codebooks.copy()
        for part, entry, n, *total in sums.collect():  # at most one row per codebook entry
            codebooks[part, entry] = [s // n for s in total]
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray, vector_col: str = "embedding") -> DataFrame:
    """``vectors`` that can be coded, with ``code`` (two hex digits per part) and ``error`` (squared distance)."""
    parts, _, width = codebooks.shape

    @F.arrow_udf("code string, error long")
    def coded(values: pa.Array) -> pa.Array:
        points = whole_steps(values, parts)
        found = [nearest(points[:, part], codebooks[part]) for part in range(parts)]
        digits = np.stack([index for index, _ in found], axis=1).astype(np.uint8).tobytes().hex()
        codes = [digits[i:i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
        return pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(sum(away for _, away in found))], ["code", "error"])

    fine = vectors.filter(usable(F.col(vector_col), parts * width))
    names = [c for c in vectors.columns if c not in ("code", "error")]
    return fine.select(*names, coded(F.col(vector_col)).alias("_coded")).select(*names, "_coded.code", "_coded.error")


def decode(code: Column, codebooks: np.ndarray) -> Column:
    """The vector that a code stands for."""

    @F.arrow_udf("array<float>")
    def decoded(codes: pa.Array) -> pa.Array:
        index = np.frombuffer(bytes.fromhex("".join(codes.to_pylist())), np.uint8).reshape(len(codes), -1)
        found = codebooks[np.arange(len(codebooks)), index].reshape(len(codes), -1)
        values = ((found + 0.5) / STEPS_PER_UNIT).astype(np.float32)
        return pa.array(list(values), pa.list_(pa.float32()))

    return decoded(code)


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
             parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Train codebooks on all vectors, then code all vectors with them.

    Returns ``id_col``, code, error, label_error (errors summed over equal labels) and
    codebooks_sha256, one row per usable vector; other columns are left out.

    Null vectors and those with a null, infinite or undefined component have no row; nor
    have empty vectors, those with a component of 2**16 or more, and those of another length
    than the first. Rows without a label form one group. Rows that repeat an id keep a row
    each. With fewer vectors than ``entries``, codebooks are shorter. An empty table gives
    an empty result.
    """
    if entries > 256:
        raise ValueError("two hex digits can't name more than 256 entries")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"), F.col(label_col).alias("label"))
    codebooks = train(rows, "id", "v", parts, entries, rounds)
    if codebooks is None:
        return rows.limit(0).select(F.col("id").alias(id_col), F.lit("").alias("code"), F.lit(0).cast("long").alias("error"),
                                    F.lit(0).cast("long").alias("label_error"), F.lit("").alias("codebooks_sha256"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = stored(encode(rows, codebooks, "v").select("id", "label", "code", "error"), "vector_codes")
    errors = stored(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label_errors")
    if errors.count() <= BROADCAST_LABELS:
        errors = F.broadcast(errors)
    joined = coded.join(errors.withColumnRenamed("label", "_label"), F.col("label").eqNullSafe(F.col("_label")))
    return joined.select(F.col("id").alias(id_col), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings and the error that coding makes."""
    return compress(tables.read_table(spark, data_dir, "embeddings"))
