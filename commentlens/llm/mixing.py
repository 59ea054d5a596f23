"""Mix sources to target weights without sorting documents.

Every document gets a fixed point in hash space. Per source, tokens are summed in a
histogram over that space; the bucket where the running sum crosses the source's
budget is the only one looked at more closely, in finer buckets, until it holds a
single document. A comparison with the point found then selects the documents.
Budgets are nested: with a larger budget, a source keeps all it had with a smaller.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commentlens.llm.storage import stored
from commentlens.sources import tables

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
SEED = 17
#: Bits of the hash space, and how many of them one histogram resolves.
POINT_BITS, STEP_BITS = 60, 10
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _ranked(sources: DataFrame) -> DataFrame:
    """``sources`` with ``rank`` from 0 by name (binary order), null last.

    Sorted in ranges; a rank is the place in its range plus the sizes of earlier ranges.
    """
    placed = stored(sources.orderBy(F.col("source").asc_nulls_last())
                    .withColumns({"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}), "mix_sources")
    parts = placed.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    parts = parts.select("part", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return placed.join(parts, "part").select("source", "source_size", (F.col("place") - F.col("first") + F.col("before")).alias("rank"))


def targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
            most: float = MOST_REPEATS) -> DataFrame:
    """(source, source_size, target) from (source, source_size).

    ``weights`` go to the sources by name and repeat. Together the targets are
    ``total_share`` of all sizes; none exceeds ``most`` times its source, and what
    is cut off is shared out again by weight.
    """
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    shares = stored(_ranked(sources).select("source", "source_size", weight.alias("weight"),
                                            (F.lit(float(most)) * F.col("source_size")).alias("limit")), "mix_weights")
    size, all_weights = shares.agg(F.sum("source_size"), F.sum("weight")).first()
    level, last = total_share * (size or 0) / (all_weights or 1), None
    while level != last:  # rises until no further source reaches its limit
        full = F.col("limit") <= F.lit(level) * F.col("weight")
        cut, open_weights = shares.agg(F.sum(F.when(full, F.col("limit"))), F.sum(F.when(~full, F.col("weight")))).first()
        last = level
        if open_weights:
            level = max(level, (total_share * size - (cut or 0)) / open_weights)
    return shares.select("source", "source_size", F.least(F.col("limit"), F.lit(level) * F.col("weight")).alias("target"))


def _same(a: str, b: str) -> Column:
    return F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))


def _cuts(items: DataFrame, budgets: DataFrame) -> DataFrame:
    """(source, cut): the point below which a source's documents just about fill its budget."""
    open_ = budgets.select("source", "rest", F.lit(0).cast("long").alias("prefix"))
    inside, done, shift = items, None, POINT_BITS
    while True:
        shift -= STEP_BITS
        histogram = inside.groupBy("source", F.shiftright("point", shift).alias("bucket")).agg(
            F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
        running = Window.partitionBy("source").orderBy("bucket")  # at most 2 ** STEP_BITS rows
        reached = (histogram.alias("h").join(open_.alias("o"), _same("h", "o"))
                   .select("h.source", "h.bucket", "h.size", "h.n", "o.rest")
                   .withColumn("sum", F.sum("size").over(running))
                   .filter((F.col("sum") > F.col("rest")) & (F.col("sum") - F.col("size") <= F.col("rest"))))
        reached = stored(reached.withColumn("rest", F.col("rest") - F.col("sum") + F.col("size")), "mix_boundaries")
        # Take the document at the boundary if that brings the source nearer its budget.
        upper = F.when(F.col("rest") * 2 >= F.col("size"), F.lit(1)).otherwise(F.lit(0))
        final = (F.col("n") == 1) | F.lit(shift == 0)
        cuts = reached.filter(final).select("source", F.shiftleft(F.col("bucket") + upper, shift).alias("cut"))
        done = cuts if done is None else done.union(cuts)
        open_ = reached.filter(~final)
        if open_.isEmpty():
            return done
        inside = (inside.alias("i").join(open_.alias("o"), _same("i", "o") & (F.shiftright("i.point", shift) == F.col("o.bucket")))
                  .select("i.source", "i.point", "i.size"))


def _copies(source: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
            most: int = MOST_REPEATS, seed: int = SEED) -> DataFrame:
    """(id, source, size, source_size, target, copies) from (id, source, size)."""
    items = stored(source.withColumn("point", F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 64 - POINT_BITS)), "mix_sizes")
    wanted = stored(targets(items.groupBy("source").agg(F.sum("size").alias("source_size")), weights, total_share, most)
                    .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0)))
                    .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")), "mix_targets")
    cuts = _cuts(items.select("source", "point", "size").filter("size > 0"), wanted.filter("rest > 0").select("source", "rest"))
    plan = wanted.alias("w").join(cuts.alias("c"), _same("w", "c"), "left").select(
        "w.source", "w.source_size", "w.target", "w.whole", F.coalesce("c.cut", F.lit(0)).alias("cut"))
    return items.alias("i").join(plan.alias("p"), _same("i", "p")).select(
        "i.id", "i.source", "i.size", "p.source_size", "p.target",
        (F.col("p.whole") + (F.col("i.point") < F.col("p.cut")).cast("long")).alias("copies"))


def mix(docs: DataFrame, size: Column, id_col: str = "doc_id", source_col: str = "source",
        weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE, most: int = MOST_REPEATS,
        seed: int = SEED) -> DataFrame:
    """How often the mix takes each document.

    Returns ``id_col``, size, source_size, target (of its source) and copies, one
    row per input row; see :func:`targets` for the targets. A target beyond the size
    of its source takes every document once, and some again.

    Null sources form one source, named last. Rows with equal ids are taken
    together, and reruns take the same rows. Texts without words have size 0. An
    empty table gives an empty result. Other columns are ignored.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"))
    return _copies(source, weights, total_share, most, seed).select(F.col("id").alias(id_col), "size", "source_size", "target", "copies")


def taken(docs: DataFrame, size: Column, id_col: str = "doc_id", source_col: str = "source", **settings) -> DataFrame:
    """The rows of ``docs`` that the mix takes, with ``copies``, the number of times it takes each.

    ``settings`` are those of :func:`mix`. Rows without id or source can be taken too,
    and every row that is taken comes once.
    """
    # Rows with equal ids and sources have equal copies, so that distinct leaves one row for them.
    source = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"))
    mixed = _copies(source, **settings).filter("copies > 0").select(F.col("id").alias("_id"), F.col("source").alias("_source"), F.col("copies")).distinct()
    return docs.drop("copies").join(mixed, F.col(id_col).eqNullSafe(F.col("_id")) & F.col(source_col).eqNullSafe(F.col("_source"))).drop("_id", "_source")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into the mix of sources."""
    docs = tables.read_table(spark, data_dir, "documents")
    return mix(docs, word_count(F.col("text"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
