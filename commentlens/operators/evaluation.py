"""Classifier evaluation over any table of labels, predictions and scores.

Every measure is computed per group (a scoring run, a fold, a grid point) in
one pass of partial aggregates, so many runs are evaluated together and no run
is ever gathered into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _zero_if_undefined(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den), F.lit(0.0))


def labelled(df: DataFrame, label: str = "label") -> DataFrame:
    return df.filter(F.col(label).isNotNull())


def accuracy(df: DataFrame, group: Sequence[str], label: str = "label",
             prediction: str = "prediction") -> DataFrame:
    """Rows and share of rows whose prediction equals the label."""
    return (labelled(df, label).groupBy(*group)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg(F.when(F.col(prediction) == F.col(label).cast("double"), 1.0).otherwise(0.0))
                 .alias("accuracy")))


def confusion_matrix(df: DataFrame, group: Sequence[str], label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """True and false positives and negatives, class 1 being positive."""
    y, p = F.col(label), F.col(prediction)
    return (labelled(df, label).groupBy(*group)
            .agg(F.count_if((y == 1) & (p == 1.0)).alias("tp"),
                 F.count_if((y == 0) & (p == 1.0)).alias("fp"),
                 F.count_if((y == 0) & (p == 0.0)).alias("tn"),
                 F.count_if((y == 1) & (p == 0.0)).alias("fn")))


def with_precision_recall_f1(cm: DataFrame) -> DataFrame:
    """Adds precision, recall and F1 of class 1; each is 0 when undefined."""
    precision = _zero_if_undefined(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _zero_if_undefined(F.col("tp"), F.col("tp") + F.col("fn"))
    out = cm.withColumn("precision", precision).withColumn("recall", recall)
    f1 = _zero_if_undefined(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.withColumn("f1", f1)


def precision_recall_f1(df: DataFrame, group: Sequence[str], label: str = "label",
                        prediction: str = "prediction") -> DataFrame:
    cm = confusion_matrix(df, group, label, prediction)
    return with_precision_recall_f1(cm).select(*group, "precision", "recall", "f1")


def weighted_f1(df: DataFrame, group: Sequence[str], label: str = "label",
                prediction: str = "prediction") -> DataFrame:
    """Per-class F1 weighted by class size (each label value present is a class)."""
    g = list(group)
    cells = (labelled(df, label).groupBy(*g, label, prediction).agg(F.count(F.lit(1)).alias("c")))
    actual = cells.groupBy(*g, label).agg(F.sum("c").alias("actual"))
    predicted = (cells.groupBy(*g, prediction).agg(F.sum("c").alias("predicted"))
                 .withColumnRenamed(prediction, "_pred"))
    hits = (cells.filter(F.col(prediction) == F.col(label).cast("double"))
            .select(*g, label, F.col("c").alias("tp")))
    per_class = (actual
                 .join(hits, [*g, label], "left")
                 .join(predicted, [*[actual[c] == predicted[c] for c in g],
                                   actual[label].cast("double") == predicted["_pred"]], "left")
                 .select(*[actual[c] for c in g], "actual",
                         F.coalesce(F.col("tp"), F.lit(0)).alias("tp"),
                         F.coalesce(F.col("predicted"), F.lit(0)).alias("predicted")))
    f1 = _zero_if_undefined(2 * F.col("tp"), F.col("actual") + F.col("predicted"))
    return (per_class.groupBy(*g)
            .agg((F.sum(F.col("actual") * f1) / F.sum("actual")).alias("weighted_f1")))


def roc_auc(df: DataFrame, group: Sequence[str], label: str = "label", score: str = "probability",
            blocks: int = 256) -> DataFrame:
    """Exact area under the ROC curve per group; ties between classes count one half.

    AUC = sum over positives of (negatives with a lower score + half the tied
    negatives) / (positives * negatives). Rows are first summed per distinct
    score, then the distinct scores of a group are cut into ``blocks`` ranges
    at approximate quantiles. Inside a range, a running sum gives the lower
    negatives of the same range; every row of a range shares one offset, the
    negatives of all lower ranges, so the numerator is
    sum over ranges of (offset * range positives + within-range wins), and only
    the per-range table (``blocks`` rows per group) is ever ordered as a whole.
    Null when a group lacks either class.
    """
    g = list(group)
    per_score = (labelled(df, label).groupBy(*g, score)
                 .agg(F.count_if(F.col(label) == 1).cast("double").alias("pos"),  # products of counts outgrow a bigint
                      F.count_if(F.col(label) == 0).cast("double").alias("neg")))
    return per_score_auc(per_score, g, score, blocks)


def per_score_auc(per_score: DataFrame, group: Sequence[str], score: str, blocks: int = 256) -> DataFrame:
    """:func:`roc_auc` from the numbers of positives (``pos``) and negatives (``neg``) of each score, as doubles."""
    g = list(group)
    cuts = [i / blocks for i in range(1, blocks)]
    bounds = per_score.groupBy(*g).agg(
        F.percentile_approx(score, F.array(*[F.lit(q) for q in cuts]), 10 * blocks).alias("_bounds"))
    ranged = (per_score.join(bounds, g, "inner")
              .withColumn("_block", F.size(F.filter("_bounds", lambda b: b < F.col(score))))
              .drop("_bounds"))
    inside = Window.partitionBy(*g, "_block").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    wins_inside = (F.col("pos") * F.coalesce(F.sum("neg").over(inside), F.lit(0))
                   + 0.5 * F.col("pos") * F.col("neg"))
    per_block = (ranged.withColumn("_w", wins_inside)
                 .groupBy(*g, "_block")
                 .agg(F.sum("pos").alias("_p"), F.sum("neg").alias("_n"), F.sum("_w").alias("_w")))
    lower = Window.partitionBy(*g).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    with_offset = per_block.withColumn("_offset", F.coalesce(F.sum("_n").over(lower), F.lit(0)))
    return (with_offset.groupBy(*g)
            .agg(F.sum(F.col("_offset") * F.col("_p") + F.col("_w")).alias("_wins"),
                 F.sum("_p").alias("_p"), F.sum("_n").alias("_n"))
            .select(*g, F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                               F.col("_wins") / (F.col("_p") * F.col("_n"))).alias("roc_auc")))


def _place_among(bounds: Column, value: Column, step: int) -> Column:
    """How many of the ascending ``bounds`` lie below ``value``: first among every ``step``-th one, then between two."""
    coarse = F.filter(bounds, lambda b, i: i % step == step - 1)
    skipped = F.size(F.filter(coarse, lambda b: b < value)) * step
    return skipped + F.size(F.filter(F.slice(bounds, skipped + 1, F.lit(step)), lambda b: b < value))


def approx_roc_auc(df: DataFrame, group: Sequence[str], label: str = "label", score: str = "probability",
                   cells: int = 1024) -> DataFrame:
    """ROC AUC from a bounded summary: class counts in cells cut at quantiles of the scores.

    The quantiles come from sketches that tasks merge, so about as many rows fall between
    any two bounds, however small or close the scores are. A score that equals a bound has
    a cell of its own, so frequent scores stay exact. Pairs of different scores within one
    cell count one half, which is the only source of error: at most about half a cell's share.
    """
    g = list(group)
    rows = labelled(df, label)
    cuts = [F.lit(i / cells) for i in range(1, cells)]
    bounds = rows.groupBy(*(F.col(c).alias(f"_g_{c}") for c in g)).agg(F.array_distinct(F.percentile_approx(score, F.array(*cuts), 10 * cells)).alias("_bounds"))
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in g))
    placed = (rows.join(bounds, same).select(*g, label, score, "_bounds")
              .withColumn("_below", _place_among(F.col("_bounds"), F.col(score), int(cells ** 0.5)))
              .withColumn("_cell", 2 * F.col("_below") + F.coalesce(F.get("_bounds", F.col("_below")) == F.col(score), F.lit(False)).cast("int")))
    counts = placed.groupBy(*g, "_cell").agg(F.count_if(F.col(label) == 1).cast("double").alias("pos"),
                                             F.count_if(F.col(label) == 0).cast("double").alias("neg"))
    lower = Window.partitionBy(*g).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    wins = F.col("pos") * (F.coalesce(F.sum("neg").over(lower), F.lit(0)) + 0.5 * F.col("neg"))
    return (counts.withColumn("_wins", wins).groupBy(*g)
            .agg(F.sum("_wins").alias("_wins"), F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
            .select(*g, F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                               F.col("_wins") / (F.col("_p") * F.col("_n"))).alias("roc_auc")))


def threshold_sweep(df: DataFrame, group: Sequence[str], thresholds: Sequence[float],
                    label: str = "label", score: str = "probability") -> DataFrame:
    """tp, fp, precision and recall at each probability threshold, in one pass."""
    y, p = F.col(label), F.col(score)
    aggs = [F.count_if(y == 1).alias("_pos")]
    for i, h in enumerate(thresholds):
        aggs += [F.count_if((y == 1) & (p >= F.lit(h))).alias(f"tp{i}"),
                 F.count_if((y == 0) & (p >= F.lit(h))).alias(f"fp{i}")]
    wide = labelled(df, label).groupBy(*group).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(h).alias("threshold"), F.col(f"tp{i}").alias("tp"),
                              F.col(f"fp{i}").alias("fp"))
                     for i, h in enumerate(thresholds)])
    long = wide.select(*group, "_pos", F.inline(rows))
    return long.select(*group, "threshold", "tp", "fp",
                       _zero_if_undefined(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                       _zero_if_undefined(F.col("tp"), F.col("_pos")).alias("recall"))


def binary_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                   score: str = "probability") -> DataFrame:
    """One row: rows, accuracy, precision, recall, F1 of class 1 and ROC AUC."""
    k = scored.withColumn("_all", F.lit(1))
    cm = with_precision_recall_f1(confusion_matrix(k, ["_all"], label, prediction))
    acc = accuracy(k, ["_all"], label, prediction)
    auc = roc_auc(k, ["_all"], label, score)
    return (acc.join(cm, "_all").join(auc, "_all")
            .select("n", "accuracy", "precision", "recall", "f1", "roc_auc", "tp", "fp", "tn", "fn"))


def majority_vote(cols: Sequence[str]) -> Column:
    """1.0 when more than half of the binary predictions are 1.0, else 0.0."""
    total = F.lit(0.0)
    for c in cols:
        total = total + F.col(c)
    return F.when(total >= F.lit(len(cols) // 2 + 1), 1.0).otherwise(0.0)


def calibration(df: DataFrame, group: Sequence[str], bins: int = 10, label: str = "label",
                score: str = "probability") -> DataFrame:
    """Reliability table: per group and equal-width probability bin (the last bin
    closed), rows, mean predicted probability and observed share of class 1."""
    b = F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).cast("int")
    return (labelled(df, label).groupBy(*group, b.alias("bin"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(score).alias("mean_probability"),
                 F.avg((F.col(label) == 1).cast("double")).alias("observed_share")))
