"""Exploration of a comment table: balance, communities, authors, votes and time.

Every count is a ``groupBy`` with map-side partial aggregation, so a community
or author holding a large share of the rows is pre-summed in each task before
the shuffle. Per-class top-k lists use a ``row_number`` filter, which Spark
turns into a partition-local group limit ahead of the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commentlens.functions import calendar

# Community-name fragments of news and politics communities, matched case-sensitively
# anywhere in the name.
NEWS_POLITICS_PATTERNS = [
    "news", "politics", "worldnews", "worldpolitics", "uspolitics", "political",
    "currentevents", "government", "internationalnews", "nationalpolitics", "usnews",
    "worldaffairs", "politicaldiscussion", "politicsdebate",
]


def label_counts(df: DataFrame, label: str = "label") -> DataFrame:
    """Rows per class, a null label being its own class."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))


def filter_keywords(df: DataFrame, col: str, patterns: Sequence[str] = NEWS_POLITICS_PATTERNS,
                    ignore_case: bool = False) -> DataFrame:
    """Rows whose ``col`` contains any of the regex ``patterns``; null never matches."""
    alternation = "|".join(f"(?:{p})" for p in patterns)
    if ignore_case:
        alternation = "(?i)" + alternation
    return df.filter(F.col(col).rlike(alternation))


def group_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per key combination, nulls being values."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def top_groups_by_label(df: DataFrame, key: str, k: int = 20, label: str = "label") -> DataFrame:
    """For each non-null class, the k non-null keys with most rows (ties by key)."""
    counts = group_counts(df.filter(F.col(label).isNotNull() & F.col(key).isNotNull()), [label, key])
    w = Window.partitionBy(label).orderBy(F.desc("n"), F.asc(key))
    return (counts.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select(label, "rank", key, "n"))


def shared_top_groups(df: DataFrame, key: str, k: int = 20, label: str = "label") -> DataFrame:
    """Keys in the top-k lists of both class 1 and class 0, with both counts."""
    top = top_groups_by_label(df, key, k, label)
    ones = top.filter(F.col(label) == 1).select(key, F.col("n").alias("n_label_1"))
    zeros = top.filter(F.col(label) == 0).select(key, F.col("n").alias("n_label_0"))
    return ones.join(zeros, key, "inner").select(key, "n_label_1", "n_label_0")


def category_label_crosstab(df: DataFrame, key: str, k: int = 10, label: str = "label") -> DataFrame:
    """Class 0 and class 1 counts side by side for the k largest keys (one pass)."""
    per_key = (df.filter(F.col(key).isNotNull())
               .groupBy(key)
               .agg(F.count(F.lit(1)).alias("n"),
                    F.count_if(F.col(label) == 0).alias("n_label_0"),
                    F.count_if(F.col(label) == 1).alias("n_label_1")))
    return per_key.orderBy(F.desc("n"), F.asc(key)).limit(k).select(key, "n_label_0", "n_label_1")


def label_pivot(df: DataFrame, key: str, label: str = "label") -> DataFrame:
    """Class 0 and 1 counts per key, zero-filled, with their total (null labels left out)."""
    return (df.groupBy(key)
            .agg(F.count_if(F.col(label) == 0).alias("n_label_0"),
                 F.count_if(F.col(label) == 1).alias("n_label_1"))
            .withColumn("total", F.col("n_label_0") + F.col("n_label_1")))


def top_by_total_for_label(df: DataFrame, key: str, k: int = 10, label: str = "label") -> DataFrame:
    """For each class L, keys with any row of L ranked by their total over both classes.

    Ties go to the larger count of L, then the smaller key. Ranking by total
    rather than by the class count is deliberate: it lists the most active
    keys among those that ever appear in the class.
    """
    pivot = label_pivot(df.filter(F.col(key).isNotNull()), key, label)
    per_label = pivot.select(
        key, "total",
        F.inline(F.array(F.struct(F.lit(0).alias(label), F.col("n_label_0").alias("n_label")),
                         F.struct(F.lit(1).alias(label), F.col("n_label_1").alias("n_label")))))
    w = Window.partitionBy(label).orderBy(F.desc("total"), F.desc("n_label"), F.asc(key))
    return (per_label.filter(F.col("n_label") > 0)
            .withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select(label, "rank", key, "n_label", "total"))


def label_correlation(df: DataFrame, cols: Sequence[str], label: str = "label",
                      digits: int = 3) -> DataFrame:
    """Sample Pearson correlation of each column with the label, rounded.

    Uses rows where all columns and the label are present. Null, rather than an
    error, when a side has zero variance or there are fewer than two rows.
    """
    kept = df.filter(F.col(label).isNotNull())
    for c in cols:
        kept = kept.filter(F.col(c).isNotNull())
    y = F.col(label).cast("double")
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.covar_samp(x, y).alias(f"cov{i}"), F.stddev_samp(x).alias(f"sx{i}")]
    stats = kept.agg(F.stddev_samp(y).alias("sy"), *aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("feature"),
                 F.round(F.try_divide(F.col(f"cov{i}"), F.col(f"sx{i}") * F.col("sy")), digits)
                 .alias("correlation"))
        for i, c in enumerate(cols)])
    return stats.select(F.inline(rows))


def time_label_distribution(df: DataFrame, ts: str = "created_utc", label: str = "label") -> DataFrame:
    """Class counts by year, month, weekday (Sunday 1) and hour, in UTC.

    Rows are first summed per (year, month, weekday, hour, label), a table of at
    most a few thousand rows however large the input, and only then unfolded
    into the four parts.
    """
    t = F.col(ts)
    cells = (df.filter(t.isNotNull() & F.col(label).isNotNull())
             .groupBy(*calendar.calendar_columns(ts))
             .agg(F.count_if(F.col(label) == 0).alias("n0"),
                  F.count_if(F.col(label) == 1).alias("n1")))
    parts = F.array(*[F.struct(F.lit(p).alias("part"), F.col(p).alias("value"))
                      for p in ("year", "month", "day_of_week", "hour")])
    return (cells.select(F.inline(parts), "n0", "n1")
            .groupBy("part", "value")
            .agg(F.sum("n0").alias("n_label_0"), F.sum("n1").alias("n_label_1")))


def distinct_count(df: DataFrame, col: str) -> DataFrame:
    """Number of distinct values of ``col``, a null counting as one value."""
    return df.select(col).distinct().agg(F.count(F.lit(1)).alias("n_distinct"))


def rare_group_count(df: DataFrame, key: str, min_count: int = 2) -> DataFrame:
    """Number of key groups with fewer than ``min_count`` rows, and of all groups."""
    return (group_counts(df, [key])
            .agg(F.count_if(F.col("n") < min_count).alias("n_rare"),
                 F.count(F.lit(1)).alias("n_groups")))


def top_keys(df: DataFrame, key: str, k: int) -> DataFrame:
    """The k non-null keys with most rows, ties by key ascending (at most k rows)."""
    return (group_counts(df.filter(F.col(key).isNotNull()), [key])
            .orderBy(F.desc("n"), F.asc(key)).limit(k))


def keep_top_groups(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """Rows of the k largest key groups, unchanged.

    The key list has at most k rows, a proven bound, so it is broadcast into a
    semi join and the big table is filtered where it lies, without a shuffle.
    """
    top = top_keys(df, key, k).select(key)
    return df.join(F.broadcast(top), key, "left_semi").select(*df.columns)


def attach_group_count(df: DataFrame, key: str, name: str, keep: Sequence[str] | None = None) -> DataFrame:
    """Adds the size of each row's key group (null keys form one group).

    The counts are a partial aggregate joined back on the key; adaptive
    execution broadcasts them when their measured size is small and otherwise
    splits a hot key's partitions in a sort-merge join.
    """
    counts = group_counts(df, [key]).withColumnRenamed(key, "_k").withColumnRenamed("n", name)
    left = df if keep is None else df.select(*keep)
    joined = left.join(counts, left[key].eqNullSafe(counts["_k"]), "left")
    return joined.drop("_k")


def unseen_keys(df: DataFrame, reference: DataFrame, key: str) -> DataFrame:
    """Non-null keys of ``df`` absent from ``reference``, with their row counts in ``df``."""
    seen = reference.select(key).filter(F.col(key).isNotNull())
    counts = group_counts(df.filter(F.col(key).isNotNull()), [key]).withColumnRenamed("n", "n_rows")
    return counts.join(seen.distinct(), key, "left_anti")


def group_profile(df: DataFrame, key: str, label: str = "label") -> DataFrame:
    """Per community: rows, labelled rows, share of label 1, mean score, distinct
    authors, first and last posting time. Identical rows (same id) count once."""
    rows = df.dropDuplicates(["id"])
    return (rows.groupBy(key)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(label).alias("n_labelled"),
                 F.try_divide(F.count_if(F.col(label) == 1).cast("double"), F.count(label)).alias("label_1_share"),
                 F.avg("score").alias("mean_score"),
                 F.count_distinct("author").alias("n_authors"),
                 F.min("created_utc").alias("first_created"),
                 F.max("created_utc").alias("last_created")))


def author_profile(df: DataFrame, key: str = "author", label: str = "label") -> DataFrame:
    """Per author: rows, distinct communities, share of label 1, total score and
    active period. Identical rows (same id) count once."""
    rows = df.dropDuplicates(["id"])
    return (rows.groupBy(key)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("subreddit").alias("n_subreddits"),
                 F.try_divide(F.count_if(F.col(label) == 1).cast("double"), F.count(label)).alias("label_1_share"),
                 F.coalesce(F.sum(F.col("score").cast("bigint")), F.lit(0).cast("bigint")).alias("total_score"),
                 F.min("created_utc").alias("first_created"),
                 F.max("created_utc").alias("last_created")))


def preview_rows(df: DataFrame, n: int = 20, order_by: str = "id") -> DataFrame:
    """The first n rows in ``order_by`` order, numbered from 1 (a top-n, not a sort)."""
    head = df.orderBy(F.asc(order_by)).limit(n)
    w = Window.orderBy(F.asc(order_by))
    return head.select(F.row_number().over(w).alias("rank"), *df.columns)


def label_lift(df: DataFrame, key: str, min_rows: int = 30, label: str = "label") -> DataFrame:
    """Per group with at least ``min_rows`` labelled rows: label-1 share, its lift over
    the overall share and a binomial z-score (null when the overall share is 0 or 1).

    One partial aggregation per group; the overall share is a single number
    computed from the same labelled rows.
    """
    labelled = df.filter(F.col(label).isin(0, 1))
    overall = labelled.agg(F.avg(F.col(label).cast("double")).alias("p")).first()["p"]
    per = (labelled.filter(F.col(key).isNotNull()).groupBy(key)
           .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("n_label_1"))
           .filter(F.col("n") >= min_rows))
    p = F.lit(overall).cast("double")
    share = F.col("n_label_1") / F.col("n")
    se = F.sqrt(p * (F.lit(1.0) - p) / F.col("n"))
    return per.select(key, "n", "n_label_1", share.alias("label_1_share"), p.alias("overall_share"),
                      F.try_divide(share, p).alias("lift"),
                      F.when((p > 0) & (p < 1), (share - p) / se).alias("z_score"))


# Upper bounds (inclusive) of the vote-score bands; the last band is open-ended.
SCORE_BANDS = [(-1, "negative"), (0, "zero"), (1, "one"), (5, "2 to 5"), (20, "6 to 20")]
TOP_SCORE_BAND = "over 20"


def score_band(score: str = "score") -> F.Column:
    s = F.col(score)
    expr = None
    for upper, name in SCORE_BANDS:
        expr = F.when(s <= upper, name) if expr is None else expr.when(s <= upper, name)
    return expr.otherwise(TOP_SCORE_BAND)


def label_share_by_band(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Rows and share of label 1 per vote-score band, over rows with score and a 0/1 label."""
    rows = df.filter(F.col(score).isNotNull() & F.col(label).isin(0, 1))
    order = F.create_map(*[x for i, (_, n) in enumerate(SCORE_BANDS + [(None, TOP_SCORE_BAND)])
                           for x in (F.lit(n), F.lit(i))])
    return (rows.groupBy(score_band(score).alias("score_band"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(F.col(label).cast("double")).alias("label_1_share"))
            .select(order[F.col("score_band")].cast("int").alias("band_order"), "score_band", "n", "label_1_share"))


def label_consistency(df: DataFrame, key: str, min_rows: int = 10, label: str = "label") -> DataFrame:
    """Per key with at least ``min_rows`` labelled rows: label-1 share and the share of
    its majority class (1.0 means every row has the same label)."""
    rows = df.filter(F.col(key).isNotNull() & F.col(label).isin(0, 1))
    per = (rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("n_label_1"))
           .filter(F.col("n") >= min_rows))
    share = F.col("n_label_1") / F.col("n")
    return per.select(key, "n", "n_label_1", share.alias("label_1_share"),
                      F.greatest(share, F.lit(1.0) - share).alias("majority_share"))


def label_drift(train: DataFrame, heldout: DataFrame, key: str, min_rows: int = 20,
                label: str = "label") -> DataFrame:
    """Groups with at least ``min_rows`` labelled rows in both tables: each side's rows
    and label-1 share, and the change from the first table to the second."""
    def shares(df: DataFrame, side: str) -> DataFrame:
        rows = df.filter(F.col(key).isNotNull() & F.col(label).isin(0, 1))
        return (rows.groupBy(key)
                .agg(F.count(F.lit(1)).alias(f"n_{side}"),
                     F.avg(F.col(label).cast("double")).alias(f"share_{side}"))
                .filter(F.col(f"n_{side}") >= min_rows))
    both = shares(train, "train").join(shares(heldout, "heldout"), key, "inner")
    return both.select(key, "n_train", "share_train", "n_heldout", "share_heldout",
                       (F.col("share_heldout") - F.col("share_train")).alias("share_change"))
