"""Exploration jobs over the labelled comment extract."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens import session as S
from commentlens.functions import text
from commentlens.operators import explore, quality, sampling, words
from commentlens.sources import tables

log = logging.getLogger(__name__)

_NEWS_POLITICS_REGEX = "|".join(explore.NEWS_POLITICS_PATTERNS)


def _comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.labelled_comments(spark, data_dir)


# ---------------------------------------------------------------- sampling

def sample_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible 10% sample of comment ids (seed 42), all rows of a kept id."""
    return sampling.sample_by_key(_comments(spark, data_dir), "id", 0.1, 42)


def _key_uniform_sql(purpose: str, seed: int) -> str:
    return (f"CAST('0x' || substr(md5('{purpose}:{seed}:' || CAST(id AS VARCHAR)), 1, 8) AS BIGINT)"
            " / 4294967296.0")


SAMPLE_COMMENTS_SQL = f"SELECT * FROM labelled_comments WHERE {_key_uniform_sql('sample', 42)} < 0.1"


def split_train_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side (train or validation) of every row for the 80/20 split by id (seed 22)."""
    df = _comments(spark, data_dir)
    return df.select("id", sampling.split_side("id", (0.8, 0.2), 22).alias("side"))


SPLIT_TRAIN_VALIDATION_SQL = f"""
SELECT id, CASE WHEN {_key_uniform_sql('split', 22)} < 0.8 THEN 'train' ELSE 'validation' END AS side
FROM labelled_comments
"""


# ---------------------------------------------------------------- balance and words

def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per class."""
    return explore.label_counts(_comments(spark, data_dir))


LABEL_BALANCE_SQL = "SELECT label, count(*) AS n FROM labelled_comments GROUP BY label"


def news_politics_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class balance among news and politics communities."""
    return explore.label_counts(explore.filter_keywords(_comments(spark, data_dir), "subreddit"))


NEWS_POLITICS_LABEL_BALANCE_SQL = f"""
SELECT label, count(*) AS n FROM labelled_comments
WHERE regexp_matches(subreddit, '{_NEWS_POLITICS_REGEX}')
GROUP BY label
"""


def long_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every long word (9+ characters) across all comments."""
    return words.word_frequency(_comments(spark, data_dir), "comment", 8)


# Lower-casing follows Java and Python: capital I with dot above becomes i plus a
# combining dot, two characters.
_LONG_WORDS_CTE = """
long_words AS (
  SELECT label, w AS word FROM (
    SELECT label, unnest(string_split(lower(replace(comment, chr(304), 'i' || chr(775))), ' ')) AS w
    FROM labelled_comments WHERE comment IS NOT NULL)
  WHERE length(w) >= 9)
"""

LONG_WORD_FREQUENCY_SQL = f"""
WITH {_LONG_WORDS_CTE}
SELECT word, count(*) AS n FROM long_words GROUP BY word
"""


def long_word_frequency_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-word occurrences per class."""
    return words.word_frequency_by_label(_comments(spark, data_dir), "comment", 8)


LONG_WORD_FREQUENCY_BY_LABEL_SQL = f"""
WITH {_LONG_WORDS_CTE}
SELECT label, word, count(*) AS n FROM long_words WHERE label IS NOT NULL GROUP BY label, word
"""


def top_long_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent long words."""
    return words.top_words(_comments(spark, data_dir), "comment", 10)


TOP_LONG_WORDS_SQL = f"""
WITH {_LONG_WORDS_CTE},
counts AS (SELECT word, count(*) AS n FROM long_words GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM counts ORDER BY n DESC, word LIMIT 10
"""


def top_long_words_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent long words of each class."""
    return words.top_words_by_label(_comments(spark, data_dir), "comment", 10)


TOP_LONG_WORDS_BY_LABEL_SQL = f"""
WITH {_LONG_WORDS_CTE},
counts AS (SELECT label, word, count(*) AS n FROM long_words WHERE label IS NOT NULL GROUP BY label, word),
ranked AS (SELECT label, CAST(row_number() OVER (PARTITION BY label ORDER BY n DESC, word) AS INTEGER) AS rank,
                  word, n FROM counts)
SELECT label, rank, word, n FROM ranked WHERE rank <= 10
"""

# ---------------------------------------------------------------- communities

def subreddit_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (community, class)."""
    return explore.group_counts(_comments(spark, data_dir), ["subreddit", "label"])


SUBREDDIT_LABEL_COUNTS_SQL = """
SELECT subreddit, label, count(*) AS n FROM labelled_comments GROUP BY subreddit, label
"""


def top_subreddits_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty largest communities of each class."""
    return explore.top_groups_by_label(_comments(spark, data_dir), "subreddit", 20)


_TOP_SUBREDDITS_CTE = """
top_subs AS (
  SELECT * FROM (
    SELECT label, CAST(row_number() OVER (PARTITION BY label ORDER BY n DESC, subreddit) AS INTEGER) AS rank,
           subreddit, n
    FROM (SELECT label, subreddit, count(*) AS n FROM labelled_comments
          WHERE label IS NOT NULL AND subreddit IS NOT NULL GROUP BY label, subreddit))
  WHERE rank <= 20)
"""

TOP_SUBREDDITS_BY_LABEL_SQL = f"WITH {_TOP_SUBREDDITS_CTE} SELECT label, rank, subreddit, n FROM top_subs"


def shared_top_subreddits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities in the top twenty of both classes, with both counts."""
    return explore.shared_top_groups(_comments(spark, data_dir), "subreddit", 20)


SHARED_TOP_SUBREDDITS_SQL = f"""
WITH {_TOP_SUBREDDITS_CTE}
SELECT a.subreddit, a.n AS n_label_1, b.n AS n_label_0
FROM top_subs a JOIN top_subs b ON a.subreddit = b.subreddit AND a.label = 1 AND b.label = 0
"""


def keyword_subreddit_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts side by side for the ten largest news and politics communities."""
    matched = explore.filter_keywords(_comments(spark, data_dir), "subreddit")
    return explore.category_label_crosstab(matched, "subreddit", 10)


KEYWORD_SUBREDDIT_CROSSTAB_SQL = f"""
SELECT subreddit, n_label_0, n_label_1 FROM (
  SELECT subreddit, count(*) AS n,
         count(*) FILTER (WHERE label = 0) AS n_label_0,
         count(*) FILTER (WHERE label = 1) AS n_label_1
  FROM labelled_comments WHERE regexp_matches(subreddit, '{_NEWS_POLITICS_REGEX}')
  GROUP BY subreddit ORDER BY n DESC, subreddit LIMIT 10)
"""


def distinct_subreddit_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct communities (null counts as one)."""
    return explore.distinct_count(_comments(spark, data_dir), "subreddit")


DISTINCT_SUBREDDIT_COUNT_SQL = """
SELECT count(*) AS n_distinct FROM (SELECT DISTINCT subreddit FROM labelled_comments)
"""


def rare_subreddit_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities with fewer than two rows, and all communities."""
    return explore.rare_group_count(_comments(spark, data_dir), "subreddit", 2)


RARE_SUBREDDIT_COUNT_SQL = """
SELECT count(*) FILTER (WHERE n < 2) AS n_rare, count(*) AS n_groups
FROM (SELECT subreddit, count(*) AS n FROM labelled_comments GROUP BY subreddit)
"""


def keep_top_subreddit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the ten largest communities, unchanged."""
    return explore.keep_top_groups(_comments(spark, data_dir), "subreddit", 10)


KEEP_TOP_SUBREDDIT_ROWS_SQL = """
SELECT * FROM labelled_comments WHERE subreddit IN (
  SELECT subreddit FROM labelled_comments WHERE subreddit IS NOT NULL
  GROUP BY subreddit ORDER BY count(*) DESC, subreddit LIMIT 10)
"""


def attach_subreddit_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's id and community with the community's row count."""
    df = _comments(spark, data_dir)
    return explore.attach_group_count(df, "subreddit", "subreddit_rows", keep=["id", "subreddit"])


ATTACH_SUBREDDIT_SIZE_SQL = """
SELECT id, subreddit, count(*) OVER (PARTITION BY subreddit) AS subreddit_rows FROM labelled_comments
"""


def subreddit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per community."""
    return explore.group_profile(_comments(spark, data_dir), "subreddit")


SUBREDDIT_PROFILE_SQL = """
SELECT subreddit, count(*) AS n_rows, count(label) AS n_labelled,
       CASE WHEN count(label) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE label = 1))::DOUBLE / count(label) END AS label_1_share,
       avg(score) AS mean_score, count(DISTINCT author) AS n_authors,
       min(created_utc) AS first_created, max(created_utc) AS last_created
FROM (SELECT DISTINCT * FROM labelled_comments) GROUP BY subreddit
"""


def author_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per author."""
    return explore.author_profile(_comments(spark, data_dir), "author")


AUTHOR_PROFILE_SQL = """
SELECT author, count(*) AS n_rows, count(DISTINCT subreddit) AS n_subreddits,
       CASE WHEN count(label) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE label = 1))::DOUBLE / count(label) END AS label_1_share,
       CAST(coalesce(sum(score), 0) AS BIGINT) AS total_score,
       min(created_utc) AS first_created, max(created_utc) AS last_created
FROM (SELECT DISTINCT * FROM labelled_comments) GROUP BY author
"""

# ---------------------------------------------------------------- authors

def author_label_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author, rows of each class and their total."""
    return explore.label_pivot(_comments(spark, data_dir), "author")


AUTHOR_LABEL_PIVOT_SQL = """
SELECT author, count(*) FILTER (WHERE label = 0) AS n_label_0, count(*) FILTER (WHERE label = 1) AS n_label_1,
       count(*) FILTER (WHERE label IN (0, 1)) AS total
FROM labelled_comments GROUP BY author
"""


def top_authors_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each class, the ten most active authors among those with a row of the class."""
    return explore.top_by_total_for_label(_comments(spark, data_dir), "author", 10)


TOP_AUTHORS_BY_LABEL_SQL = """
WITH p AS (
  SELECT author, count(*) FILTER (WHERE label = 0) AS n0, count(*) FILTER (WHERE label = 1) AS n1
  FROM labelled_comments WHERE author IS NOT NULL GROUP BY author),
l AS (SELECT 0 AS label, author, n0 AS n_label, n0 + n1 AS total FROM p WHERE n0 > 0
      UNION ALL SELECT 1, author, n1, n0 + n1 FROM p WHERE n1 > 0),
r AS (SELECT label, CAST(row_number() OVER (PARTITION BY label ORDER BY total DESC, n_label DESC, author)
             AS INTEGER) AS rank, author, n_label, total FROM l)
SELECT * FROM r WHERE rank <= 10
"""

# ---------------------------------------------------------------- votes and time

def vote_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of ups, downs and score with the label."""
    return explore.label_correlation(_comments(spark, data_dir), ["ups", "downs", "score"])


VOTE_LABEL_CORRELATION_SQL = """
WITH r AS (SELECT ups::DOUBLE AS ups, downs::DOUBLE AS downs, score::DOUBLE AS score, label::DOUBLE AS y
           FROM labelled_comments
           WHERE ups IS NOT NULL AND downs IS NOT NULL AND score IS NOT NULL AND label IS NOT NULL),
s AS (SELECT covar_samp(ups, y) AS c1, stddev_samp(ups) AS s1, covar_samp(downs, y) AS c2,
             stddev_samp(downs) AS s2, covar_samp(score, y) AS c3, stddev_samp(score) AS s3,
             stddev_samp(y) AS sy FROM r)
SELECT 'ups' AS feature, round(CASE WHEN s1 * sy = 0 THEN NULL ELSE c1 / (s1 * sy) END, 3) AS correlation FROM s
UNION ALL SELECT 'downs', round(CASE WHEN s2 * sy = 0 THEN NULL ELSE c2 / (s2 * sy) END, 3) FROM s
UNION ALL SELECT 'score', round(CASE WHEN s3 * sy = 0 THEN NULL ELSE c3 / (s3 * sy) END, 3) FROM s
"""


def time_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts by UTC year, month, weekday and hour of posting."""
    return explore.time_label_distribution(_comments(spark, data_dir), "created_utc")


TIME_LABEL_DISTRIBUTION_SQL = """
WITH r AS (SELECT label, created_utc AT TIME ZONE 'UTC' AS t FROM labelled_comments
           WHERE created_utc IS NOT NULL AND label IS NOT NULL),
p AS (SELECT 'year' AS part, CAST(year(t) AS INTEGER) AS value, label FROM r
      UNION ALL SELECT 'month', CAST(month(t) AS INTEGER), label FROM r
      UNION ALL SELECT 'day_of_week', CAST(dayofweek(t) + 1 AS INTEGER), label FROM r
      UNION ALL SELECT 'hour', CAST(hour(t) AS INTEGER), label FROM r)
SELECT part, value, count(*) FILTER (WHERE label = 0) AS n_label_0, count(*) FILTER (WHERE label = 1) AS n_label_1
FROM p GROUP BY part, value
"""

# ---------------------------------------------------------------- shape and nulls

def preview_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first twenty comments in id order."""
    return explore.preview_rows(_comments(spark, data_dir), 20, "id")


PREVIEW_COMMENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS rank, * FROM (
  SELECT * FROM labelled_comments ORDER BY id LIMIT 20)
"""


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and column layout of the comment table."""
    return quality.table_shape(_comments(spark, data_dir))


TABLE_SHAPE_SQL = """
SELECT position, column_name, data_type, (SELECT count(*) FROM labelled_comments) AS n_rows
FROM (VALUES (1, 'id', 'bigint'), (2, 'label', 'int'), (3, 'comment', 'string'), (4, 'author', 'string'),
             (5, 'subreddit', 'string'), (6, 'score', 'int'), (7, 'ups', 'int'), (8, 'downs', 'int'),
             (9, 'date', 'timestamp'), (10, 'created_utc', 'timestamp'), (11, 'parent_comment', 'string'))
     AS t(position, column_name, data_type)
"""

_ALL_COLUMNS_NULL = " OR ".join(f"{c} IS NULL" for c in tables.COMMENT_COLUMNS)


def null_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with at least one null and their share."""
    return quality.null_row_audit(_comments(spark, data_dir))


NULL_ROW_AUDIT_SQL = f"""
SELECT count(*) AS n_rows, count(*) FILTER (WHERE {_ALL_COLUMNS_NULL}) AS n_rows_with_null,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE {_ALL_COLUMNS_NULL}))::DOUBLE / count(*) END AS null_share
FROM labelled_comments
"""


def null_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count of each column."""
    return quality.null_column_audit(_comments(spark, data_dir))


NULL_COLUMN_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null FROM labelled_comments"
    for c in tables.COMMENT_COLUMNS)


def clean_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows with calendar parts and comment word and punctuation counts.

    Audits nulls before and after cleaning, writes both audits and the clean
    table under ``clean_comments/<run>`` and returns the clean table as written.
    """
    raw = _comments(spark, data_dir)
    root = S.fresh_output_path(spark, "clean_comments")
    quality.null_row_audit(raw).write.parquet(f"{root}/null_audit_before")
    quality.clean_comments(raw).write.parquet(f"{root}/clean")
    clean = spark.read.parquet(f"{root}/clean")
    quality.null_row_audit(clean).write.parquet(f"{root}/null_audit_after")
    before = spark.read.parquet(f"{root}/null_audit_before").first()
    after = spark.read.parquet(f"{root}/null_audit_after").first()
    log.info("rows with a null: %s of %s before cleaning, %s of %s after",
                                     before["n_rows_with_null"], before["n_rows"],
                                     after["n_rows_with_null"], after["n_rows"])
    return clean


CLEAN_COMMENTS_SQL = f"""
SELECT id, label, comment, parent_comment, subreddit, score,
       CAST(month(t) AS INTEGER) AS month, CAST(dayofweek(t) + 1 AS INTEGER) AS day_of_week,
       CAST(hour(t) AS INTEGER) AS hour,
       CAST(len(regexp_extract_all(comment, '{text.WORD_PATTERN}')) AS INTEGER) AS word_count,
       CAST(len(regexp_extract_all(comment, '{text.PUNCT_PATTERN}')) AS INTEGER) AS total_punctuation
FROM (SELECT *, created_utc AT TIME ZONE 'UTC' AS t FROM labelled_comments
      WHERE {" AND ".join(c + " IS NOT NULL" for c in tables.COMMENT_COLUMNS)})
"""


def heldout_unseen_subreddits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out communities never seen in training, with their held-out row counts."""
    held = tables.heldout_comments(spark, data_dir)
    return explore.unseen_keys(held, _comments(spark, data_dir), "subreddit")


HELDOUT_UNSEEN_SUBREDDITS_SQL = """
SELECT subreddit, count(*) AS n_rows FROM heldout_comments
WHERE subreddit IS NOT NULL AND subreddit NOT IN (
  SELECT subreddit FROM labelled_comments WHERE subreddit IS NOT NULL)
GROUP BY subreddit
"""


def subreddit_label_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities with at least 30 labelled rows: share of label 1, lift over the
    overall share and binomial z-score, to find communities that lean ironic."""
    return explore.label_lift(_comments(spark, data_dir), "subreddit", 30)


SUBREDDIT_LABEL_LIFT_SQL = """
WITH l AS (SELECT subreddit, label FROM labelled_comments WHERE label IN (0, 1)),
p AS (SELECT avg(label::DOUBLE) AS p FROM l),
g AS (SELECT subreddit, count(*) AS n, count(*) FILTER (WHERE label = 1) AS n_label_1
      FROM l WHERE subreddit IS NOT NULL GROUP BY subreddit HAVING count(*) >= 30)
SELECT subreddit, n, n_label_1, n_label_1 / n AS label_1_share, p AS overall_share,
       CASE WHEN p = 0 THEN NULL ELSE (n_label_1 / n) / p END AS lift,
       CASE WHEN p > 0 AND p < 1 THEN (n_label_1 / n - p) / sqrt(p * (1 - p) / n) END AS z_score
FROM g, p
"""


def score_band_label_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of label 1 in each vote-score band (negative, zero, one, 2 to 5,
    6 to 20, over 20), to see whether ironic comments are voted differently."""
    return explore.label_share_by_band(_comments(spark, data_dir))


SCORE_BAND_LABEL_SHARE_SQL = """
WITH r AS (SELECT score, label FROM labelled_comments WHERE score IS NOT NULL AND label IN (0, 1)),
b AS (SELECT CASE WHEN score <= -1 THEN 0 WHEN score <= 0 THEN 1 WHEN score <= 1 THEN 2 WHEN score <= 5 THEN 3
                  WHEN score <= 20 THEN 4 ELSE 5 END AS band_order, label FROM r)
SELECT CAST(band_order AS INTEGER) AS band_order,
       ['negative', 'zero', 'one', '2 to 5', '6 to 20', 'over 20'][band_order + 1] AS score_band,
       count(*) AS n, avg(label::DOUBLE) AS label_1_share
FROM b GROUP BY band_order
"""


def author_label_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors with at least 10 labelled comments: their share of label 1 and of their
    majority class, which shows how much a random split leaks author habits."""
    return explore.label_consistency(_comments(spark, data_dir), "author", 10)


AUTHOR_LABEL_CONSISTENCY_SQL = """
SELECT author, count(*) AS n, count(*) FILTER (WHERE label = 1) AS n_label_1,
       (count(*) FILTER (WHERE label = 1)) / count(*) AS label_1_share,
       greatest((count(*) FILTER (WHERE label = 1)) / count(*), 1 - (count(*) FILTER (WHERE label = 1)) / count(*))
         AS majority_share
FROM labelled_comments WHERE author IS NOT NULL AND label IN (0, 1)
GROUP BY author HAVING count(*) >= 10
"""


def subreddit_label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities with at least 20 labelled rows in both extracts: label-1 share in
    training and held-out rows and its change, to see where the held-out extract
    differs from what a model learned."""
    return explore.label_drift(_comments(spark, data_dir), tables.heldout_comments(spark, data_dir), "subreddit", 20)


SUBREDDIT_LABEL_DRIFT_SQL = """
WITH t AS (SELECT subreddit, count(*) AS n_train, avg(label::DOUBLE) AS share_train FROM labelled_comments
           WHERE subreddit IS NOT NULL AND label IN (0, 1) GROUP BY subreddit HAVING count(*) >= 20),
h AS (SELECT subreddit, count(*) AS n_heldout, avg(label::DOUBLE) AS share_heldout FROM heldout_comments
      WHERE subreddit IS NOT NULL AND label IN (0, 1) GROUP BY subreddit HAVING count(*) >= 20)
SELECT subreddit, n_train, share_train, n_heldout, share_heldout, share_heldout - share_train AS share_change
FROM t JOIN h USING (subreddit)
"""


def time_label_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of label 1 per UTC year, month, weekday and hour, with its binomial
    standard error, built on the calendar class counts."""
    counts = explore.time_label_distribution(_comments(spark, data_dir), "created_utc")
    n = F.col("n_label_0") + F.col("n_label_1")
    rate = F.col("n_label_1") / n
    return counts.select("part", "value", n.alias("n"), rate.alias("label_1_share"),
                         F.sqrt(rate * (F.lit(1.0) - rate) / n).alias("std_error"))


TIME_LABEL_RATE_SQL = f"""
WITH c AS ({TIME_LABEL_DISTRIBUTION_SQL})
SELECT part, value, n_label_0 + n_label_1 AS n, n_label_1 / (n_label_0 + n_label_1) AS label_1_share,
       sqrt((n_label_1 / (n_label_0 + n_label_1)) * (1 - n_label_1 / (n_label_0 + n_label_1)) / (n_label_0 + n_label_1))
         AS std_error
FROM c
"""
