"""Feature jobs: tokens, hashed counts, TF-IDF, categories, numbers, text counts."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens import session as S
from commentlens.functions import calendar
from commentlens.functions import text as T
from commentlens.functions.vectors import vector_parts
from commentlens.operators import categories
from commentlens.operators import features as fx
from commentlens.operators import quality
from commentlens.plans.exploration import CLEAN_COMMENTS_SQL
from commentlens.sources import tables


def _comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.labelled_comments(spark, data_dir)


def _distinct_ids(df: DataFrame) -> DataFrame:
    """One row per id: rows sharing an id are copies of each other."""
    return df.dropDuplicates(["id"])


# Java / Python lower-casing in DuckDB: capital I with dot above becomes two characters.
_LOWER = "lower(replace(comment, chr(304), 'i' || chr(775)))"

# Whitespace tokens per distinct id: split at each of space, tab, LF, VT, FF, CR; trailing
# empty tokens dropped; '' gives one empty token; null gives none.
_WS_TOKENS_CTE = f"""
ws_parts AS (
  SELECT id, comment, CASE WHEN comment IS NULL THEN []::VARCHAR[]
                           ELSE string_split_regex({_LOWER}, '[ \\t\\n\\x0B\\f\\r]') END AS parts
  FROM (SELECT DISTINCT id, comment FROM labelled_comments)),
ws_tokens AS (
  SELECT id, comment,
         CASE WHEN comment = '' THEN ['']
              ELSE parts[1:coalesce(list_max(list_filter(range(1, len(parts) + 1), lambda i: parts[i] <> '')), 0)]
         END AS tokens
  FROM ws_parts)
"""


def tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased comment split at each whitespace character, per distinct id."""
    rows = _distinct_ids(_comments(spark, data_dir))
    return rows.select("id", T.whitespace_tokens("comment").alias("tokens"))


TOKENIZE_WHITESPACE_SQL = f"WITH {_WS_TOKENS_CTE} SELECT id, tokens FROM ws_tokens"


def tokenize_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased comment split into runs of ASCII word characters, per distinct id."""
    rows = _distinct_ids(_comments(spark, data_dir))
    return rows.select("id", T.regex_tokens("comment").alias("tokens"))


TOKENIZE_REGEX_SQL = f"""
SELECT id, CASE WHEN comment IS NULL THEN []::VARCHAR[]
                ELSE list_filter(string_split_regex({_LOWER}, '[^a-z0-9_]'), lambda t: t <> '') END AS tokens
FROM (SELECT DISTINCT id, comment FROM labelled_comments)
"""


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace tokens of each distinct id counted into 8,192 hash buckets."""
    rows = _distinct_ids(_comments(spark, data_dir))
    return fx.hashed_term_counts(rows, "id", "comment", 8192)


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """tf, idf = ln((N + 1) / (doc_freq + 1)) and tf * idf of every term of every comment."""
    rows = _distinct_ids(_comments(spark, data_dir))
    return fx.tf_idf_weights(rows, "id", "comment")


TFIDF_WEIGHTS_SQL = f"""
WITH {_WS_TOKENS_CTE},
docs AS (SELECT id, tokens FROM ws_tokens WHERE comment IS NOT NULL),
tf AS (SELECT id, term, CAST(count(*) AS INTEGER) AS tf FROM (SELECT id, unnest(tokens) AS term FROM docs)
       GROUP BY id, term),
dfreq AS (SELECT term, count(*) AS doc_freq FROM tf GROUP BY term),
n AS (SELECT count(*) AS n_docs FROM docs)
SELECT id, term, tf, ln((n_docs + 1.0) / (doc_freq + 1.0)) AS idf, tf * ln((n_docs + 1.0) / (doc_freq + 1.0)) AS tfidf
FROM tf JOIN dfreq USING (term), n
"""


def naive_bayes_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed-form multinomial naive Bayes over whitespace terms of labelled comments.

    log_prior = ln((n_c + 1) / (N + 2)) and log_likelihood = ln((count(c, t) + 1)
    / (total_c + V)), for both classes and every term seen in either.
    """
    rows = (_distinct_ids(_comments(spark, data_dir))
            .filter(F.col("label").isin(0, 1) & F.col("comment").isNotNull()))
    return fx.naive_bayes_parameters(rows, "id", "label", "comment")


NAIVE_BAYES_PARAMETERS_SQL = f"""
WITH {_WS_TOKENS_CTE},
docs AS (SELECT d.id, l.label, d.tokens FROM ws_tokens d
         JOIN (SELECT DISTINCT id, label FROM labelled_comments) l USING (id)
         WHERE d.comment IS NOT NULL AND l.label IN (0, 1)),
occ AS (SELECT label, unnest(tokens) AS term FROM docs),
cnt AS (SELECT label, term, count(*) AS c FROM occ GROUP BY label, term),
terms AS (SELECT DISTINCT term FROM occ),
v AS (SELECT count(*) AS v FROM terms),
cls AS (SELECT l.label, (SELECT count(*) FROM docs WHERE docs.label = l.label) AS n_c,
               (SELECT count(*) FROM occ WHERE occ.label = l.label) AS total_c FROM (VALUES (0), (1)) l(label)),
n AS (SELECT count(*) AS n FROM docs)
SELECT cls.label, terms.term, ln((n_c + 1.0) / (n + 2.0)) AS log_prior,
       ln((coalesce(cnt.c, 0) + 1.0) / (total_c + v)) AS log_likelihood
FROM cls CROSS JOIN terms CROSS JOIN v CROSS JOIN n
LEFT JOIN cnt ON cnt.label = cls.label AND cnt.term = terms.term
"""


def scale_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six numeric model inputs of clean rows divided by their sample deviation."""
    clean = quality.clean_comments(_comments(spark, data_dir))
    return fx.scale_columns(clean, fx.NUMERIC_COLUMNS, "id")


def _scale_numeric_sql() -> str:
    cols = fx.NUMERIC_COLUMNS
    stats = ", ".join(f"stddev_samp({c}) AS s_{c}" for c in cols)
    scaled = ", ".join(f"CASE WHEN s_{c} IS NULL OR s_{c} = 0 THEN 0.0 ELSE {c} / s_{c} END AS scaled_{c}" for c in cols)
    return f"WITH c AS ({CLEAN_COMMENTS_SQL}), s AS (SELECT {stats} FROM c) SELECT id, {scaled} FROM c, s"


SCALE_NUMERIC_FEATURES_SQL = _scale_numeric_sql()


def collapse_rare_subreddits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities with fewer than two rows replaced by ``other``."""
    df = _comments(spark, data_dir)
    return fx.collapse_rare(df, "subreddit", 2, "other", keep=["id", "subreddit"])


COLLAPSE_RARE_SUBREDDITS_SQL = """
SELECT id, subreddit, CASE WHEN subreddit IS NULL THEN NULL
                           WHEN count(*) OVER (PARTITION BY subreddit) < 2 THEN 'other'
                           ELSE subreddit END AS subreddit_collapsed
FROM labelled_comments
"""


def index_subreddits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Community index for one-hot encoding: most frequent first, ties by name.

    The fitted index is saved under ``models/subreddit_index`` for encoding
    held-out rows, and returned as saved.
    """
    path = S.model_path(spark, data_dir, "subreddit_index")
    categories.category_index(_comments(spark, data_dir), "subreddit").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


INDEX_SUBREDDITS_SQL = """
SELECT subreddit, n, CAST(row_number() OVER (ORDER BY n DESC, subreddit) - 1 AS INTEGER) AS subreddit_index
FROM (SELECT subreddit, count(*) AS n FROM labelled_comments WHERE subreddit IS NOT NULL GROUP BY subreddit)
"""


def one_hot_subreddits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out communities one-hot encoded with the training index (unseen: all zeros).

    Uses the category stages of the models, and reports each row's vector width and its single active position.
    """
    train = _comments(spark, data_dir)
    held = tables.heldout_comments(spark, data_dir)
    model = Pipeline(stages=fx.one_hot_stages("subreddit", "subreddit_vec")).fit(train)
    parts = vector_parts("subreddit_vec")
    return model.transform(held).select("id", "subreddit", parts["size"].alias("vector_size"),
                                        F.get(parts["indices"], 0).alias("active_index"))


ONE_HOT_SUBREDDITS_SQL = f"""
WITH idx AS ({INDEX_SUBREDDITS_SQL})
SELECT h.id, h.subreddit, CAST((SELECT count(*) FROM idx) AS INTEGER) AS vector_size, idx.subreddit_index AS active_index
FROM heldout_comments h LEFT JOIN idx ON h.subreddit = idx.subreddit
"""


def text_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capitals, words and punctuation of each comment and its parent."""
    return _comments(spark, data_dir).select("id", "label", *T.text_statistics())


def _count_sql(col: str, pattern: str) -> str:
    return f"CAST(coalesce(len(regexp_extract_all({col}, '{pattern}')), 0) AS INTEGER)"


TEXT_STATISTICS_SQL = f"""
SELECT id, label,
       {_count_sql('comment', T.UPPER_PATTERN)} AS capital_letters_count,
       {_count_sql('comment', T.WORD_PATTERN)} AS word_count,
       {_count_sql('comment', T.PUNCT_PATTERN)} AS total_punctuation,
       {_count_sql('parent_comment', T.UPPER_PATTERN)} AS parent_capital_letters_count,
       {_count_sql('parent_comment', T.WORD_PATTERN)} AS parent_word_count,
       {_count_sql('parent_comment', T.PUNCT_PATTERN)} AS parent_total_punctuation
FROM labelled_comments
"""


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC year, month, weekday (Sunday 1) and hour of each comment."""
    return _comments(spark, data_dir).select("id", *calendar.calendar_columns("created_utc"))


CALENDAR_FEATURES_SQL = """
SELECT id, CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month,
       CAST(dayofweek(t) + 1 AS INTEGER) AS day_of_week, CAST(hour(t) AS INTEGER) AS hour
FROM (SELECT id, created_utc AT TIME ZONE 'UTC' AS t FROM labelled_comments)
"""


MAX_STOP_WORDS = 100_000


def stop_word_list(spark: SparkSession, data_dir: str) -> list[str]:
    """The stop-word reference list, checked to be small enough to embed in expressions."""
    words = tables.stop_words(spark, data_dir)
    n = words.count()
    if n > MAX_STOP_WORDS:
        raise ValueError(f"stop-word list has {n} rows; at most {MAX_STOP_WORDS} can be embedded")
    return [r["word"] for r in words.select("word").collect()]


def clean_comment_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments without punctuation and stop words, case kept: topic-model input."""
    stop = stop_word_list(spark, data_dir)
    return _comments(spark, data_dir).select("id", "comment",
                                                       T.clean_text("comment", stop).alias("comment_clean"))


CLEAN_COMMENT_TEXT_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, id, comment FROM labelled_comments),
p AS (SELECT rid, regexp_extract_all(regexp_replace(comment, '{T.PUNCT_PATTERN}', '', 'g'), '{T.WORD_PATTERN}') AS ws
      FROM r WHERE comment IS NOT NULL),
w AS (SELECT rid, unnest(ws) AS word, unnest(range(len(ws))) AS pos FROM p),
k AS (SELECT rid, string_agg(word, ' ' ORDER BY pos) AS cleaned FROM w
      WHERE lower(word) NOT IN (SELECT replace(word, '''', '') FROM stop_words) GROUP BY rid)
SELECT r.id, r.comment, CASE WHEN r.comment IS NULL THEN NULL ELSE coalesce(k.cleaned, '') END AS comment_clean
FROM r LEFT JOIN k USING (rid)
"""
