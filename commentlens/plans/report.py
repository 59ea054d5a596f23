"""The exploration study of a comment table as one job.

Each section is written as its own table under a new folder of the output
root; the job returns an index of the sections with their row counts and
paths, so a dashboard or notebook can read whichever section it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commentlens import session as S
from commentlens.plans import distributions, exploration


SECTIONS = [
    ("table_shape", exploration.table_shape),
    ("null_row_audit", exploration.null_row_audit),
    ("null_column_audit", exploration.null_column_audit),
    ("label_balance", exploration.label_balance),
    ("news_politics_label_balance", exploration.news_politics_label_balance),
    ("top_long_words", exploration.top_long_words),
    ("top_long_words_by_label", exploration.top_long_words_by_label),
    ("top_subreddits_by_label", exploration.top_subreddits_by_label),
    ("shared_top_subreddits", exploration.shared_top_subreddits),
    ("keyword_subreddit_crosstab", exploration.keyword_subreddit_crosstab),
    ("top_authors_by_label", exploration.top_authors_by_label),
    ("vote_label_correlation", exploration.vote_label_correlation),
    ("time_label_distribution", exploration.time_label_distribution),
    ("time_label_rate", exploration.time_label_rate),
    ("score_band_label_share", exploration.score_band_label_share),
    ("subreddit_label_lift", exploration.subreddit_label_lift),
    ("author_label_consistency", exploration.author_label_consistency),
    ("distinct_subreddit_count", exploration.distinct_subreddit_count),
    ("rare_subreddit_count", exploration.rare_subreddit_count),
    ("histogram_by_label", distributions.histogram_by_label),
    ("density_by_label", distributions.density_by_label),
    ("box_summary", distributions.box_summary),
]


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape, nulls, balance, words, communities, authors, votes, times and
    distributions of the labelled comments; returns (section, n_rows, path)."""
    root = S.fresh_output_path(spark, "exploration_report")
    index = []
    for name, job in SECTIONS:
        path = f"{root}/{name}"
        job(spark, data_dir).write.parquet(path)
        index.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(index, "section string, n_rows bigint, path string")
