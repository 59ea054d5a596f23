"""Exploration jobs against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from commentlens.plans import exploration as ex

from .conftest import assert_same_rows, duckdb_connection

CASES = [
    (ex.label_balance, ex.LABEL_BALANCE_SQL),
    (ex.news_politics_label_balance, ex.NEWS_POLITICS_LABEL_BALANCE_SQL),
    (ex.long_word_frequency, ex.LONG_WORD_FREQUENCY_SQL),
    (ex.long_word_frequency_by_label, ex.LONG_WORD_FREQUENCY_BY_LABEL_SQL),
    (ex.top_long_words, ex.TOP_LONG_WORDS_SQL),
    (ex.top_long_words_by_label, ex.TOP_LONG_WORDS_BY_LABEL_SQL),
    (ex.subreddit_label_counts, ex.SUBREDDIT_LABEL_COUNTS_SQL),
    (ex.top_subreddits_by_label, ex.TOP_SUBREDDITS_BY_LABEL_SQL),
    (ex.shared_top_subreddits, ex.SHARED_TOP_SUBREDDITS_SQL),
    (ex.keyword_subreddit_crosstab, ex.KEYWORD_SUBREDDIT_CROSSTAB_SQL),
    (ex.distinct_subreddit_count, ex.DISTINCT_SUBREDDIT_COUNT_SQL),
    (ex.rare_subreddit_count, ex.RARE_SUBREDDIT_COUNT_SQL),
    (ex.keep_top_subreddit_rows, ex.KEEP_TOP_SUBREDDIT_ROWS_SQL),
    (ex.attach_subreddit_size, ex.ATTACH_SUBREDDIT_SIZE_SQL),
    (ex.subreddit_profile, ex.SUBREDDIT_PROFILE_SQL),
    (ex.author_profile, ex.AUTHOR_PROFILE_SQL),
    (ex.author_label_pivot, ex.AUTHOR_LABEL_PIVOT_SQL),
    (ex.top_authors_by_label, ex.TOP_AUTHORS_BY_LABEL_SQL),
    (ex.vote_label_correlation, ex.VOTE_LABEL_CORRELATION_SQL),
    (ex.time_label_distribution, ex.TIME_LABEL_DISTRIBUTION_SQL),
    (ex.preview_comments, ex.PREVIEW_COMMENTS_SQL),
    (ex.table_shape, ex.TABLE_SHAPE_SQL),
    (ex.null_row_audit, ex.NULL_ROW_AUDIT_SQL),
    (ex.null_column_audit, ex.NULL_COLUMN_AUDIT_SQL),
    (ex.clean_comments, ex.CLEAN_COMMENTS_SQL),
    (ex.heldout_unseen_subreddits, ex.HELDOUT_UNSEEN_SUBREDDITS_SQL),
    (ex.subreddit_label_lift, ex.SUBREDDIT_LABEL_LIFT_SQL),
    (ex.score_band_label_share, ex.SCORE_BAND_LABEL_SHARE_SQL),
    (ex.author_label_consistency, ex.AUTHOR_LABEL_CONSISTENCY_SQL),
    (ex.sample_comments, ex.SAMPLE_COMMENTS_SQL),
    (ex.subreddit_label_drift, ex.SUBREDDIT_LABEL_DRIFT_SQL),
    (ex.time_label_rate, ex.TIME_LABEL_RATE_SQL),
    (ex.split_train_validation, ex.SPLIT_TRAIN_VALIDATION_SQL),
]


@pytest.mark.parametrize("data", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, data, job, sql):
    data_dir = request.getfixturevalue(data)
    con = duckdb_connection(data_dir)
    assert_same_rows(job(spark, data_dir), con.execute(sql).df())
