"""Plan shape: row work stays in the JVM, scans are pruned, per-class top-k limits early."""

from __future__ import annotations

import pytest

from commentlens.plans import exploration, features


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(exploration.label_balance(spark, small_dir))
    assert "ReadSchema: struct<label:int>" in plan


def test_per_class_top_k_limits_before_shuffle(spark, small_dir):
    plan = _plan(exploration.top_long_words_by_label(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_top_key_list_is_broadcast(spark, small_dir):
    plan = _plan(exploration.keep_top_subreddit_rows(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_tf_idf_splits_texts_once_and_broadcasts_common_terms(spark, small_dir):
    plan = _plan(features.tfidf_weights(spark, small_dir))
    assert "Generate" not in plan and "regexp_replace" not in plan  # term frequencies are read, not made again
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
