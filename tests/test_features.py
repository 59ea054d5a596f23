"""Feature jobs against DuckDB, and tokenizers against MLlib on edge texts."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.feature import HashingTF, RegexTokenizer, StringIndexer, Tokenizer
from pyspark.sql import functions as F

from commentlens.functions import text as T
from commentlens.operators import categories
from commentlens.operators import features as fx
from commentlens.plans import features as pf

from .conftest import assert_same_rows, duckdb_connection

CASES = [
    (pf.tokenize_whitespace, pf.TOKENIZE_WHITESPACE_SQL),
    (pf.tokenize_regex, pf.TOKENIZE_REGEX_SQL),
    (pf.tfidf_weights, pf.TFIDF_WEIGHTS_SQL),
    (pf.naive_bayes_parameters, pf.NAIVE_BAYES_PARAMETERS_SQL),
    (pf.collapse_rare_subreddits, pf.COLLAPSE_RARE_SUBREDDITS_SQL),
    (pf.index_subreddits, pf.INDEX_SUBREDDITS_SQL),
    (pf.one_hot_subreddits, pf.ONE_HOT_SUBREDDITS_SQL),
    (pf.text_statistics, pf.TEXT_STATISTICS_SQL),
    (pf.calendar_features, pf.CALENDAR_FEATURES_SQL),
    (pf.clean_comment_text, pf.CLEAN_COMMENT_TEXT_SQL),
    (pf.scale_numeric_features, pf.SCALE_NUMERIC_FEATURES_SQL),
]


@pytest.mark.parametrize("data", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, data, job, sql):
    data_dir = request.getfixturevalue(data)
    con = duckdb_connection(data_dir)
    assert_same_rows(job(spark, data_dir), con.execute(sql).df())


EDGE_TEXTS = ["", " ", "  A  b,\tCafé don't  ", "x y", "tab\tsep\nline", "END  ", "İstanbul",
              "ALL CAPS!!", "a" * 9 + " " + "b" * 8, "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"]


def test_whitespace_tokens_match_mllib_tokenizer(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(EDGE_TEXTS)], "id int, t string")
    ours = {r["id"]: list(r["x"]) for r in df.select("id", T.whitespace_tokens("t").alias("x")).collect()}
    theirs = {r["id"]: list(r["x"]) for r in Tokenizer(inputCol="t", outputCol="x").transform(df).collect()}
    assert ours == theirs


def test_regex_tokens_match_mllib(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(EDGE_TEXTS)], "id int, t string")
    ours = {r["id"]: list(r["x"]) for r in df.select("id", T.regex_tokens("t").alias("x")).collect()}
    tok = RegexTokenizer(inputCol="t", outputCol="x", pattern=r"\W", toLowercase=True, minTokenLength=1)
    theirs = {r["id"]: list(r["x"]) for r in tok.transform(df).collect()}
    assert ours == theirs
    assert ours[2] == ["a", "b", "caf", "don", "t"]


def test_null_text_has_no_tokens(spark):
    df = spark.createDataFrame([(1, None)], "id int, t string")
    row = df.select(T.whitespace_tokens("t").alias("w"), T.regex_tokens("t").alias("r"),
                    T.word_count("t").alias("c")).first()
    assert (row["w"], row["r"], row["c"]) == ([], [], 0)


def test_text_counts_match_python(spark):
    import string
    df = spark.createDataFrame([(i, t) for i, t in enumerate(EDGE_TEXTS)], "id int, t string")
    got = {r["id"]: (r["w"], r["p"]) for r in
           df.select("id", T.word_count("t").alias("w"), T.punctuation_count("t").alias("p")).collect()}
    for i, t in enumerate(EDGE_TEXTS):
        assert got[i] == (len(t.split()), sum(ch in string.punctuation for ch in t))


def test_hashed_counts_sum_to_token_count_and_match_hashing_tf(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/labelled_comments.parquet").dropDuplicates(["id"])
    counts = fx.hashed_term_counts(df, "id", "comment", 8192)
    per_id = counts.groupBy("id").agg(F.sum("n").alias("s"))
    sizes = df.select("id", F.size(T.whitespace_tokens("comment")).alias("s"))
    assert per_id.join(sizes, "id").filter(per_id.s != sizes.s).count() == 0
    one = spark.createDataFrame([(1, "obviously")], "id int, t string")
    assert [r["bucket"] for r in fx.hashed_term_counts(one, "id", "t").collect()] == [5060]
    mllib = HashingTF(inputCol="x", outputCol="v", numFeatures=8192).transform(
        one.select("id", F.array(F.lit("obviously")).alias("x"))).first()["v"]
    assert list(mllib.indices) == [5060]


def test_category_index_matches_string_indexer(spark, sf_dir):
    df = spark.read.parquet(f"{sf_dir}/labelled_comments.parquet").filter(F.col("subreddit").isNotNull())
    ours = [r["subreddit"] for r in categories.category_index(df, "subreddit").orderBy("subreddit_index").collect()]
    model = StringIndexer(inputCol="subreddit", outputCol="i", stringOrderType="frequencyDesc").fit(df)
    assert ours == list(model.labels)


def test_scale_numeric_features_matches_numpy(spark, sf_dir):
    import numpy as np

    from commentlens.operators import quality
    clean = quality.clean_comments(spark.read.parquet(f"{sf_dir}/labelled_comments.parquet")).toPandas()
    got = pf.scale_numeric_features(spark, sf_dir).toPandas()
    assert len(got) == len(clean)
    for c in fx.NUMERIC_COLUMNS:
        sd = np.std(clean[c].to_numpy(dtype=float), ddof=1)
        want = np.sort(clean[c].to_numpy(dtype=float) / sd) if sd else np.zeros(len(clean))
        assert np.allclose(np.sort(got[f"scaled_{c}"].to_numpy()), want, atol=1e-12)


def test_category_index_across_many_partitions(spark):
    import random
    rng = random.Random(3)
    # Made-up categories with many tied counts.
    rows = [(f"c{rng.randint(0, 400):03d}",) for _ in range(5000)]
    df = spark.createDataFrame(rows, "s string").repartition(13)
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ours = [r["s"] for r in categories.category_index(df, "s").orderBy("s_index").collect()]
        ranks = categories.category_index(df, "s").select("s_index").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)
    model = StringIndexer(inputCol="s", outputCol="i", stringOrderType="frequencyDesc").fit(df)
    assert ours == list(model.labels)
    assert sorted(r[0] for r in ranks) == list(range(len(ours)))


def test_calendar_parts_are_utc_whatever_the_session_zone(spark):
    import datetime
    from commentlens.functions import calendar
    stamps = [datetime.datetime(2016, 12, 31, 23, 30, tzinfo=datetime.timezone.utc),
              datetime.datetime(2016, 2, 29, 0, 5, tzinfo=datetime.timezone.utc),
              datetime.datetime(2015, 3, 8, 6, 59, tzinfo=datetime.timezone.utc), None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(stamps)], "id int, created_utc timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = {r["id"]: (r["year"], r["month"], r["day_of_week"], r["hour"])
                   for r in df.select("id", *calendar.calendar_columns("created_utc")).collect()}
            for i, t in enumerate(stamps):
                want = (None,) * 4 if t is None else (t.year, t.month, t.isoweekday() % 7 + 1, t.hour)
                assert got[i] == want, (zone, t)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_whitespace_before_a_final_unicode_line_break_separates(spark):
    got = spark.createDataFrame([("abc \u0085",)], "comment string").select(T.whitespace_tokens("comment")).first()[0]
    assert got == ["abc", "\u0085"]


@pytest.mark.parametrize("max_common", [1, 6, 100_000])
def test_tf_idf_of_common_and_rare_terms(spark, monkeypatch, max_common):
    monkeypatch.setattr(fx, "MAX_COMMON_TERMS", max_common)
    texts = {1: "so so it goes", 2: "It  is so", 3: "", 4: " \t", 5: None, None: "so what", 7: "goes"}
    df = spark.createDataFrame(list(texts.items()), "id long, comment string")
    got = {(r["id"], r["term"]): (r["tf"], r["idf"], r["tfidf"]) for r in fx.tf_idf_weights(df, "id", "comment").collect()}
    tokens = {1: ["so", "so", "it", "goes"], 2: ["it", "", "is", "so"], 3: [""], 4: [], None: ["so", "what"], 7: ["goes"]}
    want = {}
    for key, words in tokens.items():
        for term in set(words):
            idf = math.log((len(tokens) + 1) / (sum(term in other for other in tokens.values()) + 1))
            want[key, term] = (words.count(term), pytest.approx(idf), pytest.approx(words.count(term) * idf))
    assert got == want
    assert fx.tf_idf_weights(df.limit(0), "id", "comment").count() == 0


def test_term_frequencies_keep_null_tokens_and_leave_out_empty_arrays(spark):
    df = spark.createDataFrame([(1, ["a", None, "a", None, None]), (2, []), (3, None)], "id long, tokens array<string>")
    assert {tuple(r) for r in fx.term_frequencies(df, "id", "tokens").collect()} == {(1, "a", 2), (1, None, 3)}
