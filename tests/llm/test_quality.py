"""Quality counts against plain Python, and adaptive thresholds."""

from __future__ import annotations

import re
from collections import Counter

from commentlens.llm import quality

SPACES = r"[ \t-\r]"


def brute(text):
    text = text or ""
    words = [w for w in re.split(SPACES + "+", text) if w]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if re.search(r"[^ \t-\r]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_brute_force(spark):
    texts = [None, "", " \n\t ", "one", "a b c", "a b c a b c", "a a a a a", "  x y\n\nx\nx\n x", "é#*$ %&|<>\r\né#*$ %&|<>",
             "the cat sat on the cat sat on a mat\nthe cat sat\nthe cat sat\n", "w " * 3000, " ".join(f"w{i % 40}" for i in range(90))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'en' lang", "null source", "1 id", "2 limits")
    got = {r["doc_id"]: tuple(r)[1:6] for r in quality.judge(df).collect()}
    assert got == {i: brute(t) for i, t in enumerate(texts)}


def test_counts_on_dirty_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    got = sorted(tuple(r)[:6] for r in quality.judge(docs).collect())
    assert got == sorted((r["doc_id"], *brute(r["text"])) for r in docs.select("doc_id", "text").collect())


def test_thresholds_follow_the_source(spark):
    clean = " ".join(f"word{i}" for i in range(60))
    marked = " ".join(f"word{i}#" for i in range(60))  # usual in source b, odd in source a
    rows = [(i, clean, "en", "a") for i in range(300)] + [(300, marked, "en", "a")]
    rows += [(1000 + i, marked, "en", "b") for i in range(300)] + [(2000, "few words", "en", "b"), (2001, marked, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r["doc_id"] for r in quality.keep_good(df).collect()}
    assert kept >= {*range(300), *range(1000, 1300)}
    assert not kept & {300, 2000}


def test_junk_in_a_third_of_a_source_does_not_loosen_its_limit(spark):
    clean, junk = (" ".join(f"word{i}{end}" for i in range(60)) for end in ("", "#"))
    rows = [(i, junk if i % 3 == 0 else clean, "en", "a") for i in range(600)]
    kept = {r["doc_id"] for r in quality.keep_good(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert kept == {i for i in range(600) if i % 3}


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert quality.judge(df).count() == 0
