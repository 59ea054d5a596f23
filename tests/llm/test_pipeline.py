"""All stages of the corpus pipeline on made-up documents: repeated rows, missing ids and an empty table."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def folder(spark, path, rows):
    spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("b1", "what is the tallest mountain on earth and how high does it rise above the sea")],
                          "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def texts(n):
    rng = random.Random(3)
    return [" ".join(f"w{rng.randrange(5000)}" for _ in range(80)) for _ in range(n)]


def test_repeated_rows_and_missing_ids(spark, tmp_path):
    made = texts(40)
    rows = [(i, t, "a" if i % 2 else None) for i, t in enumerate(made[:30])] + [(None, t, "b") for t in made[30:]]
    rows += [(100, made[4] + " end", "a"), (101, None, "a"), (None, "", None)]
    got = corpus_pipeline.run(spark, folder(spark, tmp_path / "once", rows)).collect()
    twice = corpus_pipeline.run(spark, folder(spark, tmp_path / "twice", rows + [r for r in rows if r[0] is not None])).collect()
    ids = [r["doc_id"] for r in got if r["doc_id"] is not None]
    assert len(ids) == len(set(ids)) and 100 not in ids and 101 not in ids and len(ids) > 15
    assert sum(r["doc_id"] is None for r in got) == 10
    assert sorted(map(str, got)) == sorted(map(str, twice))


def test_empty_table(spark, tmp_path):
    assert corpus_pipeline.run(spark, folder(spark, tmp_path / "none", [])).count() == 0
