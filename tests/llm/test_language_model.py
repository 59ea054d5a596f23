"""Held-out texts of the target's kind score lower than others."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from commentlens.llm import language_model


def test_tells_held_out_texts_apart(spark):
    rng = random.Random(4)
    sea, farm, both = "wave sail harbour tide anchor".split(), "plough barn hay tractor seed".split(), "the of and in a".split()
    text = lambda words: " ".join(rng.choice(words + both) for _ in range(60))
    rows = [(i, text(sea if i % 2 else farm), i % 2 == 1 and i < 200) for i in range(300)] + [(900, None, False), (901, " ", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, good boolean").withColumn("n_words", F.lit(0)).repartition(3)
    got = {r["doc_id"]: r for r in language_model.cross_entropy_difference(df, F.col("good"), training=df.filter("doc_id < 200")).collect()}
    held_out = range(200, 300)
    assert sum((got[i]["difference"] < 0) == (i % 2 == 1) for i in held_out) >= 98
    assert got[900]["difference"] is None and got[901]["n_words"] == 0 and got[5]["n_words"] == 60


def test_every_word_and_pair_has_its_own_counts(spark, monkeypatch):
    monkeypatch.setattr(language_model, "GATHER", 30_000)
    texts = [" ".join(f"w{(i * 977 + k * k) % 150_000}" for k in range(400)) + " the end" for i in range(600)]
    rows = [(i, text, i % 3 == 0) for i, text in enumerate(texts)]
    got = {r["doc_id"]: r for r in language_model.cross_entropy_difference(
        spark.createDataFrame(rows, "doc_id long, text string, good boolean").repartition(3), F.col("good"), share=1.0).collect()}
    assert len(got) == len(rows)
    vocabulary = len({w for text in texts for w in text.split()})
    for column, chosen in (("background_loss", range(600)), ("target_loss", range(0, 600, 3))):
        for i in (0, 1, 299):
            words, contexts, pairs = Counter(), Counter(), Counter()
            for text in (texts[k] for k in chosen if k != i):  # the model has not seen the text itself
                run = ["", *text.split()]
                words.update(run[1:])
                contexts.update(run[:-1])
                pairs.update(zip(run, run[1:]))
            run = ["", *texts[i].split()]
            alone = {w: (words[w] + 1) / (words.total() + vocabulary + 1) for w in run}
            want = [-math.log((pairs[a, b] + 20 * alone[b]) / (contexts[a] + 20)) for a, b in zip(run, run[1:])]
            assert got[i][column] == pytest.approx(sum(want) / len(want), abs=1e-9)


def test_chosen_at_random_scores_like_the_rest(spark):
    rng = random.Random(8)
    word = lambda: f"w{int(rng.paretovariate(0.6)) % 50_000}"
    rows = [(i, " ".join(word() for _ in range(150)), rng.random() < 0.2) for i in range(1500)]
    df = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    scores = language_model.cross_entropy_difference(df, F.col("good")).join(df.select("doc_id", "good"), "doc_id")
    mean = {r["good"]: r["m"] for r in scores.groupBy("good").agg(F.avg("difference").alias("m")).collect()}
    assert abs(mean[True] - mean[False]) < 0.03 and abs(mean[False]) < 0.1


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert language_model.cross_entropy_difference(df, F.lit(True)).count() == 0
