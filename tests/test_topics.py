"""Topic model invariants and influential-word directions."""

from __future__ import annotations

from pyspark.sql import functions as F

from commentlens.plans import topics


def test_topic_terms_and_mixtures(spark, sf_dir):
    terms = topics.topic_model(spark, sf_dir).collect()
    by_topic = {}
    for r in terms:
        by_topic.setdefault(r["topic"], []).append(r)
    assert sorted(by_topic) == list(range(10))
    for rows in by_topic.values():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, 9))
        weights = [r["weight"] for r in rows]
        assert all(0 < w <= 1 for w in weights) and weights == sorted(weights, reverse=True)
    mix = topics.document_topics(spark, sf_dir)
    sums = mix.groupBy("id").agg(F.sum("weight").alias("s"), F.count(F.lit(1)).alias("n"))
    non_null = (spark.read.parquet(f"{sf_dir}/labelled_comments.parquet")
                .filter(F.col("comment").isNotNull()))
    assert mix.count() == 10 * non_null.count()
    copies = non_null.groupBy("id").count().withColumnRenamed("count", "c")
    checked = sums.join(copies, "id").withColumn("per_copy", F.col("s") / F.col("c"))
    assert checked.filter(F.abs(F.col("per_copy") - 1) > 1e-6).count() == 0
    distinct_mixtures = mix.groupBy("id", "topic").agg(F.countDistinct("weight").alias("k"))
    assert distinct_mixtures.filter("k > 1").count() == 0


def test_influential_word_signs(spark, sf_dir):
    rows = topics.influential_words(spark, sf_dir).collect()
    assert rows
    for r in rows:
        assert (r["coefficient"] > 0) == (r["direction"] == "toward_1")
    for d in ("toward_0", "toward_1"):
        ranks = sorted(r["rank"] for r in rows if r["direction"] == d)
        assert ranks == list(range(1, len(ranks) + 1)) and len(ranks) <= 20
