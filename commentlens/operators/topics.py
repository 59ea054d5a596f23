"""Topic-model vocabulary, latent Dirichlet allocation and topic descriptions."""

from __future__ import annotations

from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commentlens.functions.text import whitespace_tokens
from commentlens.functions.vectors import vector_parts

MAX_VOCABULARY = 262_144


def vocabulary(docs: DataFrame, tokens: str, vocab_size: int = 1000, min_df: int = 50) -> DataFrame:
    """(term_index, term, total_count, doc_freq): the ``vocab_size`` most frequent terms
    found in at least ``min_df`` rows, ties by term, index 0 the most frequent.

    Each row is tagged with a per-partition id (no shuffle), so occurrences are
    first summed within the row by the map-side combiner and only the
    (row, term) pairs travel to the per-term aggregation.
    """
    tagged = docs.select(F.monotonically_increasing_id().alias("_row"), tokens)
    per_row = (tagged.select("_row", F.explode(tokens).alias("term"))
               .groupBy("_row", "term").agg(F.count(F.lit(1)).alias("_c")))
    per_term = per_row.groupBy("term").agg(F.sum("_c").alias("total_count"), F.count(F.lit(1)).alias("doc_freq"))
    top = (per_term.filter(F.col("doc_freq") >= min_df)
           .orderBy(F.desc("total_count"), F.asc("term")).limit(vocab_size))
    w = Window.orderBy(F.desc("total_count"), F.asc("term"))
    return top.select((F.row_number().over(w) - 1).cast("int").alias("term_index"), "term",
                      F.col("total_count").cast("bigint").alias("total_count"),
                      F.col("doc_freq").cast("bigint").alias("doc_freq"))


def vocabulary_terms(vocab: DataFrame) -> list[str]:
    """The terms in index order; the vocabulary is capped at ``vocab_size`` rows."""
    rows = vocab.orderBy("term_index").select("term").collect()
    if len(rows) > MAX_VOCABULARY:
        raise ValueError("vocabulary too large to embed in a model")
    return [r["term"] for r in rows]


def count_vectorizer(terms: list[str], tokens: str, out: str = "features") -> CountVectorizerModel:
    return CountVectorizerModel.from_vocabulary(terms, inputCol=tokens, outputCol=out)


def clean_tokens(col: str = "comment_clean") -> F.Column:
    """Terms of cleaned text: lower-cased and split at each whitespace character."""
    return whitespace_tokens(col)


def fit_lda(docs: DataFrame, k: int = 10, max_iter: int = 10, seed: int = 7, features: str = "features"):
    return LDA(k=k, maxIter=max_iter, seed=seed, optimizer="online", featuresCol=features).fit(docs)


def topic_terms(model, vocab: DataFrame, n: int = 8) -> DataFrame:
    """(topic, rank, term, weight): the n heaviest terms of each topic."""
    described = model.describeTopics(n)
    pairs = described.select("topic", F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("_r", "_p"))
    terms = F.broadcast(vocab.select(F.col("term_index").alias("_i"), "term"))
    return (pairs.join(terms, pairs["_p.termIndices"] == terms["_i"])
            .select(F.col("topic").cast("int").alias("topic"), (F.col("_r") + 1).cast("int").alias("rank"),
                    "term", F.col("_p.termWeights").alias("weight")))


def document_topics(model, docs: DataFrame, key: str, k: int) -> DataFrame:
    """(key, topic, weight) for every document; a document with no vocabulary term
    gets the prior's mean mixture, 1/k for every topic. Computed within each row."""
    mixed = model.transform(docs).select(key, vector_parts("topicDistribution").alias("_v"))
    total = F.aggregate("_v.values", F.lit(0.0), lambda acc, x: acc + x)
    weights = F.when(total > 0, F.col("_v.values")).otherwise(F.array_repeat(F.lit(1.0 / k), k))
    return mixed.select(key, F.posexplode(weights).alias("topic", "weight")).select(
        key, F.col("topic").cast("int").alias("topic"), "weight")


def load_lda(path: str) -> LocalLDAModel:
    return LocalLDAModel.load(path)
