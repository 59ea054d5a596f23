"""Topic jobs: vocabulary, topic model, document mixtures and influential words."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commentlens import session as S
from commentlens.functions import text as T
from commentlens.operators import models as md
from commentlens.operators import quality, sampling
from commentlens.operators import topics as tp
from commentlens.plans.features import CLEAN_COMMENT_TEXT_SQL, stop_word_list
from commentlens.sources import tables

K_TOPICS = 10
LDA_ITERATIONS = 10
LDA_SEED = 7
VOCAB_SIZE = 1000
MIN_DF = 50


def _stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    return stop_word_list(spark, data_dir)


def cleaned(df: DataFrame, stop: list[str]) -> DataFrame:
    """Rows with non-null comment and their cleaned-text terms."""
    return (df.filter(F.col("comment").isNotNull())
            .withColumn("comment_clean", T.clean_text("comment", stop))
            .withColumn("terms", tp.clean_tokens("comment_clean")))


def count_vectorize_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1,000 most frequent cleaned terms found in at least 50 comments."""
    docs = cleaned(tables.labelled_comments(spark, data_dir), _stop_words(spark, data_dir))
    return tp.vocabulary(docs, "terms", VOCAB_SIZE, MIN_DF)


TOPIC_TERMS_SCHEMA = "topic int, rank int, term string, weight double"


def fit_topic_model(spark: SparkSession, data_dir: str):
    """Fits and saves the topic model and its vocabulary under ``models/topic_model``.

    Returns (model, vocabulary); the model is None when no term reaches the
    minimum document frequency, since there is nothing to model.
    """
    comments = tables.labelled_comments(spark, data_dir)
    docs = cleaned(comments, _stop_words(spark, data_dir))
    root = S.model_path(spark, data_dir, "topic_model")
    tp.vocabulary(docs, "terms", VOCAB_SIZE, MIN_DF).write.mode("overwrite").parquet(f"{root}/vocabulary")
    vocab = spark.read.parquet(f"{root}/vocabulary")
    terms = tp.vocabulary_terms(vocab)
    if not terms:
        S.mark_saved(spark, root)
        return None, vocab
    counted = tp.count_vectorizer(terms, "terms").transform(docs).select("id", "features")
    vectors = md.fit_rows(counted, docs.count()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = tp.fit_lda(vectors, K_TOPICS, LDA_ITERATIONS, LDA_SEED)
    finally:
        vectors.unpersist()
    model.write().overwrite().save(f"{root}/lda")
    S.mark_saved(spark, root)
    return model, vocab


def topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten topics over cleaned comments, each described by its eight heaviest terms."""
    model, vocab = fit_topic_model(spark, data_dir)
    if model is None:
        return spark.createDataFrame([], TOPIC_TERMS_SCHEMA)
    return tp.topic_terms(model, vocab, 8)


def document_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic mixture of every non-null comment row under the saved topic model.

    Without any vocabulary term every comment gets the prior's mean mixture,
    1/k per topic, as a comment without vocabulary terms does.
    """
    root = S.model_path(spark, data_dir, "topic_model")
    if S.is_saved(spark, root):
        vocab = spark.read.parquet(f"{root}/vocabulary")
        terms = tp.vocabulary_terms(vocab)
        model = tp.load_lda(f"{root}/lda") if terms else None
    else:
        model, vocab = fit_topic_model(spark, data_dir)
        terms = tp.vocabulary_terms(vocab)
    docs = cleaned(tables.labelled_comments(spark, data_dir), _stop_words(spark, data_dir))
    if model is None:
        uniform = F.array_repeat(F.lit(1.0 / K_TOPICS), K_TOPICS)
        return docs.select("id", F.posexplode(uniform).alias("topic", "weight")).select(
            "id", F.col("topic").cast("int").alias("topic"), "weight")
    vectors = tp.count_vectorizer(terms, "terms").transform(docs)
    return tp.document_topics(model, vectors, "id", K_TOPICS)


def influential_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 terms a logistic model (L2 0.1) on vocabulary term counts weighs most
    toward each class, fitted on the training side of the 80/20 id split."""
    comments = tables.labelled_comments(spark, data_dir)
    stop = _stop_words(spark, data_dir)
    vocab = tp.vocabulary(cleaned(comments, stop), "terms", VOCAB_SIZE, MIN_DF)
    terms = tp.vocabulary_terms(vocab)
    if not terms:
        return spark.createDataFrame([], "direction string, rank int, term string, coefficient double")
    train = (quality.clean_comments(comments)
             .filter(sampling.split_side("id", (0.8, 0.2), 22) == "train"))
    vectors = tp.count_vectorizer(terms, "terms").transform(cleaned(train, stop))
    model = md.logistic_regression(0.1).fit(vectors)
    coefs = model.coefficients.toArray().tolist()
    table = spark.createDataFrame([(i, float(c)) for i, c in enumerate(coefs)], "term_index int, coefficient double")
    named = table.join(F.broadcast(spark.createDataFrame(list(enumerate(terms)), "term_index int, term string")),
                       "term_index")
    directed = (named.filter(F.col("coefficient") != 0)
                .withColumn("direction", F.when(F.col("coefficient") > 0, "toward_1").otherwise("toward_0")))
    w = Window.partitionBy("direction").orderBy(F.desc(F.abs("coefficient")), F.asc("term"))
    return (directed.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= 20)
            .select("direction", F.col("rank").cast("int"), "term", "coefficient"))


def _vocabulary_sql() -> str:
    return f"""
WITH c AS ({CLEAN_COMMENT_TEXT_SQL}),
t AS (SELECT row_number() OVER () AS rid,
             string_split(lower(replace(comment_clean, chr(304), 'i' || chr(775))), ' ') AS terms
      FROM c WHERE comment IS NOT NULL),
o AS (SELECT rid, unnest(terms) AS term FROM t),
pt AS (SELECT term, count(*) AS total_count, count(DISTINCT rid) AS doc_freq FROM o GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY total_count DESC, term) - 1 AS INTEGER) AS term_index, term,
       total_count, doc_freq
FROM pt WHERE doc_freq >= {MIN_DF} ORDER BY total_count DESC, term LIMIT {VOCAB_SIZE}
"""


COUNT_VECTORIZE_VOCABULARY_SQL = _vocabulary_sql()
