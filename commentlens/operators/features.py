"""Feature engineering: categories, tokens, hashed term counts, TF-IDF, scaling.

Fitted state (category index, inverse document frequencies, deviations) lives
in ``pyspark.ml`` stages, so a :class:`~pyspark.ml.PipelineModel` fitted on
training rows is saved once and applied unchanged to held-out and newly
delivered comments. Fitting only ever touches training rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import (IDF, HashingTF, OneHotEncoder, RegexTokenizer, SQLTransformer,
                                StandardScaler, Tokenizer, VectorAssembler)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlens.functions import text as T
from commentlens.functions.vectors import explode_vector, vector_parts
from commentlens.operators.categories import CategoryPositions
from commentlens.operators.explore import attach_group_count
from commentlens.session import fresh_output_path

NUMERIC_COLUMNS = ["score", "month", "day_of_week", "hour", "word_count", "total_punctuation"]
FEATURE_SETS = ("comment", "numeric", "text", "text_category", "all")
#: A term is common if it has more than one in this many of all (key, term) pairs, so there are never more common terms.
MAX_COMMON_TERMS = 100_000


# ---------------------------------------------------------------- categories

def collapse_rare(df: DataFrame, col: str, min_count: int = 2, other: str = "other",
                  keep: Sequence[str] | None = None, out: str | None = None) -> DataFrame:
    """Replaces categories with fewer than ``min_count`` rows by ``other``; null stays null."""
    out = out or f"{col}_collapsed"
    sized = attach_group_count(df, col, "_n", keep=keep)
    return sized.withColumn(out, F.when(F.col(col).isNull(), F.lit(None).cast("string"))
                            .when(F.col("_n") < min_count, F.lit(other))
                            .otherwise(F.col(col))).drop("_n")


def one_hot_stages(col: str, out: str, min_count: int = 1) -> list:
    """Category positions and their one-hot vector.

    Unseen values and null get the extra position after all others, which
    ``dropLast`` removes, so those rows get an all-zero vector.
    """
    position = f"{col}_position"
    return [CategoryPositions(inputCol=col, outputCol=position, minCount=min_count),
            OneHotEncoder(inputCols=[position], outputCols=[out], dropLast=True, handleInvalid="error")]


# ---------------------------------------------------------------- text

def text_tf_idf_stages(col: str, prefix: str, num_features: int = 8192,
                       tokenizer: str = "whitespace") -> list:
    """Tokenize, hash term counts into ``num_features`` buckets, weight by IDF.

    IDF weights are ln((N + 1) / (df + 1)) over the fitting rows, not normalised.
    """
    tokens, tf, out = f"{prefix}_tokens", f"{prefix}_tf", f"features_{prefix}"
    if tokenizer == "whitespace":
        tok = Tokenizer(inputCol=col, outputCol=tokens)
    else:
        tok = RegexTokenizer(inputCol=col, outputCol=tokens, pattern=r"\W", toLowercase=True,
                             minTokenLength=1)
    return [tok, HashingTF(inputCol=tokens, outputCol=tf, numFeatures=num_features),
            IDF(inputCol=tf, outputCol=out)]


def hashed_term_counts(df: DataFrame, key: str, col: str, num_features: int = 8192) -> DataFrame:
    """(key, bucket, n): whitespace tokens counted per hash bucket.

    Buckets are those of ``HashingTF`` (32-bit MurmurHash3 of the UTF-8 token,
    seed 42, non-negative modulo), so they agree with the model features.
    """
    tokens = df.select(key, T.whitespace_tokens(col).alias("_tokens"))
    hashed = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_features).transform(tokens)
    return (explode_vector(hashed, "_tf", [key], "bucket", "n")
            .select(key, "bucket", F.col("n").cast("int").alias("n")))


def term_frequencies(df: DataFrame, key: str, tokens: str) -> DataFrame:
    """(key, term, tf) from a token-array column."""
    # A plain explode makes Spark filter out empty arrays first, for which it splits every text again.
    return (df.select(key, F.posexplode_outer(tokens).alias("_place", "term")).filter("_place IS NOT NULL")
            .groupBy(key, "term").agg(F.count(F.lit(1)).cast("int").alias("tf")))


def tf_idf_weights(df: DataFrame, key: str, col: str) -> DataFrame:
    """(key, term, tf, idf, tfidf) of whitespace tokens, one row per key and term.

    N is the number of keys with non-null text and doc_freq the keys whose
    tokens include the term; idf = ln((N + 1) / (doc_freq + 1)).

    The term frequencies are written once to shared storage. Most of them belong to
    few common terms, whose idf is broadcast; only those of rarer terms are shuffled.
    """
    # The null token that ends every text counts the texts.
    tokens = F.array_append(T.whitespace_tokens(col), F.lit(None))
    docs = df.filter(F.col(col).isNotNull()).select(key, tokens.alias("_tokens"))
    counted = term_frequencies(docs, key, "_tokens")
    path = fresh_output_path(df.sparkSession, "term_frequencies")
    counted.write.parquet(path)
    written = df.sparkSession.read.schema(counted.schema).parquet(path)
    n_docs = written.filter("term IS NULL").agg(F.sum("tf")).first()[0] or 0
    tf = written.filter("term IS NOT NULL")

    idf = F.log(F.lit(float(n_docs + 1)) / (F.col("_df") + 1))
    doc_freq = tf.groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
    is_common = F.col("_df") * MAX_COMMON_TERMS > tf.count()
    common = F.broadcast(doc_freq.filter(is_common))
    rarer = tf.join(common, "term", "left_anti").join(doc_freq.filter(~is_common), "term")
    return (tf.join(common, "term").unionByName(rarer)
            .select(key, "term", "tf", idf.alias("idf"))
            .withColumn("tfidf", F.col("tf") * F.col("idf")))


# ---------------------------------------------------------------- numbers

def sample_deviations(df: DataFrame, cols: Sequence[str]) -> dict[str, float]:
    row = df.agg(*[F.stddev_samp(F.col(c).cast("double")).alias(c) for c in cols]).collect()[0]
    return {c: row[c] for c in cols}


def scale_columns(df: DataFrame, cols: Sequence[str], key: str = "id") -> DataFrame:
    """Each column divided by its sample standard deviation (0 when that is 0 or undefined)."""
    sd = sample_deviations(df, cols)
    scaled = [(F.col(c).cast("double") / F.lit(sd[c])).alias(f"scaled_{c}") if sd[c]
              else F.lit(0.0).alias(f"scaled_{c}") for c in cols]
    return df.select(key, *scaled)


def shift_to_nonnegative(mins: dict[str, float], cols: Sequence[str]) -> SQLTransformer:
    """A stage subtracting fitted minima and clamping at 0, so counts stay non-negative."""
    exprs = ", ".join(f"greatest(CAST({c} AS DOUBLE) - ({float(mins[c] or 0.0)!r}), 0.0) AS {c}_shifted"
                      for c in cols)
    return SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__")


def column_minima(df: DataFrame, cols: Sequence[str]) -> dict[str, float]:
    row = df.agg(*[F.min(F.col(c).cast("double")).alias(c) for c in cols]).collect()[0]
    return {c: row[c] for c in cols}


# ---------------------------------------------------------------- pipelines

def feature_pipeline(feature_set: str = "all", num_features: int = 8192, tokenizer: str = "whitespace",
                     numeric_inputs: Sequence[str] = NUMERIC_COLUMNS, scale: bool = True,
                     pre_stages: Sequence[Transformer] = (), min_category_rows: int = 1) -> Pipeline:
    """Stages from clean comment rows to a ``features`` vector.

    Feature sets, in vector order: ``comment`` (comment TF-IDF), ``numeric``
    (scaled numeric inputs), ``text`` (comment and parent TF-IDF),
    ``text_category`` (text plus one-hot community) and ``all`` (text, one-hot
    community and scaled numeric inputs). Communities with fewer than
    ``min_category_rows`` fitting rows share one position.
    """
    if feature_set not in FEATURE_SETS:
        raise ValueError(f"unknown feature set {feature_set!r}")
    stages: list = list(pre_stages)
    blocks: list[str] = []
    if feature_set in ("comment", "text", "text_category", "all"):
        stages += text_tf_idf_stages("comment", "comment", num_features, tokenizer)
        blocks.append("features_comment")
    if feature_set in ("text", "text_category", "all"):
        stages += text_tf_idf_stages("parent_comment", "parent_comment", num_features, tokenizer)
        blocks.append("features_parent_comment")
    if feature_set in ("text_category", "all"):
        stages += one_hot_stages("subreddit", "subreddit_vec", min_category_rows)
        blocks.append("subreddit_vec")
    if feature_set in ("numeric", "all"):
        stages.append(VectorAssembler(inputCols=list(numeric_inputs), outputCol="numeric_raw",
                                      handleInvalid="keep"))
        if scale:
            stages.append(StandardScaler(inputCol="numeric_raw", outputCol="scaled_numeric_features",
                                         withMean=False, withStd=True))
            blocks.append("scaled_numeric_features")
        else:
            blocks.append("numeric_raw")
    stages.append(VectorAssembler(inputCols=blocks, outputCol="features"))
    return Pipeline(stages=stages)


def flatten_features(df: DataFrame, keep: Sequence[str], vec: str = "features") -> DataFrame:
    """Vector column as (size, indices, values) arrays, kept sparse."""
    parts = vector_parts(vec)
    return df.select(*keep, parts["size"].alias("size"), parts["indices"].alias("indices"),
                     parts["values"].alias("values"))


def load_pipeline(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def naive_bayes_parameters(df: DataFrame, key: str, label: str, col: str) -> DataFrame:
    """Class priors and smoothed per-term log likelihoods of multinomial naive Bayes.

    One row per class in {0, 1} and per term seen in either class. Counts come
    from one aggregation over (class, term); the per-class totals form a
    two-row table, and the (class, term) grid is made by unfolding each term
    into its two classes rather than by a cross join.
    """
    docs = df.select(key, F.col(label).alias("_c"), T.whitespace_tokens(col).alias("_tokens"))
    counts = (docs.select("_c", F.explode("_tokens").alias("term"))
              .groupBy("_c", "term").agg(F.count(F.lit(1)).alias("_count")))
    per_class = (docs.groupBy("_c").agg(F.count(F.lit(1)).alias("_n_c"),
                                        F.sum(F.size("_tokens")).alias("_total_c")))
    n_docs = docs.count()
    n_terms = counts.select("term").distinct().count()
    grid = (counts.select("term").distinct()
            .select("term", F.explode(F.array(F.lit(0), F.lit(1))).alias("_c")))
    classes = (F.broadcast(per_class.unionByName(
        docs.sparkSession.createDataFrame([(0, 0, 0), (1, 0, 0)], "_c int, _n_c long, _total_c long"))
        .groupBy("_c").agg(F.sum("_n_c").alias("_n_c"), F.sum("_total_c").alias("_total_c"))))
    return (grid.join(counts, ["_c", "term"], "left").join(classes, "_c")
            .select(F.col("_c").cast("int").alias(label), "term",
                    F.log((F.col("_n_c") + 1.0) / F.lit(n_docs + 2.0)).alias("log_prior"),
                    F.log((F.coalesce(F.col("_count"), F.lit(0)) + 1.0) /
                          (F.col("_total_c") + F.lit(float(n_terms)))).alias("log_likelihood")))
