"""Classifiers, training on one side of a split and validating on the other.

Training features are persisted once before an iterative fit and released
afterwards, so L-BFGS, tree and network iterations re-read cached vectors
instead of re-tokenizing text on every pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression, NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlens.operators import evaluation as ev
from commentlens.operators.forests import SparseForest
from commentlens.operators.networks import SparsePerceptron


def logistic_regression(reg_param: float = 0.0, elastic_net: float = 0.0, max_iter: int = 100,
                        features: str = "features", prefix: str = "", standardize: bool = True) -> LogisticRegression:
    """With ``standardize``, the penalty weighs every feature alike; without, rare terms are held back more."""
    return LogisticRegression(featuresCol=features, standardization=standardize, labelCol="label", maxIter=max_iter, regParam=reg_param,
                              elasticNetParam=elastic_net, threshold=0.5,
                              predictionCol=f"{prefix}prediction", probabilityCol=f"{prefix}probability",
                              rawPredictionCol=f"{prefix}rawPrediction")


def stopped_logistic_regression(input_width: int, max_iter: int = 10, features: str = "features", prefix: str = "") -> SparsePerceptron:
    """Unregularised logistic regression that stops before it knows its training rows by heart.

    Over many rare terms that happens soon. Each of the at most ``max_iter`` passes over the
    rows takes many small steps, so a few of them do, where a solver that steps once a pass
    needs hundreds.
    """
    return SparsePerceptron(featuresCol=features, labelCol="label", layers=[input_width, 2], maxIter=max_iter, refit=True,
                            predictionCol=f"{prefix}prediction", probabilityCol=f"{prefix}probability")


def random_forest(seed: int = 2024, num_trees: int = 20, max_depth: int = 5, max_bins: int = 32,
                  features: str = "features", prefix: str = "") -> SparseForest:
    return SparseForest(featuresCol=features, labelCol="label", numTrees=num_trees,
                        maxDepth=max_depth, maxBins=max_bins, seed=seed,
                        predictionCol=f"{prefix}prediction", probabilityCol=f"{prefix}probability",
                        rawPredictionCol=f"{prefix}rawPrediction")


def naive_bayes(smoothing: float = 1.0, features: str = "features", prefix: str = "") -> NaiveBayes:
    return NaiveBayes(featuresCol=features, labelCol="label", smoothing=smoothing, modelType="multinomial",
                      predictionCol=f"{prefix}prediction", probabilityCol=f"{prefix}probability",
                      rawPredictionCol=f"{prefix}rawPrediction")


def multilayer_perceptron(input_width: int, hidden: Sequence[int] = (128, 64), max_iter: int = 100,
                          block_size: int = 128, seed: int = 1234,
                          features: str = "features") -> SparsePerceptron:
    return SparsePerceptron(featuresCol=features, labelCol="label", layers=[input_width, *hidden, 2],
                            maxIter=max_iter, blockSize=block_size, seed=seed)


def linear_svm(reg_param: float = 0.1, max_iter: int = 100, features: str = "features") -> LinearSVC:
    return LinearSVC(featuresCol=features, labelCol="label", regParam=reg_param, maxIter=max_iter)


def class_one_score(col: str = "probability") -> F.Column:
    """Component 1 of a probability or raw-prediction vector."""
    return vector_to_array(F.col(col))[1]


def feature_width(df: DataFrame, col: str = "features") -> int:
    """Vector width from column metadata (set by VectorAssembler), else from one row."""
    meta = df.schema[col].metadata.get("ml_attr", {})
    if "num_attrs" in meta:
        return int(meta["num_attrs"])
    return int(df.select(F.size(vector_to_array(F.col(col)))).first()[0])


@dataclass
class TrainedRun:
    model: PipelineModel
    predictions: DataFrame
    n_train: int
    n_validation: int


#: Fits read their rows in at least FIT_PARTITIONS partitions of at most about ROWS_PER_PARTITION
#: rows. Both follow from the table alone, so a model does not depend on the cluster's size. Above five,
#: each iteration of a linear model needs a second stage, which costs small tables more than it gains.
FIT_PARTITIONS, ROWS_PER_PARTITION = 5, 100_000


def fit_rows(vectors: DataFrame, n_rows: int, key: str = "id") -> DataFrame:
    """Feature rows dealt and ordered by ``key``, so each fit sees them alike whatever their source's partitions."""
    partitions = max(FIT_PARTITIONS, -(-n_rows // ROWS_PER_PARTITION))
    return vectors.repartition(partitions, key).sortWithinPartitions(key)


def fit_and_score(train: DataFrame, validation: DataFrame, features: Pipeline, classifier_for,
                  score_col: str = "probability") -> TrainedRun:
    """Fits feature stages and a classifier on ``train`` and scores ``validation``.

    ``classifier_for`` receives the fitted training features (to read the input
    width, for instance) and returns an unfitted estimator.
    """
    n_train = train.count()
    feature_model = features.fit(train)
    vectors = feature_model.transform(train).select("id", "label", "features")
    train_features = fit_rows(vectors, n_train).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = classifier_for(train_features).fit(train_features)
    finally:
        train_features.unpersist()
    model = PipelineModel(stages=[*feature_model.stages, fitted])
    scored = model.transform(validation)
    predictions = scored.select("id", "label", class_one_score(score_col).alias("probability"),
                                F.col("prediction").cast("double").alias("prediction"))
    n_validation = validation.count()
    return TrainedRun(model, predictions, n_train, n_validation)


def validation_metrics(run: TrainedRun) -> DataFrame:
    """One row: training and validation sizes, accuracy, precision, recall, F1, ROC AUC."""
    m = ev.binary_metrics(run.predictions)
    return m.select(F.lit(run.n_train).cast("bigint").alias("n_train"),
                    F.lit(run.n_validation).cast("bigint").alias("n_validation"),
                    "accuracy", "precision", "recall", "f1", "roc_auc")
