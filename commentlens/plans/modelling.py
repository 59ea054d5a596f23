"""Training, tuning and scoring jobs over the labelled comment extract.

Every job splits the clean rows 80/20 by a hash of the comment id (copies of a
row stay together, the same for any partitioning), fits all feature stages on
the training side only, and writes its validation predictions to the output
folder before computing metrics over them, which cuts the lineage back to the
text features.
"""

from __future__ import annotations

import logging
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens import session as S
from commentlens.operators import evaluation as ev
from commentlens.operators import features as fx
from commentlens.operators import models as md
from commentlens.operators import quality, sampling
from commentlens.operators.networks import SparsePerceptron
from commentlens.sources import tables

log = logging.getLogger(__name__)

SPLIT_SEED = 22
FOLD_SEED = 22
FOREST_SEED = 2024
SHIFTED_NUMERIC = [f"{c}_shifted" for c in fx.NUMERIC_COLUMNS]


def clean_rows_with_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean modelling rows with their split side (train or validation)."""
    clean = quality.clean_comments(tables.labelled_comments(spark, data_dir))
    return clean.withColumn("side", sampling.split_side("id", (0.8, 0.2), SPLIT_SEED))


def _sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = clean_rows_with_side(spark, data_dir)
    return rows.filter(F.col("side") == "train"), rows.filter(F.col("side") == "validation")


@contextmanager
def _persisted_sides(spark: SparkSession, data_dir: str):
    """Training and validation rows, cleaned once and kept while a job fits its stages.

    Feature stages (two IDF fits, the category index, the scaler) and the
    model each pass over the training rows; keeping the cleaned rows avoids
    re-reading and re-cleaning the raw table for every pass. Released when the
    job has written what it returns.
    """
    rows = clean_rows_with_side(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows.filter(F.col("side") == "train"), rows.filter(F.col("side") == "validation")
    finally:
        rows.unpersist()


def _materialize(spark: SparkSession, df: DataFrame, kind: str, name: str) -> DataFrame:
    """Writes a result to a new folder under the output root and reads it back."""
    path = S.fresh_output_path(spark, kind, name)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def _save(spark: SparkSession, model: PipelineModel, name: str, data_dir: str) -> str:
    path = S.model_path(spark, data_dir, name)
    model.write().overwrite().save(path)
    S.mark_saved(spark, path)
    return path


def _run(spark: SparkSession, data_dir: str, name: str, features: Pipeline, classifier_for,
         score_col: str = "probability", save: bool = False) -> DataFrame:
    with _persisted_sides(spark, data_dir) as (train, validation):
        run = md.fit_and_score(train, validation, features, classifier_for, score_col)
        if save:
            _save(spark, run.model, name, data_dir)
        run.predictions = _materialize(spark, run.predictions, "predictions", name)
    return md.validation_metrics(run)


def _stopped_logistic(feats: DataFrame) -> SparsePerceptron:
    return md.stopped_logistic_regression(md.feature_width(feats))


def train_validate_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unregularised logistic regression on all features; validation metrics.

    Saves the fitted feature stages and model under ``models/train_validate_logistic``.
    """
    return _run(spark, data_dir, "train_validate_logistic", fx.feature_pipeline("all"),
                _stopped_logistic, save=True)


def train_validate_logistic_author_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logistic job on all features with an 80/20 split by author instead of by id.

    No author has rows on both sides (a missing author falls back to the id),
    so the gap to :func:`train_validate_logistic` shows how much the random
    split profits from authors' habits.
    """
    clean = quality.clean_comments(tables.labelled_comments(spark, data_dir), extra=["author"])
    group = F.coalesce(F.col("author"), F.concat(F.lit("id:"), F.col("id").cast("string")))
    rows = clean.withColumn("side", sampling.split_side(group, (0.8, 0.2), SPLIT_SEED)).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        train, validation = rows.filter(F.col("side") == "train"), rows.filter(F.col("side") == "validation")
        run = md.fit_and_score(train, validation, fx.feature_pipeline("all"), _stopped_logistic)
        run.predictions = _materialize(spark, run.predictions, "predictions", "train_validate_logistic_author_split")
    finally:
        rows.unpersist()
    return md.validation_metrics(run)


def train_validate_logistic_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unregularised logistic regression on comment and parent TF-IDF only."""
    return _run(spark, data_dir, "train_validate_logistic_text", fx.feature_pipeline("text"),
                _stopped_logistic)


def train_validate_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest (20 Gini trees, depth 5, 32 bins) on all features."""
    return _run(spark, data_dir, "train_validate_random_forest", fx.feature_pipeline("all"),
                lambda _: md.random_forest(FOREST_SEED))


def _nonnegative_pipeline(train: DataFrame) -> Pipeline:
    """All features with each numeric input shifted by its training minimum and clamped at 0."""
    shift = fx.shift_to_nonnegative(fx.column_minima(train, fx.NUMERIC_COLUMNS), fx.NUMERIC_COLUMNS)
    return fx.feature_pipeline("all", numeric_inputs=SHIFTED_NUMERIC, pre_stages=[shift])


def train_validate_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes (smoothing 1) on non-negative all features, with a confusion matrix."""
    with _persisted_sides(spark, data_dir) as (train, validation):
        run = md.fit_and_score(train, validation, _nonnegative_pipeline(train), lambda _: md.naive_bayes(1.0))
        preds = _materialize(spark, run.predictions, "predictions", "train_validate_naive_bayes")
    m = ev.binary_metrics(preds)
    return m.select("tp", "fp", "tn", "fn", "accuracy", "precision", "recall", "f1")


def train_validate_perceptron(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed-forward network (hidden 128 and 64) on all features; input width from the data."""
    return _run(spark, data_dir, "train_validate_perceptron", fx.feature_pipeline("all"),
                lambda feats: md.multilayer_perceptron(md.feature_width(feats)))


def train_validate_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear hinge-loss classifier (L2 0.1); ROC AUC from the raw margin."""
    return _run(spark, data_dir, "train_validate_linear_svm", fx.feature_pipeline("all"),
                lambda _: md.linear_svm(0.1), score_col="rawPrediction")


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation metrics of three classifiers on four feature sets, to see which features earn their cost.

    All fits share one split. In ``all``, communities with one training row share a position.
    """
    classifiers = {"logistic": _stopped_logistic, "forest": lambda _: md.random_forest(FOREST_SEED),
                   "bayes": lambda _: md.naive_bayes(1.0)}
    results = []
    with _persisted_sides(spark, data_dir) as (train, validation):
        shift = fx.shift_to_nonnegative(fx.column_minima(train, fx.NUMERIC_COLUMNS), fx.NUMERIC_COLUMNS)
        for feature_set in ("comment", "numeric", "text", "all"):
            fitted = fx.feature_pipeline(feature_set, min_category_rows=2).fit(train)
            for name, classifier in classifiers.items():
                features = Pipeline(stages=[fitted])  # fitted stages are not fitted again
                if name == "bayes" and feature_set in ("numeric", "all"):
                    features = fx.feature_pipeline(feature_set, min_category_rows=2, numeric_inputs=SHIFTED_NUMERIC, pre_stages=[shift])
                run = md.fit_and_score(train, validation, features, classifier)
                run.predictions = _materialize(spark, run.predictions, "predictions", f"{name}_{feature_set}")
                results.append(md.validation_metrics(run).select(
                    F.lit(name).alias("classifier"), F.lit(feature_set).alias("feature_set"), "*"))
    return reduce(DataFrame.unionByName, results)


def voting_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic, forest and naive Bayes on all features, combined by majority vote.

    The three models are stages of one pipeline writing distinct output
    columns, so validation rows are scored in one pass without joins.
    """
    with _persisted_sides(spark, data_dir) as (train, validation):
        shift = fx.shift_to_nonnegative(fx.column_minima(train, fx.NUMERIC_COLUMNS), fx.NUMERIC_COLUMNS)
        base = fx.feature_pipeline("all").getStages()
        extra = [shift,
                 VectorAssembler(inputCols=SHIFTED_NUMERIC, outputCol="numeric_shifted_raw"),
                 StandardScaler(inputCol="numeric_shifted_raw", outputCol="scaled_numeric_shifted",
                                withMean=False, withStd=True),
                 VectorAssembler(inputCols=["features_comment", "features_parent_comment", "subreddit_vec",
                                            "scaled_numeric_shifted"], outputCol="features_nonnegative")]
        feature_model = Pipeline(stages=[*base, *extra]).fit(train)
        vectors = feature_model.transform(train).select("id", "label", "features", "features_nonnegative")
        feats = md.fit_rows(vectors, train.count()).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            lr = md.stopped_logistic_regression(md.feature_width(feats), prefix="lr_").fit(feats)
            rf = md.random_forest(FOREST_SEED, prefix="rf_").fit(feats)
            nb = md.naive_bayes(1.0, features="features_nonnegative", prefix="nb_").fit(feats)
        finally:
            feats.unpersist()
        model = PipelineModel(stages=[*feature_model.stages, lr, rf, nb])
        votes = (model.transform(validation)
                 .select("id", "label", "lr_prediction", "rf_prediction", "nb_prediction")
                 .withColumn("final_prediction", ev.majority_vote(["lr_prediction", "rf_prediction",
                                                                   "nb_prediction"])))
        out = _materialize(spark, votes, "predictions", "voting_ensemble")
    acc = ev.accuracy(out.withColumnRenamed("final_prediction", "prediction").withColumn("g", F.lit(1)), ["g"])
    log.info("ensemble validation accuracy: %s", acc.first()["accuracy"])
    return out


def tune_logistic_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validated ROC AUC over regParam {0.01, 0.1, 1} x elasticNet {0, 0.5, 1}.

    Folds come from a hash of the id, so they are reproducible and keep
    copies of a row together. The winner (greatest mean AUC; ties to the smaller
    regParam, then elasticNet) is refitted on the whole training side and
    scored on the validation side.
    """
    with _persisted_sides(spark, data_dir) as (train, validation):
        feature_model = fx.feature_pipeline("all").fit(train)
        folded = train.withColumn("fold", sampling.fold_index("id", 5, FOLD_SEED))
        feats = md.fit_rows(feature_model.transform(folded).select("id", "label", "features", "fold"),
                            train.count()).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            lr = md.logistic_regression()
            regs, nets = [0.01, 0.1, 1.0], [0.0, 0.5, 1.0]
            grid = ParamGridBuilder().addGrid(lr.regParam, regs).addGrid(lr.elasticNetParam, nets).build()
            evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                                      metricName="areaUnderROC", numBins=0)
            cv = CrossValidator(estimator=lr, estimatorParamMaps=grid, evaluator=evaluator, numFolds=5,
                                foldCol="fold", parallelism=4, seed=FOLD_SEED)
            cv_model = cv.fit(feats)
        finally:
            feats.unpersist()
        points = [(pm[lr.regParam], pm[lr.elasticNetParam], float(m)) for pm, m in zip(grid, cv_model.avgMetrics)]
        best = sorted(points, key=lambda p: (-p[2], p[0], p[1]))[0]
        train_vectors = feature_model.transform(train).select("label", "features")
        winner = md.logistic_regression(best[0], best[1]).fit(train_vectors)
        scored = PipelineModel(stages=[*feature_model.stages, winner]).transform(validation)
        preds = scored.select("id", "label", md.class_one_score().alias("probability"))
        auc = ev.roc_auc(preds.withColumn("g", F.lit(1)), ["g"]).first()["roc_auc"]
    rows = [(r, e, m, (r, e) == (best[0], best[1]), auc) for r, e, m in points]
    return spark.createDataFrame(rows, "reg_param double, elastic_net_param double, mean_auc double, "
                                       "is_best boolean, validation_auc double")


def tune_perceptron_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-fold cross-validated weighted F1 over blockSize {64, 128, 256} x hidden layers
    {512-256, 256-128, 128-64}; ties go to the smaller block size, then the smaller network."""
    with _persisted_sides(spark, data_dir) as (train, _):
        feature_model = fx.feature_pipeline("all").fit(train)
        folded = train.withColumn("fold", sampling.fold_index("id", 3, FOLD_SEED))
        feats = md.fit_rows(feature_model.transform(folded).select("id", "label", "features", "fold"),
                            train.count()).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            width = md.feature_width(feats)
            mlp = md.multilayer_perceptron(width)
            hidden = [(512, 256), (256, 128), (128, 64)]
            blocks = [64, 128, 256]
            grid = (ParamGridBuilder().addGrid(mlp.blockSize, blocks)
                    .addGrid(mlp.layers, [[width, *h, 2] for h in hidden]).build())
            evaluator = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction",
                                                          metricName="weightedFMeasure")
            cv = CrossValidator(estimator=mlp, estimatorParamMaps=grid, evaluator=evaluator, numFolds=3,
                                foldCol="fold", parallelism=4, seed=FOLD_SEED)
            cv_model = cv.fit(feats)
        finally:
            feats.unpersist()
    points = [(pm[mlp.blockSize], "-".join(str(u) for u in pm[mlp.layers][1:-1]), pm[mlp.layers][1], float(m))
              for pm, m in zip(grid, cv_model.avgMetrics)]
    best = sorted(points, key=lambda p: (-p[3], p[0], p[2]))[0]
    rows = [(b, h, m, (b, h) == (best[0], best[1])) for b, h, _, m in points]
    return spark.createDataFrame(rows, "block_size int, hidden string, mean_weighted_f1 double, is_best boolean")


# ---------------------------------------------------------------- held-out scoring

HELDOUT_MODEL = "heldout_logistic"


def heldout_pipeline() -> Pipeline:
    """Regex tokens of comment and parent hashed to 8,192 buckets with IDF, one-hot
    community (unseen gives zeros), and logistic regression with L2 0.1."""
    features = fx.feature_pipeline("text_category", tokenizer="regex").getStages()
    return Pipeline(stages=[*features, md.logistic_regression(0.1, standardize=False)])


def fit_heldout_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """Fits on complete training rows and saves the pipeline under ``models/heldout_logistic``."""
    train = quality.complete_rows(tables.labelled_comments(spark, data_dir))
    model = heldout_pipeline().fit(train)
    _save(spark, model, HELDOUT_MODEL, data_dir)
    return model


def load_or_fit_heldout_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    path = S.model_path(spark, data_dir, HELDOUT_MODEL)
    return PipelineModel.load(path) if S.is_saved(spark, path) else fit_heldout_model(spark, data_dir)


def score_rows(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Class-1 probability and a prediction of 1.0 exactly when it is at least 0.5."""
    scored = model.transform(rows)
    p = md.class_one_score("probability")
    return scored.select(*keep, p.alias("probability"),
                         F.when(p >= 0.5, 1.0).otherwise(0.0).alias("prediction"))


def fit_train_score_heldout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits on the training extract, saves the model, scores complete held-out rows
    and writes the predictions; logs the held-out accuracy."""
    model = fit_heldout_model(spark, data_dir)
    held = quality.complete_rows(tables.heldout_comments(spark, data_dir))
    preds = _materialize(spark, score_rows(model, held, ["id", "label"]), "predictions", "heldout")
    acc = ev.accuracy(preds.withColumn("g", F.lit(1)), ["g"]).first()
    log.info("held-out accuracy: %s over %s rows", acc["accuracy"], acc["n"])
    return preds


def heldout_accuracy_by_subreddit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the saved held-out model per community of the complete held-out
    rows, with row counts and the share predicted as label 1, to find communities
    the model serves badly."""
    model = load_or_fit_heldout_model(spark, data_dir)
    held = quality.complete_rows(tables.heldout_comments(spark, data_dir))
    scored = score_rows(model, held, ["id", "label", "subreddit"])
    return (scored.groupBy("subreddit")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg((F.col("prediction") == F.col("label").cast("double")).cast("double")).alias("accuracy"),
                 F.avg("prediction").alias("predicted_1_share")))


# ---------------------------------------------------------------- feature tables

def build_feature_table(spark: SparkSession, data_dir: str, feature_set: str = "all") -> DataFrame:
    """Model table (id, label, side, sparse feature vector as arrays) for a feature set,
    with every stage fitted on the training side."""
    rows = clean_rows_with_side(spark, data_dir)
    model = fx.feature_pipeline(feature_set).fit(rows.filter(F.col("side") == "train"))
    _save(spark, model, f"features_{feature_set}", data_dir)
    return fx.flatten_features(model.transform(rows), ["id", "label", "side"])


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text, community and numeric blocks concatenated into one sparse vector per comment."""
    return build_feature_table(spark, data_dir, "all")


def apply_fitted_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out comments through the feature stages fitted on training rows,
    giving vectors of the model's layout (unseen communities are all zeros)."""
    path = S.model_path(spark, data_dir, "features_all")
    if S.is_saved(spark, path):
        model = PipelineModel.load(path)
    else:
        train, _ = _sides(spark, data_dir)
        model = fx.feature_pipeline("all").fit(train)
        _save(spark, model, "features_all", data_dir)
    held = quality.clean_comments(tables.heldout_comments(spark, data_dir))
    return fx.flatten_features(model.transform(held), ["id", "label"])
