"""Evaluation jobs over stored classifier scores (one row per run and held-out row)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commentlens.operators import evaluation as ev
from commentlens.sources import tables

THRESHOLDS = [i / 20 for i in range(1, 20)]
# Runs combined by the three-model vote, with their prediction column names.
VOTING_RUNS = [("logistic_all", "lr_prediction"), ("forest_all", "rf_prediction"), ("bayes_all", "nb_prediction")]


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.model_scores(spark, data_dir)


def _run_models(scores: DataFrame) -> DataFrame:
    return scores.groupBy("run_id").agg(F.min("model").alias("model"))


def accuracy_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and accuracy of each scoring run."""
    scores = _scores(spark, data_dir)
    acc = ev.accuracy(scores, ["run_id", "model"])
    return acc.select("run_id", "model", "n", "accuracy")


_LABELLED = "(SELECT * FROM model_scores WHERE label IS NOT NULL)"

ACCURACY_BY_RUN_SQL = f"""
SELECT run_id, model, count(*) AS n, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM {_LABELLED} GROUP BY run_id, model
"""


def confusion_matrix_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """tp, fp, tn and fn of each run, class 1 positive."""
    return ev.confusion_matrix(_scores(spark, data_dir), ["run_id"])


_CONFUSION_SQL = f"""
SELECT run_id,
       count(*) FILTER (WHERE label = 1 AND prediction = 1.0) AS tp,
       count(*) FILTER (WHERE label = 0 AND prediction = 1.0) AS fp,
       count(*) FILTER (WHERE label = 0 AND prediction = 0.0) AS tn,
       count(*) FILTER (WHERE label = 1 AND prediction = 0.0) AS fn
FROM {_LABELLED} GROUP BY run_id
"""
CONFUSION_MATRIX_BY_RUN_SQL = _CONFUSION_SQL


def precision_recall_f1_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of class 1 for each run."""
    return ev.precision_recall_f1(_scores(spark, data_dir), ["run_id"])


_PRF_SQL = f"""
WITH cm AS ({_CONFUSION_SQL}),
pr AS (SELECT run_id,
              CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
              CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fn) END AS recall FROM cm)
SELECT run_id, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM pr
"""
PRECISION_RECALL_F1_BY_RUN_SQL = _PRF_SQL


def roc_auc_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of each run's class-1 probability."""
    return ev.roc_auc(_scores(spark, data_dir), ["run_id"])


_AUC_SQL = f"""
WITH s AS (SELECT run_id, probability AS p, count(*) FILTER (WHERE label = 1) AS pos,
                  count(*) FILTER (WHERE label = 0) AS neg
           FROM {_LABELLED} GROUP BY run_id, probability),
c AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id ORDER BY p
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM s)
SELECT run_id, CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
                    ELSE (sum(pos * below) + 0.5 * sum(pos * neg)) / (sum(pos) * sum(neg)) END AS roc_auc
FROM c GROUP BY run_id
"""
ROC_AUC_BY_RUN_SQL = _AUC_SQL


def approx_roc_auc_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of each run from a bounded per-score-cell summary."""
    return ev.approx_roc_auc(_scores(spark, data_dir), ["run_id"])


def weighted_f1_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-size weighted F1 of each run."""
    return ev.weighted_f1(_scores(spark, data_dir), ["run_id"])


_WEIGHTED_F1_SQL = f"""
WITH r AS {_LABELLED},
cls AS (SELECT run_id, label AS c, count(*) AS actual FROM r GROUP BY run_id, label),
f AS (SELECT cls.run_id, cls.actual,
             (SELECT count(*) FROM r WHERE r.run_id = cls.run_id AND r.label = cls.c AND r.prediction = cls.c) AS tp,
             (SELECT count(*) FROM r WHERE r.run_id = cls.run_id AND r.prediction = cls.c) AS predicted
      FROM cls)
SELECT run_id, sum(actual * CASE WHEN actual + predicted = 0 THEN 0.0 ELSE 2.0 * tp / (actual + predicted) END)
               / sum(actual) AS weighted_f1
FROM f GROUP BY run_id
"""
WEIGHTED_F1_BY_RUN_SQL = _WEIGHTED_F1_SQL


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """All measures of each run, ranked by ROC AUC (nulls last), then run id."""
    scores = _scores(spark, data_dir)
    acc = ev.accuracy(scores, ["run_id"])
    prf = ev.precision_recall_f1(scores, ["run_id"])
    auc = ev.roc_auc(scores, ["run_id"])
    wf1 = ev.weighted_f1(scores, ["run_id"])
    board = (_run_models(scores).join(acc, "run_id").join(prf, "run_id")
             .join(auc, "run_id", "left").join(wf1, "run_id", "left"))
    # One row per run: the ranking window holds a handful of rows.
    w = Window.orderBy(F.desc_nulls_last("roc_auc"), F.asc("run_id"))
    return board.select(F.row_number().over(w).alias("rank"), "run_id", "model", "n", "accuracy",
                         "precision", "recall", "f1", "roc_auc", "weighted_f1")


RUN_LEADERBOARD_SQL = f"""
WITH acc AS ({ACCURACY_BY_RUN_SQL}), prf AS ({_PRF_SQL}), auc AS ({_AUC_SQL}), wf AS ({_WEIGHTED_F1_SQL})
SELECT CAST(row_number() OVER (ORDER BY auc.roc_auc DESC NULLS LAST, acc.run_id) AS INTEGER) AS rank,
       acc.run_id, acc.model, acc.n, acc.accuracy, prf.precision, prf.recall, prf.f1, auc.roc_auc, wf.weighted_f1
FROM acc JOIN prf USING (run_id) LEFT JOIN auc USING (run_id) LEFT JOIN wf USING (run_id)
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of each run at thresholds 0.05, 0.10, ..., 0.95."""
    return ev.threshold_sweep(_scores(spark, data_dir), ["run_id"], THRESHOLDS)


THRESHOLD_SWEEP_SQL = f"""
WITH h AS (SELECT i / 20.0 AS threshold FROM range(1, 20) t(i)),
c AS (SELECT r.run_id, h.threshold,
             count(*) FILTER (WHERE r.label = 1 AND r.probability >= h.threshold) AS tp,
             count(*) FILTER (WHERE r.label = 0 AND r.probability >= h.threshold) AS fp,
             count(*) FILTER (WHERE r.label = 1) AS pos
      FROM {_LABELLED} r CROSS JOIN h GROUP BY r.run_id, h.threshold)
SELECT run_id, threshold, tp, fp,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::DOUBLE / (tp + fp) END AS precision,
       CASE WHEN pos = 0 THEN 0.0 ELSE tp::DOUBLE / pos END AS recall
FROM c
"""


def align_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the logistic, forest and naive Bayes runs side by side per id.

    One aggregation keyed by id replaces a chain of joins: each run contributes
    its prediction through a conditional aggregate, and ids missing from any
    run are dropped.
    """
    scores = _scores(spark, data_dir).filter(F.col("model").isin([m for m, _ in VOTING_RUNS]))
    # A row's label is the same in every run unless a cell was lost; take the
    # first one present, in the run order above.
    aggs = [F.coalesce(*[F.max(F.when(F.col("model") == m, F.col("label"))) for m, _ in VOTING_RUNS])
            .alias("label")]
    present = None
    for model, name in VOTING_RUNS:
        aggs.append(F.max(F.when(F.col("model") == model, F.col("prediction"))).alias(name))
        has = F.count_if(F.col("model") == model) > 0
        present = has if present is None else present & has
    aggs.append(present.alias("_complete"))
    return (scores.groupBy("id").agg(*aggs)
            .filter("_complete")
            .select("id", "label", *[name for _, name in VOTING_RUNS]))


ALIGN_MODEL_PREDICTIONS_SQL = """
WITH d AS (SELECT DISTINCT id, model, label, prediction FROM model_scores)
SELECT a.id, coalesce(a.label, b.label, c.label) AS label, a.prediction AS lr_prediction, b.prediction AS rf_prediction, c.prediction AS nb_prediction
FROM d a JOIN d b ON a.id = b.id AND b.model = 'forest_all'
         JOIN d c ON a.id = c.id AND c.model = 'bayes_all'
WHERE a.model = 'logistic_all'
"""


def majority_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority of the three aligned predictions."""
    aligned = align_model_predictions(spark, data_dir)
    return aligned.withColumn("final_prediction", ev.majority_vote([n for _, n in VOTING_RUNS]))


MAJORITY_VOTE_SQL = f"""
SELECT *, CASE WHEN lr_prediction + rf_prediction + nb_prediction >= 2 THEN 1.0 ELSE 0.0 END AS final_prediction
FROM ({ALIGN_MODEL_PREDICTIONS_SQL})
"""


def calibration_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and tenth of the probability range: rows, mean predicted probability
    and observed share of label 1, to check whether stored probabilities are calibrated."""
    return ev.calibration(_scores(spark, data_dir), ["run_id"], 10)


CALIBRATION_BY_RUN_SQL = f"""
SELECT run_id, CAST(least(floor(probability * 10), 9) AS INTEGER) AS bin, count(*) AS n,
       avg(probability) AS mean_probability, avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS observed_share
FROM {_LABELLED} GROUP BY ALL
"""
