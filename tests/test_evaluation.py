"""Evaluation jobs against DuckDB, and measures against brute force on built rows."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from commentlens.operators import evaluation as ev
from commentlens.plans import evaluation as pe

from .conftest import assert_same_rows, duckdb_connection

CASES = [
    (pe.accuracy_by_run, pe.ACCURACY_BY_RUN_SQL),
    (pe.confusion_matrix_by_run, pe.CONFUSION_MATRIX_BY_RUN_SQL),
    (pe.precision_recall_f1_by_run, pe.PRECISION_RECALL_F1_BY_RUN_SQL),
    (pe.roc_auc_by_run, pe.ROC_AUC_BY_RUN_SQL),
    (pe.weighted_f1_by_run, pe.WEIGHTED_F1_BY_RUN_SQL),
    (pe.run_leaderboard, pe.RUN_LEADERBOARD_SQL),
    (pe.threshold_sweep, pe.THRESHOLD_SWEEP_SQL),
    (pe.align_model_predictions, pe.ALIGN_MODEL_PREDICTIONS_SQL),
    (pe.majority_vote, pe.MAJORITY_VOTE_SQL),
    (pe.calibration_by_run, pe.CALIBRATION_BY_RUN_SQL),
]


@pytest.mark.parametrize("data", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, data, job, sql):
    data_dir = request.getfixturevalue(data)
    con = duckdb_connection(data_dir)
    assert_same_rows(job(spark, data_dir), con.execute(sql).df())


def _brute_auc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_roc_auc_brute_force_with_ties_and_small_blocks(spark):
    rows = [(1, 0.9), (0, 0.9), (1, 0.5), (0, 0.1), (0, 0.5), (1, 0.7), (None, 0.3), (1, 0.2),
            (0, 0.2), (0, 0.8), (1, 0.95), (0, 0.05)]
    data = [(g, y, s) for g in ("a", "b") for y, s in rows] + [("one_class", 1, 0.4), ("one_class", 1, 0.6)]
    df = spark.createDataFrame(data, "g string, label int, probability double")
    got = {r["g"]: r["roc_auc"] for r in ev.roc_auc(df, ["g"], blocks=3).collect()}
    assert got["one_class"] is None
    want = _brute_auc([(y, s) for y, s in rows if y is not None])
    assert got["a"] == pytest.approx(want) and got["b"] == pytest.approx(want)
    approx = {r["g"]: r["roc_auc"] for r in ev.approx_roc_auc(df, ["g"]).collect()}
    assert approx["a"] == pytest.approx(want, abs=0.005)


@pytest.mark.parametrize("data", ["sf_dir", "odd_dir"])
def test_approx_roc_auc_within_bound(spark, request, data):
    sf_dir = request.getfixturevalue(data)
    exact = {r["run_id"]: r["roc_auc"] for r in pe.roc_auc_by_run(spark, sf_dir).collect()}
    approx = {r["run_id"]: r["roc_auc"] for r in pe.approx_roc_auc_by_run(spark, sf_dir).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert (v is None) == (approx[k] is None)
        if v is not None:
            assert abs(v - approx[k]) <= 0.005


def test_majority_vote_all_patterns(spark):
    data = [(i, *map(float, bits)) for i, bits in enumerate(itertools.product([0, 1], repeat=3))]
    df = spark.createDataFrame(data, "id int, a double, b double, c double")
    out = {r["id"]: r["v"] for r in df.select("id", ev.majority_vote(["a", "b", "c"]).alias("v")).collect()}
    for i, bits in enumerate(itertools.product([0, 1], repeat=3)):
        assert out[i] == (1.0 if sum(bits) >= 2 else 0.0)


def test_precision_zero_when_nothing_predicted_positive(spark):
    df = spark.createDataFrame([(1, 0.0), (0, 0.0), (1, 0.0)], "label int, prediction double")
    row = ev.precision_recall_f1(df.withColumn("g", F.lit(1)), ["g"]).collect()[0]
    assert (row["precision"], row["recall"], row["f1"]) == (0.0, 0.0, 0.0)


def test_roc_auc_of_more_rows_than_a_bigint_product_holds(spark):
    df = spark.createDataFrame([(1, 1e-9, 4.1e9, 4.1e9), (1, 2e-9, 4.1e9, 0.0)], "run int, probability double, pos double, neg double")
    assert abs(ev.per_score_auc(df, ["run"], "probability").first()["roc_auc"] - 0.75) < 1e-9


@pytest.mark.parametrize("scale", [1.0, 1e-9])
def test_approx_roc_auc_does_not_depend_on_the_size_of_scores(spark, scale):
    rng = random.Random(6)
    rows = []
    for i in range(20_000):
        label = i % 2
        near = [rng.betavariate(2 + label, 3), round(rng.betavariate(1 + label, 2), 1), 1 - 1e-7 * rng.random() * (2 - label)]
        rows += [(run, label, scale * p) for run, p in zip(("spread", "ties", None), near)]
    df = spark.createDataFrame(rows, "run string, label int, probability double")
    exact = {r["run"]: r["roc_auc"] for r in ev.roc_auc(df.fillna("-", ["run"]), ["run"]).collect()}
    got = {r["run"] or "-": r["roc_auc"] for r in ev.approx_roc_auc(df, ["run"]).collect()}
    assert got == pytest.approx(exact, abs=0.002) and len(got) == 3
    assert got["ties"] == pytest.approx(exact["ties"], abs=1e-12)
