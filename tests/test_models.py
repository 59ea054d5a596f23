"""Classifiers learn a planted signal; fitted features keep one layout; splits are stable."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from commentlens.operators import evaluation as ev
from commentlens.operators import features as fx
from commentlens.operators import models as md
from commentlens.operators import quality, sampling
from commentlens.sources.tables import COMMENT_SCHEMA


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up comments: class-specific words decide the label, plus shared noise.
    rng = random.Random(5)
    ones = ["yeah", "right", "totally", "sure", "genius"]
    zeros = ["thanks", "helpful", "agree", "source", "article"]
    noise = ["the", "a", "of", "and", "to", "it", "is"]
    rows = []
    for i in range(600):
        y = i % 2
        words = rng.sample(ones if y else zeros, 2) + rng.sample(noise, 3)
        rng.shuffle(words)
        ts = datetime.datetime(2015, 1 + i % 12, 1 + i % 28, i % 24, tzinfo=datetime.timezone.utc)
        rows.append((i, y, " ".join(words), f"u{i % 37}", ["news", "pics", "misc"][i % 3], (i % 7) - 2,
                     i % 7, 0, ts, ts, " ".join(rng.sample(noise, 4))))
    return spark.createDataFrame(rows, COMMENT_SCHEMA)


@pytest.mark.parametrize("name", ["logistic", "forest", "bayes", "svm"])
def test_classifiers_learn_planted_signal(planted, name):
    estimators = {
        "logistic": (fx.feature_pipeline("all"), lambda _: md.logistic_regression(0.0)),
        "forest": (fx.feature_pipeline("all"), lambda _: md.random_forest(3)),
        "bayes": (fx.feature_pipeline("comment"), lambda _: md.naive_bayes(1.0)),
        "svm": (fx.feature_pipeline("all"), lambda _: md.linear_svm(0.1)),
    }
    pipeline, est = estimators[name]
    score = "rawPrediction" if name == "svm" else "probability"
    run = md.fit_and_score(*_split(planted), pipeline, est, score)
    metrics = ev.binary_metrics(run.predictions).first()
    # Twenty depth-5 trees over sparse hashed text learn the signal less sharply
    # than the linear models; 0.8 still separates learning from guessing.
    floor = 0.8 if name == "forest" else 0.9
    assert metrics["accuracy"] > floor, metrics
    assert metrics["roc_auc"] > floor


def _split(planted):
    clean = quality.clean_comments(planted)
    return sampling.train_validation_split(clean, "id", (0.8, 0.2), 22)


def test_probabilities_sum_to_one_and_widths_agree(planted):
    train, validation = _split(planted)
    model = fx.feature_pipeline("all").fit(train)
    a = model.transform(train).select("features").first()[0].size
    b = model.transform(validation).select("features").first()[0].size
    assert a == b
    run = md.fit_and_score(train, validation, fx.feature_pipeline("all"), lambda _: md.logistic_regression(0.0))
    probs = run.model.transform(validation).select("probability").collect()
    assert all(abs(sum(p[0]) - 1.0) < 1e-9 for p in probs)


def test_validation_rows_never_change_fitted_state(planted):
    clean = quality.clean_comments(planted)
    side = sampling.split_side("id", (0.8, 0.2), 22)
    # Rewrite every validation row's text and community; the training side is untouched.
    altered = (clean
               .withColumn("comment", F.when(side == "validation", F.lit("entirely different words"))
                           .otherwise(F.col("comment")))
               .withColumn("subreddit", F.when(side == "validation", F.lit("unseen")).otherwise(F.col("subreddit"))))
    fitted = []
    for table in (clean, altered):
        train, _ = sampling.train_validation_split(table, "id", (0.8, 0.2), 22)
        fitted.append(fx.feature_pipeline("all").fit(train))
    idf = [[st.idf.toArray().tolist() for st in m.stages if type(st).__name__ == "IDFModel"] for m in fitted]
    labels = [[sorted(map(tuple, st.table.collect())) for st in m.stages if type(st).__name__ == "CategoryPositionsModel"]
              for m in fitted]
    assert idf[0] == idf[1] and labels[0] == labels[1] and labels[0][0]


def test_split_ignores_partitioning(spark, sf_dir):
    df = spark.read.parquet(f"{sf_dir}/labelled_comments.parquet")
    side = sampling.split_side("id", (0.8, 0.2), 22)
    a = sorted(tuple(r) for r in df.select("id", side.alias("s")).collect())
    b = sorted(tuple(r) for r in df.repartition(7, "author").select("id", side.alias("s")).collect())
    assert a == b
    ids = df.select("id").distinct()
    m = ids.count()
    n_train = ids.filter(side == "train").count()
    assert abs(n_train - 0.8 * m) <= 4 * (0.16 * m) ** 0.5
    sampled = sampling.sample_by_key(ids, "id", 0.1, 42).count()
    assert abs(sampled - 0.1 * m) <= 4 * (0.09 * m) ** 0.5


def test_unseen_category_is_all_zeros(spark, tmp_path):
    from pyspark.ml import Pipeline, PipelineModel
    train = spark.createDataFrame([("a",), ("b",), ("b",), ("c",)], "s string")
    test = spark.createDataFrame([("a",), ("zzz",), (None,)], "s string")
    model = Pipeline(stages=fx.one_hot_stages("s", "v")).fit(train)
    model.write().save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))
    vecs, again = ([r["v"] for r in m.transform(test.coalesce(1)).collect()] for m in (model, loaded))
    assert vecs == again
    assert all(v.size == 3 for v in vecs)
    assert vecs[0].toArray().tolist() == [0.0, 1.0, 0.0]
    assert vecs[1].numNonzeros() == 0 and vecs[2].numNonzeros() == 0


def test_rare_categories_share_one_position(spark):
    from pyspark.ml import Pipeline
    train = spark.createDataFrame([("a",), ("b",), ("b",), ("c",), ("d",), ("d",), ("d",), (None,)], "s string")
    test = spark.createDataFrame([("a",), ("b",), ("c",), ("d",), ("zzz",), (None,)], "s string")
    model = Pipeline(stages=fx.one_hot_stages("s", "v", min_count=2)).fit(train)
    vecs = {r["s"]: r["v"].toArray().tolist() for r in model.transform(test).collect()}
    assert vecs == {"d": [1, 0, 0], "b": [0, 1, 0], "a": [0, 0, 1], "c": [0, 0, 1], "zzz": [0, 0, 0], None: [0, 0, 0]}


def test_feature_tables_share_one_layout(spark, small_dir):
    from commentlens.plans import modelling
    built = modelling.build_feature_table(spark, small_dir)
    applied = modelling.apply_fitted_features(spark, small_dir)
    sizes = {r[0] for r in built.select("size").distinct().collect()}
    assert len(sizes) == 1
    assert {r[0] for r in applied.select("size").distinct().collect()} == sizes
    for r in built.limit(50).collect():
        assert list(r["indices"]) == sorted(r["indices"]) and len(r["indices"]) == len(r["values"])


def test_exploration_report_writes_every_section(spark, small_dir):
    from commentlens.plans import report
    index = {r["section"]: r for r in report.exploration_report(spark, small_dir).collect()}
    assert set(index) == {name for name, _ in report.SECTIONS}
    for name, r in index.items():
        assert spark.read.parquet(r["path"]).count() == r["n_rows"]


def test_author_split_keeps_each_author_on_one_side(spark, sf_dir):
    df = spark.read.parquet(f"{sf_dir}/labelled_comments.parquet")
    group = F.coalesce(F.col("author"), F.concat(F.lit("id:"), F.col("id").cast("string")))
    sided = df.withColumn("side", sampling.split_side(group, (0.8, 0.2), 22))
    mixed = sided.filter(F.col("author").isNotNull()).groupBy("author").agg(F.countDistinct("side").alias("k"))
    assert mixed.filter("k > 1").count() == 0


def test_heldout_accuracy_by_subreddit_matches_pandas(spark, small_dir):
    from commentlens.operators import quality as q
    from commentlens.plans import modelling
    got = {r["subreddit"]: r for r in modelling.heldout_accuracy_by_subreddit(spark, small_dir).collect()}
    model = modelling.load_or_fit_heldout_model(spark, small_dir)
    held = q.complete_rows(spark.read.parquet(f"{small_dir}/heldout_comments.parquet"))
    pdf = modelling.score_rows(model, held, ["id", "label", "subreddit"]).toPandas()
    pdf["hit"] = (pdf["prediction"] == pdf["label"]).astype(float)
    want = pdf.groupby("subreddit").agg(n=("hit", "size"), accuracy=("hit", "mean"))
    assert set(got) == set(want.index)
    for sub, row in want.iterrows():
        assert got[sub]["n"] == row["n"]
        assert got[sub]["accuracy"] == pytest.approx(row["accuracy"], abs=1e-12)


@pytest.mark.parametrize("job", ["train_validate_logistic", "train_validate_logistic_text"])
def test_unregularised_logistic_does_not_overfit(spark, job):
    from commentlens.plans import modelling
    from tests.conftest import data_root
    metrics = getattr(modelling, job)(spark, f"{data_root()}/sf0.1").first()
    assert metrics["accuracy"] >= 0.60 and metrics["roc_auc"] >= 0.65, metrics


def test_stopped_logistic_needs_few_passes_and_can_be_saved(planted, tmp_path):
    train, validation = _split(planted)
    context = planted.sparkSession.sparkContext
    features = fx.feature_pipeline("all").fit(train)
    vectors = md.fit_rows(features.transform(train).select("id", "label", "features"), 500).persist()
    context.setJobGroup("stopped_logistic", "fit")
    try:
        model = md.stopped_logistic_regression(md.feature_width(vectors)).fit(vectors)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        vectors.unpersist()
    assert 0 < len(context.statusTracker().getJobIdsForGroup("stopped_logistic")) < 100
    model.write().save(str(tmp_path / "model"))
    rows = features.transform(validation).orderBy("id")
    one, two = (m.transform(rows).select("label", "prediction", "probability").collect()
                for m in (model, type(model).load(str(tmp_path / "model"))))
    assert one == two
    assert sum(r["label"] == r["prediction"] for r in one) > 0.9 * len(one)


def test_forest_ignores_input_partitions(planted):
    def fit(n):
        train, validation = _split(planted.repartition(n))
        run = md.fit_and_score(train, validation, fx.feature_pipeline("all"), lambda _: md.random_forest(3))
        return [r["probability"] for r in run.predictions.orderBy("id").collect()]
    assert fit(2) == pytest.approx(fit(8), abs=1e-9)


def test_feature_sets_are_compared_on_one_split(spark, sf_dir, monkeypatch):
    from pyspark.ml.feature import IDF

    from commentlens.plans import modelling
    fits, fit = [], IDF._fit
    monkeypatch.setattr(IDF, "_fit", lambda self, df: fits.append(self) or fit(self, df))
    rows = {(r["classifier"], r["feature_set"]): r for r in modelling.compare_feature_sets(spark, sf_dir).collect()}
    assert set(rows) == {(c, s) for c in ("logistic", "forest", "bayes") for s in ("comment", "numeric", "text", "all")}
    assert len({(r["n_train"], r["n_validation"]) for r in rows.values()}) == 1
    assert len(fits) == 1 + 2 + 2 * 2  # one per text column; bayes has its own numbers in the set of all features
    assert rows["logistic", "comment"]["roc_auc"] >= 0.60
    assert all(rows[c, "numeric"]["roc_auc"] >= 0.52 for c in ("logistic", "forest", "bayes"))
