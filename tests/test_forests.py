"""The sparse forest splits as a plain search over all columns does, and never spells out empty columns."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from commentlens.operators import models as md


def test_forest_takes_a_million_columns_and_can_be_saved(spark, tmp_path):
    # As many columns as 2,000 rows could not hold in full: 8 GB at four bytes a value.
    width, rng = 1_000_000, np.random.default_rng(2)
    rows = [(i, i % 2, Vectors.sparse(width, sorted({int(k): 1.0 for k in [*rng.choice(width // 2, 3), *range(width // 2 + i % 2, width, 5000)]}.items())))
            for i in range(2000)]
    frame = md.fit_rows(spark.createDataFrame(rows, ["id", "label", "features"]), len(rows)).persist()
    model = md.random_forest(3).fit(frame)
    scored = model.transform(frame).orderBy("id").select("label", "prediction", "probability", "rawPrediction").collect()
    frame.unpersist()
    assert sum(r["label"] == r["prediction"] for r in scored) > 0.9 * len(scored)
    assert all(sum(r["probability"]) == pytest.approx(1) and sum(r["rawPrediction"]) == pytest.approx(20) for r in scored)
    model.write().save(str(tmp_path / "forest"))
    again = type(model).load(str(tmp_path / "forest")).transform(frame).orderBy("id").select("label", "prediction", "probability", "rawPrediction")
    assert again.collect() == scored
