"""CSV reading: a written comment table reads back unchanged."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from commentlens.operators import basic, quality
from commentlens.sources import tables


def test_csv_round_trip_is_lossless(spark, small_dir):
    df = tables.labelled_comments(spark, small_dir)
    target = tempfile.mkdtemp(prefix="commentlens-csv-") + "/comments"
    (df.write.option("header", "true").option("escape", '"').option("quoteAll", "true")
     .option("timestampFormat", "yyyy-MM-dd HH:mm:ss").option("emptyValue", "").option("nullValue", "\\N")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(target))
    back = tables.csv_scan(spark, target, tables.COMMENT_SCHEMA, header=True, null_value="\\N")
    cols = tables.COMMENT_COLUMNS
    key = [F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in cols]
    a = sorted(tuple(r) for r in df.select(*key).collect())
    b = sorted(tuple(r) for r in back.select(*key).collect())
    assert a == b


def test_headerless_csv_header_drops_out(spark, small_dir):
    df = tables.labelled_comments(spark, small_dir).limit(20)
    target = tempfile.mkdtemp(prefix="commentlens-csv-") + "/comments"
    df.write.option("header", "true").option("escape", '"').option("quoteAll", "true").csv(target)
    raw = tables.csv_scan(spark, target, tables.COMMENT_SCHEMA, header=False)
    assert raw.count() >= df.count() + 1
    kept = quality.complete_rows(raw)
    assert kept.filter(F.col("author") == "author").count() == 0


def test_basic_helpers(spark):
    df = spark.createDataFrame([(1, 0), (2, 1), (3, None), (4, 1)], "id int, label int")
    assert basic.filter_label(df, 1).count() == 2
    assert basic.filter_expression(df, "label = 0 OR label IS NULL").count() == 2
    assert [r[0] for r in basic.sort_rows(df, ["id"], descending=True).collect()] == [4, 3, 2, 1]
    both = basic.union_cohorts(basic.filter_label(df, 1), basic.filter_label(df, 1))
    assert both.count() == 4
    assert basic.project_columns(df, ["label", "id"], {"id": "key"}).columns == ["label", "key"]
