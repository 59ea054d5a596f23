"""Cuts and rewritten texts against a plain version that lists all units."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from commentlens.llm import infill


def plain_version(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_ranks_equal_plain_counts():
    values = np.random.default_rng(3).integers(0, 7, 1000).astype(np.uint8)
    matrix = infill.WaveletMatrix(values)
    places = np.array([0, 1, 63, 64, 65, 500, 999, 1000])
    for value in range(8):
        assert matrix.rank(value, places).tolist() == [int((values[:p] == value).sum()) for p in places]


def test_texts_equal_the_plain_version(spark):
    rng = random.Random(5)
    pieces = ["word", "I", " ", "\n", "é", "中文", "😀", "12", "<", "<P", ">", "S>", "<M>", "́"]
    rows = [(i, "".join(rng.choice(pieces) for _ in range(rng.randrange(0, 40)))) for i in range(1500)]
    rows += [(None, "no id at all"), (7, "id that repeats"), (7, "id that repeats"), (9001, None), (9002, ""),
             (9003, "long " * 300_000), (9004, "x" * 3_000_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"form": F.lit(1), "cuts": F.lit("clash"), "id": F.lit(2)})
    cut = infill.fill_in_middle(df)
    got = cut.withColumn("back", infill.restored(F.col("output"), F.col("form"))).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[5])
    assert sorted((tuple(r)[:6] for r in got), key=key) == sorted((plain_version(*r) for r in rows), key=key)
    assert sorted(r["back"] for r in got) == sorted(t or "" for _, t in rows)
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}


def test_single_characters_as_units(spark):
    df = spark.createDataFrame([(i, "häuser") for i in range(300)], "doc_id long, text string")
    got = infill.fill_in_middle(df, begins=infill.CHARACTERS, cut_percent=100).collect()
    assert {r["n"] for r in got} == {6}
    assert {r["prefix_chars"] for r in got} == set(range(7))


def test_empty_table(spark):
    assert infill.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_every_document_comes_back(spark, odd_dir):
    got = infill.document_infill(spark, odd_dir)
    texts = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("want"))
    assert got.count() == texts.count()
    assert got.join(texts, "doc_id").filter("restored_sha256 != want").count() == 0
