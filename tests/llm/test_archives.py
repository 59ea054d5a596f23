"""Pages survive a round trip through the archives, record by record."""

from __future__ import annotations

import hashlib

import zstandard
from pyspark.sql import functions as F

from commentlens.llm import archives
from commentlens.llm.storage import make_folder


def test_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "FRAME_BYTES", 2000)
    root = f"file://{tmp_path}/ab"
    make_folder(spark, root)
    long = "<p>é\r\n\r\n</p>" * 30
    rows = [(5, "http://a/x y\n", long), (2, None, long), (9, "u", long), (3, "u", None), (4, "u", ""), (6, "u", "short"), (7, "u", "short"),
            (8, "u", "x" * 9000), *((i, "u", f"page {i} " * 40) for i in range(10, 40))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit(1)).repartition(3)
    index = archives.write_archives(pages, root)
    records = {r["page_id"]: r for r in archives.read_archives(index).collect()}
    got = {r["page_id"]: r for r in archives.verify_archives(index).collect()}
    assert len(got) == len(rows) == index.count()
    for page, _, html in rows:
        payload, r = (html or "").encode(), got[page]
        again = html == long and page != 2
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", 2) if again else ("response", None))
        assert again or bytes(records[page]["payload"]) == payload
    bundle = index.filter("page_id = 8").first()
    data = open(bundle["bundle"].removeprefix("file://"), "rb").read()
    frames = archives.seek_table(data)
    assert bundle["frame_start"] in [sum(c for c, _ in frames[:k]) for k in range(len(frames))]
    whole = zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read()
    assert len(whole) == sum(n for _, n in frames) and whole.startswith(b"WARC/1.1\r\n")


def test_measures_what_it_reads(spark, tmp_path):
    root = f"file://{tmp_path}/ab"
    make_folder(spark, root)
    html = {1: "a" * 200, 2: "b" * 200, 3: "a" * 200}
    index = archives.write_archives(spark.createDataFrame([(i, "u", x) for i, x in html.items()], "page_id long, url string, html string").coalesce(1), root)
    at = index.filter("page_id = 1").first()
    path = at["bundle"].removeprefix("file://")
    data = open(path, "rb").read()
    body = zstandard.ZstdDecompressor().decompress(data[at["frame_start"]:at["frame_start"] + at["frame_bytes"]])
    # Damage made up for the test: one byte of a stored payload changes.
    frame = zstandard.ZstdCompressor(level=3).compress(body.replace(b"a" * 200, b"a" * 199 + b"x"))
    damaged = str(tmp_path / "damaged.zst")
    open(damaged, "wb").write(frame)
    index = index.withColumns({"bundle": F.lit(f"file://{damaged}"), "frame_start": F.lit(0).cast("long"), "frame_bytes": F.lit(len(frame)).cast("long")})
    got = {r["page_id"]: r for r in archives.verify_archives(index).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert [got[i]["payload_digest"] for i in (1, 2, 3)] == [digest("a" * 199 + "x"), digest("b" * 200), None]


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert archives.read_archives(archives.write_archives(pages, f"file://{tmp_path}")).count() == 0
