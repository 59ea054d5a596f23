"""Find benchmark passages inside documents.

Every window of ``size`` consecutive normalised words of a benchmark item goes into a
hash set that each task holds; an item with fewer words is a single window. Document
windows are looked up in it, and every hit is confirmed on the words themselves.

The set that a task holds is limited to ``SET_WINDOWS`` windows. A larger benchmark is
split by hash and the documents are searched once per part, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.llm import hashing, packing, rows
from commentlens.llm.storage import stored
from commentlens.sources import tables

SIZE = 10
SET_WINDOWS = 1_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _normal(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Lower-case words with one space between."""
    return b" ".join(_LOWER[data[a:b]].tobytes() for a, b in zip(starts.tolist(), ends.tolist()))


def _benchmark_windows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = batch.column(0).to_pylist()
            for first, end, data, offsets in hashing.text_chunks(batch.column(1)):
                starts, ends, of = hashing.words(data, offsets, hashing.ALPHANUMERIC)
                word = hashing.Bytes(data, lower=True).span_hash(starts, ends)
                rows = []
                for k in range(end - first):
                    a, b = int(of[k]), int(of[k + 1])
                    n = min(size, b - a)
                    if n:
                        for i, h in enumerate(hashing.word_windows(word[a:b], n).view(np.int64).tolist()):
                            rows.append((h, n, _normal(data, starts[a + i:a + i + n], ends[a + i:a + i + n]), items[first + k]))
                if rows:
                    h, n, text, item = zip(*rows)
                    yield pa.RecordBatch.from_arrays([pa.array(h, pa.int64()), pa.array(n, pa.int32()), pa.array(text, pa.binary()),
                                                      pa.array(item, pa.string())], ["hash", "n", "words", "item"])

    return run


def _search(window_set):
    """Task side: word count, hit runs of words and item ids of each text, added to earlier ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_size = window_set.value
        for batch in batches:
            n_words, runs, items = [], [], []
            before = list(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()))
            for first, end, data, offsets in hashing.text_chunks(batch.column(1)):
                starts, ends, of = hashing.words(data, offsets, hashing.ALPHANUMERIC)
                word = hashing.Bytes(data, lower=True).span_hash(starts, ends)
                hit_at: dict[int, list[tuple[int, int]]] = {}
                found: dict[int, set] = {}
                for n, (known, entries) in by_size.items():
                    windows = hashing.word_windows(word, n)
                    if not len(windows):
                        continue
                    place = np.minimum(np.searchsorted(known, windows), len(known) - 1)
                    for i in np.flatnonzero(known[place] == windows).tolist():
                        text = int(np.searchsorted(of, i, side="right")) - 1
                        if i + n > of[text + 1]:
                            continue  # runs on into the next text
                        words, ids = entries[int(place[i])]
                        if words == _normal(data, starts[i:i + n], ends[i:i + n]):
                            hit_at.setdefault(text, []).append((i - int(of[text]), i - int(of[text]) + n))
                            found.setdefault(text, set()).update(ids)
                for k in range(end - first):
                    old_runs, old_items = before[first + k]
                    n_words.append(int(of[k + 1] - of[k]))
                    runs.append(_merged([*((r["start"], r["end"]) for r in old_runs or ()), *hit_at.get(k, ())]))
                    items.append(sorted({*(old_items or ()), *found.get(k, ())}))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array([[{"start": a, "end": b} for a, b in r] for r in runs], _RUNS),
                 pa.array(items, pa.list_(pa.string())), pa.array(n_words, pa.int64())],
                ["id", "text", "runs", "items", "n_words"])

    return run


_RUNS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", size: int = SIZE) -> DataFrame:
    """Which words of each document lie in a benchmark window.

    Words are runs of ASCII letters and digits and of non-ASCII characters, compared
    with ASCII letters in lower case. Returns one row per input row: ``id_col``,
    n_words, runs (array of start and end, counted in words, end exclusive, not
    touching each other) and items (their ids as strings, sorted). Other columns are
    ignored.

    Null and empty texts have no words and match nothing, on either side. Items
    without id mark words but are not listed; items that repeat are listed once. An
    empty benchmark finds nothing.
    """
    spark = docs.sparkSession
    windows = stored(benchmark.select(F.col(item_col).cast("string"), F.col(item_text_col))
                     .mapInArrow(_benchmark_windows(size), "hash long, n int, words binary, item string")
                     .groupBy("hash", "n", "words").agg(F.collect_set("item").alias("items")), "benchmark_windows")
    parts = max(1, -(-windows.count() // SET_WINDOWS))
    schema = "id {}, text string, runs array<struct<start int, end int>>, items array<string>, n_words long".format(
        docs.select(id_col).dtypes[0][1])
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.lit(None).cast("array<struct<start int, end int>>").alias("runs"),
                        F.lit(None).cast("array<string>").alias("items"), F.lit(0).cast("long").alias("n_words"))
    for part in range(parts):
        by_size: dict[int, tuple[np.ndarray, list]] = {}
        held = windows.filter(F.pmod("hash", F.lit(parts)) == part).collect()  # SET_WINDOWS or so at most
        for n in sorted({r["n"] for r in held}):
            own = [r for r in held if r["n"] == n]
            hashes = np.array([r["hash"] for r in own], dtype=np.int64).view(np.uint64)
            order = np.argsort(hashes)
            by_size[n] = hashes[order], [(bytes(own[i]["words"]), list(own[i]["items"])) for i in order]
        found = found.mapInArrow(_search(spark.sparkContext.broadcast(by_size)), schema)
        if part + 1 < parts:
            found = stored(found, "leak_search")
    return found.select(F.col("id").alias(id_col), "n_words", "runs", "items")


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words benchmark items hold, and which items."""
    found = find_leaks(tables.read_table(spark, data_dir, "documents"), tables.read_table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("runs", F.lit(0), lambda n, r: n + r["end"] - r["start"]).cast("long")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark window, unchanged; rows without id or with the same id are judged one by one."""
    leaked = find_leaks(docs.select(rows.key(id_col, text_col).alias("key"), text_col), benchmark, "key", text_col).filter(F.size("runs") > 0)
    return rows.without(docs, leaked, id_col, text_col)
