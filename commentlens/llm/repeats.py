"""Remove long byte strings that an earlier document already holds.

A string of ``length`` bytes counts as repeated in a document if it also starts in
a document with a smaller id. All occurrences are found exactly, by sorting:

1. Every string is routed by the smallest hash of the short substrings inside it,
   so equal strings meet in one bucket. Neighbouring strings with the same route
   travel together as one segment. Equal segments are collapsed to the one with
   the smallest id, first in each task and then in each bucket; its copies are
   repeated as a whole.
2. Segments that share a route but differ can still have strings in common. Their
   suffixes are sorted deep-shallow: multikey quicksort on eight-byte characters
   down to ``SHALLOW`` bytes, then blind tries, which look only at the bytes where
   the members of a group branch. Suffixes equal over ``length`` bytes end up side
   by side.

Routes with very many different segments, such as the edges of a passage that a
third of all documents quote, are dealt out string by string instead of as segments.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.llm import hashing, packing
from commentlens.llm.storage import buckets, stored
from commentlens.sources import tables

LENGTH = 50
#: Bytes of the substrings whose smallest hash routes a string.
SEED = 20
#: A segment holds at most so many neighbouring strings.
SEGMENT = 64
#: Depth in bytes where sorting goes over from multikey quicksort to blind tries.
SHALLOW = 16
#: A route with more different segments is dealt out string by string.
WIDE = 4096
#: Segments that a task gathers before it passes them on.
GATHER = 1_000_000

_MARKS = "doc long, compare boolean, spans array<long>, routes array<long>"


def _segments(data: np.ndarray, offsets: np.ndarray, length: int, seed: int):
    """(text index, start, number of strings, route, hash) of the segments of a chunk."""
    source = hashing.Bytes(data)
    low = source.window_hash(min(seed, length))
    width = length - min(seed, length) + 1
    span = 1
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    if span < width:
        low = np.minimum(low[:len(low) - (width - span)], low[width - span:])
    n = len(low)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    inside = np.arange(n) + length <= offsets[1:][text]
    change = ~inside
    change[:1] = True
    change[1:] |= low[1:] != low[:-1]
    begins = offsets[:-1]
    change[begins[begins < n]] = True
    edges = np.append(np.flatnonzero(change), n)
    start, count = edges[:-1], np.diff(edges)
    use = inside[start] if n else np.zeros(0, bool)
    start, count = start[use], count[use]
    parts = -(-count // SEGMENT)
    if len(parts) and parts.max() > 1:
        k = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        start, count = np.repeat(start, parts) + k * SEGMENT, np.minimum(np.repeat(count, parts) - k * SEGMENT, SEGMENT)
    return text[start], start, count, low[start], source.span_hash(start, start + count + length - 1)


def _first_ids(route, key, doc):
    """Order by (route, key, doc), group starts of (route, key) in it, and each entry's smallest doc."""
    order = np.lexsort((doc, key, route))
    begins = packing.group_starts(route[order], key[order])
    sizes = np.diff(np.append(begins, len(order)))
    return order, begins, np.repeat(doc[order][begins], sizes)


def _scatter(n_buckets: int, length: int, seed: int):
    """Task side: segments of whole texts, one packed row per bucket."""

    def flush(gathered) -> Iterator[pa.RecordBatch]:
        doc, start, count, route, key = (np.concatenate(x) for x in zip(*gathered))
        order, _, first = _first_ids(route, key, doc)
        copy = np.zeros(len(doc), dtype=bool)
        copy[order] = doc[order] > first
        bucket = np.where(copy, hashing.mix(doc.astype(np.uint64)), route >> np.uint64(32)) % np.uint64(n_buckets)
        order, edges = packing.by_bucket(bucket.astype(np.int64), n_buckets)
        rows = []
        for b in range(n_buckets):
            own = order[edges[b]:edges[b + 1]]
            if len(own):
                at, old = own[~copy[own]], own[copy[own]]
                rows.append((b, packing.pack([route[at].astype(np.uint32), key[at]], [doc[at], start[at], count[at]]),
                             packing.pack([], [doc[old], start[old], count[old]])))
        columns = list(zip(*rows))
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.binary()), pa.array(columns[2], pa.binary())],
            ["bucket", "segments", "copies"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, n = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, _, data, offsets in hashing.text_chunks(batch.column(1)):
                text, start, count, route, key = _segments(data, offsets, length, seed)
                if len(text):
                    gathered.append((ids[first + text], (start - offsets[text]).astype(np.int64),
                                     count.astype(np.int64), route, key))
                    n += len(text)
                if n >= GATHER:
                    yield from flush(gathered)
                    gathered, n = [], 0
        if gathered:
            yield from flush(gathered)

    return run


def _span_rows(doc: np.ndarray, spans: np.ndarray, routes: np.ndarray | None, compare: bool) -> pa.Table:
    """One row per document with the lists of its spans."""
    order = np.argsort(doc, kind="stable")
    begins = packing.group_starts(doc[order])
    edges = pa.array(np.append(begins, len(doc)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(edges, pa.array((x if x is not None else np.zeros(len(doc), np.int64))[order]))
             for x in (spans, routes)]
    return pa.table({"doc": pa.array(doc[order][begins], pa.int64()),
                     "compare": pa.array(np.full(len(begins), compare)), "spans": lists[0], "routes": lists[1]})


def _span(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    return (start.astype(np.int64) << 24) | size.astype(np.int64)


def _gather(n_buckets: int, length: int):
    """Bucket side: copies of an earlier segment are spans to remove; differing segments of one route are compared."""

    def run(table: pa.Table) -> pa.Table:
        bucket = table.column("bucket")[0].as_py()
        old = packing.unpack_all(table.column("copies").to_pylist(), [], [np.int64] * 3)
        route, key, doc, start, count = packing.unpack_all(
            table.column("segments").to_pylist(), [np.uint32, np.uint64], [np.int64] * 3)
        order, begins, first = _first_ids(route, key, doc)
        route, doc, start, count = route[order], doc[order], start[order], count[order]
        copy = doc > first
        removed = _span_rows(np.concatenate([old[0], doc[copy]]),
                             _span(np.concatenate([old[1], start[copy]]), np.concatenate([old[2], count[copy]]) + length - 1),
                             None, False)
        groups = packing.group_starts(route[begins])  # of the distinct segments, by route
        n_segments = np.diff(np.append(groups, len(begins)))
        different = np.repeat(np.repeat(n_segments, n_segments), np.diff(np.append(begins, len(order))))
        at = np.flatnonzero(~copy & (different > 1))
        wide = different[at] > WIDE
        # A route is known by its bucket and its lower bits; its sign says how to deal it out.
        name = (np.int64(bucket) << 32 | route[at].astype(np.int64)) + 1
        return pa.concat_tables([removed, _span_rows(doc[at], _span(start[at], count[at]), np.where(wide, -name, name), True)])

    return run


def _cut(n_buckets: int, length: int):
    """The bytes of the segments to compare, one packed row per bucket and batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            spans, routes = (batch.column(k).combine_chunks() if isinstance(batch.column(k), pa.ChunkedArray)
                             else batch.column(k) for k in (2, 3))
            edges = np.asarray(spans.offsets)
            all_spans, all_routes = np.asarray(spans.values), np.asarray(routes.values)
            for first, end, data, offsets in hashing.text_chunks(batch.column(1)):
                rows = slice(edges[first], edges[end])
                span, route = all_spans[rows], all_routes[rows]
                if not len(span):
                    continue
                text = np.repeat(np.arange(end - first), np.diff(edges[first:end + 1]))
                start, count = span >> 24, span & 0xFFFFFF
                wide = route < 0
                if wide.any():  # string by string
                    k = np.where(wide, count, 1)
                    step = np.arange(k.sum()) - np.repeat(np.cumsum(k) - k, k)
                    text, start, wide = np.repeat(text, k), np.repeat(start, k) + step, np.repeat(wide, k)
                    count, route = np.where(wide, 1, np.repeat(count, k)), np.repeat(route, k)
                size = count + length - 1
                at = offsets[text] + start
                where = np.abs(route).astype(np.uint64)
                if wide.any():
                    where[wide] = hashing.Bytes(data).span_hash(at[wide], at[wide] + length)
                order, cuts = packing.by_bucket((hashing.mix(where) % np.uint64(n_buckets)).astype(np.int64), n_buckets)
                out = []
                for b in np.flatnonzero(np.diff(cuts)):
                    own = order[cuts[b]:cuts[b + 1]]
                    total = np.cumsum(size[own])
                    letters = data[np.repeat(at[own] - total + size[own], size[own]) + np.arange(total[-1])]
                    out.append((b, packing.pack([], [ids[first + text[own]], start[own], count[own]]), letters.tobytes()))
                columns = list(zip(*out))
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.binary()),
                                                  pa.array(columns[2], pa.binary())], ["bucket", "segments", "letters"])

    return run


def _characters(text: np.ndarray, at: np.ndarray, used: int) -> np.ndarray:
    """Eight bytes from each position as one number that sorts like them; bytes from ``used`` on count as zero."""
    value = np.lib.stride_tricks.sliding_window_view(text, 8)[at].view(">u8").ravel().astype(np.uint64)
    return value if used >= 8 else value & np.uint64((1 << 64) - (1 << 8 * (8 - used)))


def deep_shallow_sort(text: np.ndarray, starts: np.ndarray, length: int,
                      shallow: int = SHALLOW) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``length`` bytes.

    Returns their order and where classes of equal suffixes begin in it. ``text``
    must hold ``length`` + 8 bytes from each start on.
    """
    order = np.arange(len(starts))
    group = np.zeros(len(starts), dtype=np.int64)
    live = np.arange(len(starts))  # places in ``order`` whose suffix has an equal so far
    depth = 0
    while depth < min(shallow, length) and len(live):  # multikey quicksort, eight bytes at a time
        key = _characters(text, starts[order[live]] + depth, length - depth)
        by = np.argsort(key) if depth == 0 else np.lexsort((key, group[live]))
        order[live] = order[live][by]
        live, group = _split(live, group, group[live][by], key[by])
        depth += 8
    while depth < length and len(live):  # blind tries, all groups at once, a level at a time
        heads = packing.group_starts(group[live])
        sizes = np.diff(np.append(heads, len(live)))
        own, head = starts[order[live]], np.repeat(starts[order[live[heads]]], sizes)
        shared = np.full(len(live), length)
        for at in range(depth - depth % 8, length, 8):
            todo = np.flatnonzero(shared == length)
            differ = _characters(text, own[todo] + at, length - at) ^ _characters(text, head[todo] + at, length - at)
            hit = differ != 0
            shared[todo[hit]] = at + sum((differ[hit] < np.uint64(1 << 8 * k)).astype(np.int64) for k in range(1, 8))
        branch = np.repeat(np.minimum.reduceat(shared, heads), sizes)
        open_ = branch < length  # the other groups are equal to the end
        live, branch, own = live[open_], branch[open_], own[open_]
        if not len(live):
            break
        key = text[own + branch].astype(np.uint64)
        by = np.lexsort((key, group[live]))
        order[live] = order[live][by]
        live, group = _split(live, group, group[live][by], key[by])
    return order, packing.group_starts(group)


def _split(live, group, groups, key):
    """Give each run of equal keys inside a group its own number; keep the runs of two and more."""
    begins = packing.group_starts(groups, key)
    sizes = np.diff(np.append(begins, len(live)))
    # The place of a run's first member names it: unique, and rising along the order.
    group[live] = np.repeat(live[begins], sizes)
    return live[np.repeat(sizes, sizes) > 1], group


def _compare(length: int):
    """Bucket side: spans of the strings that an earlier document holds too."""

    def run(table: pa.Table) -> pa.Table:
        doc, start, count = packing.unpack_all(table.column("segments").to_pylist(), [], [np.int64] * 3)
        text = np.frombuffer(b"".join(table.column("letters").to_pylist()) + bytes(length + 8), dtype=np.uint8)
        size = count + length - 1
        segment = np.repeat(np.arange(len(doc)), count)
        step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        suffix = (np.cumsum(size) - size)[segment] + step
        order, begins = deep_shallow_sort(text, suffix, length)
        sizes = np.diff(np.append(begins, len(order)))
        owner = doc[segment]
        first = np.repeat(np.minimum.reduceat(owner[order], begins), sizes)
        repeated = np.zeros(len(order), dtype=bool)
        repeated[order] = owner[order] > first
        at = np.flatnonzero(repeated)
        runs = packing.group_starts(segment[at], at - np.arange(len(at)))
        lengths = np.diff(np.append(runs, len(at)))
        at = at[runs]
        return _span_rows(owner[at], _span(start[segment[at]] + step[at], lengths + length - 1), None, False)

    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, n_bytes, n_removed, n_spans = [], [], [], []
        for text, spans in zip(batch.column(1), batch.column(2)):
            data = (text.as_buffer() or b"") if text.is_valid else b""
            size, parts, at, gone, runs = len(data), [], 0, 0, 0
            if spans.is_valid and len(spans):
                span = np.sort(np.asarray(spans.values))
                start, end = span >> 24, np.maximum.accumulate((span >> 24) + (span & 0xFFFFFF))
                first = np.flatnonzero(np.append(True, start[1:] > end[:-1]))
                last = np.append(first[1:], len(start)) - 1
                view = memoryview(data)
                for a, b in zip(start[first].tolist(), end[last].tolist()):
                    parts.append(view[at:a])
                    at, gone, runs = b, gone + b - a, runs + 1
                parts.append(view[at:])
                data = b"".join(parts)
            kept.append(bytes(data))
            n_bytes.append(size)
            n_removed.append(gone)
            n_spans.append(runs)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (n_bytes, n_removed, n_spans))],
            ["doc", "kept", "n_bytes", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                   seed: int = SEED) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts in a document with a smaller id.

    Strings are judged on the input, not on what is left, and never cross documents.
    Returns one row per input row: ``id_col``, kept (binary: the remaining bytes,
    which can begin inside a character), n_bytes, n_removed and n_spans (maximal
    removed runs). Other input columns are ignored, whatever their names.

    A null text is empty. Ids are whole numbers and name one text each; an exact
    copy of a row gets the same result as the row. A row without id is neither
    searched nor changed. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    n = buckets(spark)
    source = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    known = source.filter(F.col("doc").isNotNull() & (F.octet_length("text") >= length))
    marks = stored(
        known.mapInArrow(_scatter(n, length, seed), "bucket int, segments binary, copies binary")
        .groupBy("bucket").applyInArrow(_gather(n, length), _MARKS), "repeated_segments")

    def lists(df: DataFrame, *columns: str) -> DataFrame:
        return df.groupBy("doc").agg(*(F.flatten(F.collect_list(c)).alias(c) for c in columns))

    compared = (source.join(lists(marks.filter("compare"), "spans", "routes"), "doc")
                .select("doc", "text", "spans", "routes")
                .mapInArrow(_cut(n, length), "bucket int, segments binary, letters binary")
                .groupBy("bucket").applyInArrow(_compare(length), _MARKS))
    spans = lists(marks.filter("not compare").select("doc", "spans").union(compared.select("doc", "spans")), "spans")
    return (source.join(spans, "doc", "left").select("doc", "text", "spans")
            .mapInArrow(_remove, "doc long, kept binary, n_bytes long, n_removed long, n_spans long")
            .withColumnRenamed("doc", id_col))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how much of it earlier documents already hold, and a digest of the rest."""
    return (remove_repeats(tables.read_table(spark, data_dir, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
