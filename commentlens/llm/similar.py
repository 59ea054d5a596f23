"""Group documents whose sets of word shingles are similar (exact Jaccard join).

Two sets can only reach the required similarity if they share one of their rarest
shingles, so only these go into the inverted lists that suggest pairs:

1. Shingles found in many documents of some task are counted; they come last in the
   order that says which shingles of a set are its rarest. Any order gives the same
   result, this one keeps passages that many documents quote out of the lists. The
   first shingle of this order that two sets share bounds their overlap by what is left
   of each set from there on, so a list only keeps members that can link with another one.
2. The member with the smallest id heads its list. Each document is paired with the
   head of most of its lists; the links confirmed among these pairs already join
   large groups of near copies, and a second round pairs what is left of them.
3. Then every list is paired in full, but only across the groups found so far.

Suggested pairs first compare bit vectors of their sets: each bit says whether an odd
number of shingles fall on it, so sets differ in at least as many shingles as bits. That
bounds the overlap from above. What remains is a T-occurrence search: a document is looked up among its
partners by merging the short inverted lists of its shingles with a heap and probing
the long ones by binary search (DivideSkip), keeping partners that reach the overlap.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commentlens.llm import hashing, packing
from commentlens.llm.components import components
from commentlens.llm.storage import buckets, stored
from commentlens.sources import tables

SHINGLE, PERCENT = 4, 85
#: Bits of the vector that bounds the overlap of two sets, in words of 64.
WORDS = 32
#: Sets with more shingles than this also get a longer vector; where too many fall on a bit, all sets look alike.
LARGE = 32 * WORDS
#: Words of the vector by which sets of more than LIST_LARGE shingles are compared inside a list.
LIST_WORDS, LIST_LARGE = 4 * WORDS, 64 * WORDS
#: Shingles are counted as common from this share of a task's documents on, at least COMMON_DOCS.
COMMON_SHARE, COMMON_DOCS = 0.001, 8
#: The most common shingles that every task knows; further ones are ordered like rare ones.
COMMON_KEPT = 200_000
#: Rounds of pairing documents with the heads of their lists before lists are paired in full.
HEAD_ROUNDS = 2
#: Partners of one document that are searched together.
TOGETHER = 500
GATHER = 2_000_000


def _shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text index, hash) of the distinct shingles of each text, sorted."""
    starts, ends, of = hashing.words(data, offsets, hashing.NON_SPACE)
    word = hashing.Bytes(data, lower=True).span_hash(starts, ends)
    n_words = np.diff(of)
    text = np.repeat(np.arange(len(n_words)), n_words)
    parts = []
    for n in range(1, size + 1):  # a text with fewer words is one shingle
        h = hashing.word_windows(word, n)
        use = (np.arange(len(h)) == of[:-1][text[:len(h)]]) & (n_words[text[:len(h)]] == n) if n < size else (
            np.arange(len(h)) + n <= of[1:][text[:len(h)]])
        parts.append((text[:len(h)][use], h[use]))
    text, h = (np.concatenate(x) for x in zip(*parts))
    order = np.lexsort((h, text))
    text, h = text[order], h[order]
    first = packing.group_starts(text, h)
    return text[first], h[first]


def _common(size: int):
    """Task side: shingles that occur in many of the task's documents."""

    def flush(found: list[np.ndarray], n_docs: int) -> pa.RecordBatch:
        h = np.sort(np.concatenate(found))
        first = packing.group_starts(h)
        n = np.diff(np.append(first, len(h)))
        often = n >= max(COMMON_DOCS, COMMON_SHARE * n_docs)
        return pa.RecordBatch.from_arrays([pa.array(h[first][often].view(np.int64)), pa.array(n[often])], ["shingle", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n, n_docs = [], 0, 0
        for batch in batches:
            for first, end, data, offsets in hashing.text_chunks(batch.column(0)):
                found.append(_shingles(data, offsets, size)[1])
                n, n_docs = n + len(found[-1]), n_docs + end - first
                if n >= GATHER:
                    yield flush(found, n_docs)
                    found, n, n_docs = [], 0, 0
        if found:
            yield flush(found, n_docs)

    return run


def _needed(percent: int, n):
    """The overlap that a set of ``n`` needs at least with any similar set."""
    return -(-percent * n // 100)


def _sizes_fit(percent: int, na: np.ndarray, nb: np.ndarray) -> np.ndarray:
    """Whether sets of these sizes would link if the larger one held the smaller."""
    return 100 * np.minimum(na, nb) >= percent * np.maximum(na, nb)


def _odd_bits(h: np.ndarray, row: np.ndarray | int, n_rows: int, words: int) -> np.ndarray:
    """A bit vector per row: which bits an odd number of its shingles fall on. ``words`` is a power of two."""
    out = np.zeros(n_rows * words, np.uint64)
    np.bitwise_xor.at(out, row * words + ((h >> np.uint64(38)) % np.uint64(words)).astype(np.int64),
                      np.uint64(1) << (h >> np.uint64(32) & np.uint64(63)))
    return out.reshape(n_rows, words)


def _fine(h: np.ndarray) -> bytes | None:
    """A longer bit vector, with four bits or more per shingle; None for small sets."""
    return None if len(h) <= LARGE else _odd_bits(h, 0, 1, 1 << (len(h) // 16).bit_length()).tobytes()


def _folded(vector: bytes, words: int) -> np.ndarray:
    """A bit vector as the shorter one that the same set has."""
    return np.bitwise_xor.reduce(np.frombuffer(vector, np.uint64).reshape(-1, words), axis=0)


def _signatures(size: int, percent: int, common):
    """Task side: size, digest and bit vectors of each set, and its rarest shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, often = common.value
        for batch in batches:
            for first, end, data, offsets in hashing.text_chunks(batch.column(1)):
                n_texts = end - first
                text, h = _shingles(data, offsets, size)
                n = np.bincount(text, minlength=n_texts)
                edges = np.append(0, np.cumsum(n))
                total = np.append(np.uint64(0), np.cumsum(hashing.mix(h)))
                odd = _odd_bits(h, text, n_texts, WORDS)
                fine = [_fine(h[a:b]) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
                large = [_folded(x, LIST_WORDS).tobytes() if k > LIST_LARGE else None for x, k in zip(fine, n.tolist())]
                weight = np.zeros(len(h), np.int64)
                if len(known):
                    place = np.minimum(np.searchsorted(known, h), len(known) - 1)
                    weight = np.where(known[place] == h, often[place], 0)
                order = np.lexsort((h, weight, text))
                rare = np.arange(len(h)) - edges[text] < (n - _needed(percent, n) + 1)[text]
                rare_edges = np.append(0, np.cumsum(np.bincount(text[rare], minlength=n_texts)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n_texts), pa.array(n, pa.int64()),
                     pa.array((total[edges[1:]] - total[edges[:-1]]).view(np.int64)),
                     pa.FixedSizeBinaryArray.from_buffers(pa.binary(8 * WORDS), n_texts, [None, pa.py_buffer(odd)]).cast(pa.binary()),
                     pa.array(fine, pa.binary()), pa.array(large, pa.binary()),
                     pa.ListArray.from_arrays(pa.array(rare_edges, pa.int32()), pa.array(h[order][rare].view(np.int64)))],
                    ["id", "n", "digest", "bits", "fine", "large", "rare"])

    return run


def _first_of_class(route, digest, doc):
    """Places of the smallest document of each (route, digest), sorted by route and document."""
    order = np.lexsort((doc, digest, route))
    order = order[packing.group_starts(route[order], digest[order])]
    return order[np.lexsort((doc[order], route[order]))]


def _scatter(n_buckets: int):
    """Task side: rarest shingles dealt into buckets; equal sets count once."""

    def flush(parts) -> pa.RecordBatch:
        route, digest, doc, n, place = (np.concatenate(x) for x in zip(*parts))
        keep = np.sort(_first_of_class(route, digest, doc))
        route, digest, doc, n, place = route[keep], digest[keep], doc[keep], n[keep], place[keep]
        order, edges = packing.by_bucket(((route >> np.uint64(32)) % np.uint64(n_buckets)).astype(np.int64), n_buckets)
        rows = [(b, packing.pack([route[own].astype(np.uint32), digest[own]], [doc[own], n[own], place[own]]))
                for b in range(n_buckets) if len(own := order[edges[b]:edges[b + 1]])]
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())],
                                          ["bucket", "entries"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, total = [], 0
        for batch in batches:
            doc, n, digest = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(3))
            rare = batch.column(3)
            edges = np.asarray(rare.offsets, np.int64)
            counts = np.diff(edges)
            place = np.arange(counts.sum()) - np.repeat(edges[:-1] - edges[0], counts)
            parts.append((np.asarray(rare.flatten()).view(np.uint64), *(np.repeat(x, counts) for x in (digest, doc, n)), place))
            total += counts.sum()
            if total >= GATHER:
                yield flush(parts)
                parts, total = [], 0
        if total:
            yield flush(parts)

    return run


def _range_max(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The greatest of ``values[low:high]`` for each pair of bounds, -1 where there is none."""
    length, out = high - low, np.full(len(low), -1, np.int64)
    width, greatest = 1, values  # of this many values from each place on
    while len(out) and width <= length.max():
        now = np.flatnonzero((length >= width) & (length < 2 * width))
        out[now] = np.maximum(greatest[low[now]], greatest[high[now] - width])
        greatest, width = np.maximum(greatest[:-width], greatest[width:]), 2 * width
    return out


def _has_partner(percent: int, route: np.ndarray, n: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Whether a member's set can link with that of another member of its list.

    ``place`` is where the list's shingle stands in the order of the set. If it is the first one that
    two sets share, they share no more than what follows it in either. ``route`` is sorted.
    """
    largest = np.clip((100 + percent) * (n - place) // percent - n, 0, (1 << 31) - 1)  # size of a partner
    order = np.lexsort((n, route))
    route, n, largest = route[order].astype(np.int64) << 31, n[order], largest[order]
    at = np.arange(len(n))
    begin, end = np.searchsorted(route, route), np.searchsorted(route + n, route + largest, side="right")
    accepted = np.maximum(_range_max(largest, begin, np.minimum(at, end)), _range_max(largest, at + 1, end))
    out = np.zeros(len(n), bool)
    out[order] = accepted >= n
    return out


def _lists(percent: int):
    """Bucket side: the inverted lists, with the members that can link with another one."""

    def run(table: pa.Table) -> pa.Table:
        bucket = table.column("bucket")[0].as_py()
        route, digest, doc, n, place = packing.unpack_all(table.column("entries").to_pylist(), [np.uint32, np.int64], [np.int64] * 3)
        keep = _first_of_class(route, digest, doc)
        keep = keep[_has_partner(percent, route[keep], n[keep], place[keep])]
        route, doc, n = route[keep], doc[keep], n[keep]
        begins = packing.group_starts(route)
        head = np.repeat(begins, np.diff(np.append(begins, len(route))))
        head = np.where(_sizes_fit(percent, n, n[head]), head, np.arange(len(n)))  # who cannot link with the head has none
        return pa.table({"list": np.int64(bucket) << 32 | route.astype(np.int64), "id": doc, "n": n, "head": doc[head]})

    return run


def _can_link(percent: int, na, nb, bits_a: np.ndarray, bits_b: np.ndarray) -> np.ndarray:
    """Whether sets of these sizes and bit vectors can overlap enough."""
    apart = np.bitwise_count(bits_a ^ bits_b).sum(axis=-1, dtype=np.int64)
    most = np.minimum((na + nb - apart) // 2, np.minimum(na, nb))  # the vector of a large set is full and tells little
    return 100 * most >= percent * (na + nb - most)


def _bit_vectors(column, words: int = WORDS) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, words)


def _can_link_fine(percent: int, na: int, nb: int, fine_a: bytes | None, fine_b: bytes | None) -> bool:
    """:func:`_can_link` by the longer vectors, where both sets have one; the longer of two is folded to the other's length."""
    if fine_a is None or fine_b is None:
        return True
    words = min(len(fine_a), len(fine_b)) // 8
    return bool(_can_link(percent, na, nb, _folded(fine_a, words), _folded(fine_b, words)))


def _possible(percent: int):
    """Keep pairs whose bit vectors allow the required overlap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                na, nb = (batch.column(k).to_numpy() for k in (2, 3))
                keep = _can_link(percent, na, nb, *(_bit_vectors(batch.column(k)) for k in (4, 5)))
                for i in np.flatnonzero(keep).tolist():
                    keep[i] = _can_link_fine(percent, int(na[i]), int(nb[i]), batch.column(6)[i].as_py(), batch.column(7)[i].as_py())
                yield batch.select([0, 1]).filter(pa.array(keep))

    return run


def _across(percent: int):
    """Bucket side: pairs of one list and different groups whose bit vectors allow the required overlap."""

    def run(table: pa.Table, vectors: pa.Table) -> pa.Table:
        table, vectors = table.sort_by([("list", "ascending"), ("n", "ascending")]), vectors.sort_by("doc")
        name, doc, n, root = (table.column(c).to_numpy() for c in ("list", "id", "n", "root"))
        place = np.searchsorted(vectors.column("doc").to_numpy(), doc)
        bits = _bit_vectors(vectors.column("bits"))
        is_large = vectors.column("large").is_valid().to_numpy()
        large, large_place = _bit_vectors(vectors.column("large").drop_null(), LIST_WORDS), np.cumsum(is_large) - 1
        found, step = [np.zeros((0, 2), np.int64)], 1
        first = np.arange(len(name) - 1)
        while True:  # every member with the next one, then with the one after that, in all lists at once
            first = first[:np.searchsorted(first, len(name) - step)]
            first = first[name[first] == name[first + step]]
            first = first[_sizes_fit(percent, n[first], n[first + step])]  # those after that one are larger still
            if not len(first):
                break
            use = first[root[first] != root[first + step]]
            for k in range(0, len(use), 20_000):
                i = use[k:k + 20_000]
                j = i + step
                i = i[_can_link(percent, n[i], n[j], bits[place[i]], bits[place[j]])]
                a, b = place[i], place[i + step]
                both = np.flatnonzero(is_large[a] & is_large[b])
                fits = np.ones(len(i), bool)
                fits[both] = _can_link(percent, n[i[both]], n[i[both] + step], *(large[large_place[x[both]]] for x in (a, b)))
                i = i[fits]
                found.append(np.sort(np.stack([doc[i], doc[i + step]], axis=1), axis=1))
            step += 1
        pairs = np.unique(np.concatenate(found), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return run


def t_occurrence(query: np.ndarray, sets: list[np.ndarray], percent: int) -> list[int]:
    """Which of ``sets`` are similar enough to ``query``; all are sorted arrays of distinct values."""
    sizes = np.array([len(s) for s in sets])
    member = np.repeat(np.arange(len(sets)), sizes)
    value = np.concatenate(sets)
    place = np.searchsorted(query, value)
    hit = query[np.minimum(place, len(query) - 1)] == value
    place, member = place[hit], member[hit]
    order = np.argsort(place, kind="stable")  # one list of members per value of the query
    member, edges = member[order], np.searchsorted(place[order], np.arange(len(query) + 1))
    needed = -(-percent * (len(query) + sizes) // (100 + percent))
    by_length = np.argsort(np.diff(edges), kind="stable")
    n_long = min(int(needed.min()), len(query)) - 1  # a similar set is in one short list at least
    short = [member[edges[i]:edges[i + 1]].tolist() for i in by_length[:len(query) - n_long]]
    merged = [(k, len(list(same))) for k, same in groupby(heapq.merge(*short))]
    if not merged:
        return []
    found, count = (np.array(x) for x in zip(*merged))
    for i in by_length[len(query) - n_long:]:
        long = member[edges[i]:edges[i + 1]]
        if len(long):
            count += long[np.minimum(np.searchsorted(long, found), len(long) - 1)] == found
    return found[count >= needed[found]].tolist()


def _confirm(size: int, percent: int):
    """Block side: search one document among its partners."""

    def run(table: pa.Table) -> pa.Table:
        texts = table.column("text").combine_chunks()
        ids = table.column("id").to_pylist()
        a = table.column("a")[0].as_py()
        sets: list[np.ndarray] = []
        for first, end, data, offsets in hashing.text_chunks(texts):
            text, h = _shingles(data, offsets, size)
            sets += np.split(h, np.searchsorted(text, np.arange(1, end - first)))
        at = ids.index(a)
        query = sets.pop(at)
        ids.pop(at)
        found = t_occurrence(query, sets, percent) if sets and len(query) else []
        return pa.table({"a": pa.array([a] * len(found), pa.int64()), "b": pa.array([ids[k] for k in found], pa.int64())})

    return run


def _possible_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose bit vectors allow the required overlap.

    Pairs are stored first, so that Spark knows their size and need not shuffle the sets for few of them.
    """
    side = lambda x: sets.select(F.col("id").alias(x), *(F.col(c).alias(f"{c}{x}") for c in ("n", "bits", "fine")))
    return (stored(pairs, "pairs").join(side("a"), "a").join(side("b"), "b")
            .select("a", "b", "na", "nb", "bitsa", "bitsb", "finea", "fineb")
            .mapInArrow(_possible(percent), "a long, b long"))


def _links(possible: DataFrame, source: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) that are similar enough."""
    possible = stored(possible, "possible_pairs")
    blocks = possible.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / TOGETHER).alias("blocks"))
    partners = possible.join(blocks, "a").select("a", F.col("b").alias("id"), F.pmod(F.xxhash64("b"), "blocks").alias("block"))
    searched = blocks.select("a", F.col("a").alias("id"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    wanted = stored(partners.union(searched), "searches")  # its size is known now: few searches don't shuffle all texts
    return (wanted.join(source, "id").select("a", "block", "id", "text")
            .groupBy("a", "block").applyInArrow(_confirm(size, percent), "a long, b long"))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE,
                   percent: int = PERCENT) -> DataFrame:
    """Group documents that are linked by similar texts, directly or through others.

    A text's set holds its distinct runs of ``size`` words (separated by ASCII white
    space, ASCII letters in lower case); a shorter text is one shingle. Two texts are
    linked when their sets share at least ``percent`` percent of their union. Returns
    one row per input row: ``id_col``, n_shingles and component_id (the smallest id
    that links lead to, its own included). Other columns are ignored.

    Null texts and texts without words have no shingles and no links. Ids are whole
    numbers and name one text each; a row without id has no links and no component.
    An empty table gives an empty result.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    counts = (source.select("text").mapInArrow(_common(size), "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
              .orderBy(F.desc("n"), "shingle").limit(COMMON_KEPT).toPandas())
    known = counts["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(known)
    common = spark.sparkContext.broadcast((known[order], counts["n"].to_numpy(np.int64)[order]))
    sets = stored(source.mapInArrow(_signatures(size, percent, common), "id long, n long, digest long, bits binary, fine binary, large binary, rare array<long>"), "shingle_sets")

    named = sets.filter("id is not null and n > 0")
    lists = stored(named.select("id", "n", "digest", "rare").mapInArrow(_scatter(buckets(spark)), "bucket int, entries binary")
                   .groupBy("bucket").applyInArrow(_lists(percent), "list long, id long, n long, head long"), "shingle_lists")
    links = group = None
    for _ in range(HEAD_ROUNDS):
        heads = lists.filter("id != head").select("id", "head")
        if group is not None:  # only heads of other groups
            root = lambda x: group.select(F.col("node").alias(x), F.col("root").alias(f"{x}_root"))
            heads = heads.join(root("id"), "id", "left").join(root("head"), "head", "left").filter(
                F.coalesce("id_root", "id") != F.coalesce("head_root", "head"))
        best = F.max(F.struct("n", (-F.col("head")).alias("head"))).alias("best")
        heads = heads.groupBy("id", "head").agg(F.count(F.lit(1)).alias("n")).groupBy("id").agg(best)
        heads = heads.select((-F.col("best.head")).alias("a"), F.col("id").alias("b"))
        found = _links(_possible_pairs(heads, named, percent), source, size, percent)
        links = stored(found if links is None else links.union(found), "head_links")
        group = components(links)

    member = lists.join(group.withColumnRenamed("node", "id"), "id", "left").select("list", "id", "n", F.coalesce("root", "id").alias("root"))
    mixed = member.groupBy("list").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count(F.lit(1)).alias("members"),
                                       F.min("id").alias("a"), F.max("id").alias("b")).filter("low < high")
    mixed = stored(mixed.select("list", "members", "a", "b"), "mixed")
    # A list of two is one pair. Two texts often share many such lists, and one pair takes less room than a vector per list.
    twos = mixed.filter("members = 2").select("a", "b")
    member = stored(member.join(mixed.filter("members > 2").select("list"), "list")
                    .withColumn("bucket", F.pmod(F.xxhash64("list"), F.lit(buckets(spark, 3)))), "mixed_lists")
    vectors = member.select("bucket", "id").distinct().join(named.select("id", "bits", "large"), "id")
    vectors = vectors.select(F.col("bucket").alias("part"), F.col("id").alias("doc"), "bits", "large")
    across = (member.groupBy("bucket").cogroup(vectors.groupBy("part"))
              .applyInArrow(_across(percent), "a long, b long").union(twos).distinct())
    group = components(links.union(_links(_possible_pairs(across, named, percent), source, size, percent)))

    classes = named.groupBy("digest").agg(F.min("id").alias("first"))
    roots = classes.join(group, F.col("first") == F.col("node"), "left").select("digest", F.coalesce("root", "first").alias("root"))
    return sets.select("id", "n", "digest").join(roots, "digest", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull() & (F.col("n") > 0), F.col("root")).otherwise(F.col("id")).alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return similar_groups(tables.read_table(spark, data_dir, "documents"))


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without those that are similar to a row with a smaller id, directly or through others.

    Rows that share an id are one document, of which the row with the smallest text
    stays. Rows without id all stay.
    """
    groups = similar_groups(docs, id_col, text_col, size, percent).filter(F.col(id_col).isNotNull())
    # Stored: it is read twice, and its size decides whether the texts must move.
    special = stored(groups.groupBy(F.col(id_col).alias("_id")).agg((F.min("component_id") < F.col("_id")).alias("extra"), F.count(F.lit(1)).alias("n"))
                     .filter("extra or n > 1"), "extra_documents")
    single = docs.join(special, F.col(id_col) == F.col("_id"), "left_anti")
    repeated = special.filter("not extra")
    if repeated.isEmpty():
        return single
    first = Window.partitionBy(id_col).orderBy(text_col)
    repeated = docs.join(repeated, F.col(id_col) == F.col("_id"), "left_semi")
    return single.unionByName(repeated.withColumn("_place", F.row_number().over(first)).filter("_place = 1").drop("_place"))
