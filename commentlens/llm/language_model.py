"""Score documents by cross-entropy difference between two n-gram models.

The target model is trained on chosen documents, the background model on a random
share of all documents that is as large. Both are interpolated bigram models over one
vocabulary, and count every word, every context and every pair of words by itself. A
document's score is the mean difference of its words' losses; the lower, the more it
reads like the target. A model that has seen the document forgets it before it is
scored, so that the score tells its style and not that it was chosen.

Tasks gather texts into blocks and send each item of a block (a word, a context or a
pair) once to the bucket of its hash, with its counts. The bucket sums them over all
blocks and sends the sums back, so a common word is no more work than a rare one.
Items are told apart by 47 bits: among a billion, about one in 140,000 shares its
counts with another. Sorted hashes travel as differences, in half the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.llm import hashing, packing
from commentlens.llm.storage import buckets, stored
from commentlens.sources import tables

#: How many observations the less specific distribution counts for.
PAIR_PRIOR, WORD_PRIOR = 20.0, 1.0
#: Words in a block; a longer text is a block of its own.
GATHER = 1_500_000
#: Bits of a hash; the last one tells words from contexts and pairs.
HASH_BITS = 48
WORD = np.uint64(1)
_CUT = np.uint64(64 - HASH_BITS)
#: What a text is part of: bits of its ``sides``.
BACKGROUND, TARGET = 1, 2
#: Ids of chosen documents that are sent to every executor; with more, the texts are moved to them.
SENT_IDS = 2_000_000


def _items(words: np.ndarray, used: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The sorted items of a block, and where each running word finds itself, its context and its pair.

    ``words`` are the hashes of distinct words, ``used`` says which of them follow each
    other, ``lengths`` how many belong to each text. The start of a text is a context too.
    """
    before = np.append(0, used[:-1] + 1)[:len(used)]
    before[(np.cumsum(lengths) - lengths)[lengths > 0]] = 0
    contexts = np.append(np.uint64(0), words)
    pairs, pair = np.unique(hashing.mix(contexts[before] * np.uint64(3) + words[used]) >> _CUT, return_inverse=True)
    items = np.concatenate([words | WORD, (hashing.mix(contexts + np.uint64(1)) >> _CUT) & ~WORD, pairs & ~WORD])
    order = np.argsort(items)
    place = np.empty(len(items), np.int32)
    place[order] = np.arange(len(items), dtype=np.int32)
    return items[order], [place[used], place[len(words) + before], place[len(words) + len(contexts) + pair]]


def _pack_counts(*counts: np.ndarray) -> bytes:
    return packing.pack([], [np.cumsum(n, dtype=np.int64) for n in counts])


def _unpack_counts(value: bytes, n: int) -> list[np.ndarray]:
    return [np.diff(total, prepend=0) for total in packing.unpack(value, [], [np.int64] * n)]


def _pack_hashes(ordered: np.ndarray) -> bytes:
    return packing.pack([], [ordered.view(np.int64)])


def _unpack_hashes(value: bytes) -> np.ndarray:
    return packing.unpack(value, [], [np.int64])[0].view(np.uint64)


def _deal(n_buckets: int, score: bool):
    """Rows of items for every bucket and, if texts are to be scored, one row with the texts of each block."""
    edges = np.array([(k << HASH_BITS) // n_buckets for k in range(n_buckets)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(number: int) -> Iterator[pa.RecordBatch]:
            words, used = np.unique(np.concatenate([g[0] for g in gathered]), return_inverse=True)
            lengths, sides = (np.concatenate([g[k] for g in gathered]) for k in (1, 2))
            items, places = _items(words, used, lengths)
            side_of = np.repeat(sides, lengths)
            counts = [sum(np.bincount(p[(side_of & side) > 0], minlength=len(items)) for p in places) for side in (BACKGROUND, TARGET)]
            cut = np.append(np.searchsorted(items, edges), len(items))
            ids = pa.chunked_array([g[3] for g in gathered]).combine_chunks()
            name = (TaskContext.get().partitionId() << 32) + number if score else None
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.list_(ids.type)]
            names = ["bucket", "block", "hashes", "counts", "lengths", "ids"]
            for k, (a, b) in enumerate(zip(cut[:-1], cut[1:])):
                row = [k, name, _pack_hashes(items[a:b]), _pack_counts(*(n[a:b] for n in counts)), None, None]
                yield pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, kinds)], names)
            if score:
                row = [-1 - name, name, _pack_hashes(words), _pack_counts(used), _pack_counts(lengths, sides)]
                yield pa.RecordBatch.from_arrays([*(pa.array([x], kind) for x, kind in zip(row, kinds)),
                                                  pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)], names)

        gathered, n, number = [], 0, 0
        for batch in batches:
            sides = batch.column(2).to_numpy(zero_copy_only=False)
            for first, end, data, offsets in hashing.text_chunks(batch.column(1)):
                starts, ends, of = hashing.words(data, offsets, hashing.NON_SPACE)
                gathered.append((hashing.Bytes(data, lower=True).span_hash(starts, ends) >> _CUT, np.diff(of), sides[first:end],
                                 batch.column(0).take(pa.array(np.arange(first, end)))))
                n += len(starts)
                if n >= GATHER:
                    yield from block(number)
                    gathered, n, number = [], 0, number + 1
        if gathered:
            yield from block(number)

    return run


def _sum(table: pa.Table) -> pa.Table:
    """The counts of one bucket's items over all blocks, for each block that asked, and what they add to the totals.

    Texts have negative buckets and pass unchanged.
    """
    if table.column("bucket")[0].as_py() < 0:
        return table.append_column("totals", pa.nulls(len(table), pa.list_(pa.int64())))
    hashes = [_unpack_hashes(h) for h in table.column("hashes").to_pylist()]
    items, at = np.unique(np.concatenate(hashes), return_inverse=True)
    sent = [np.concatenate(side) for side in zip(*(_unpack_counts(c, 2) for c in table.column("counts").to_pylist()))]
    counts = [np.bincount(at, n, minlength=len(items)).astype(np.int64) for n in sent]
    words = (items & WORD) == WORD
    totals = [int((words & (counts[0] + counts[1] > 0)).sum()), *(int(n[words].sum()) for n in counts)]
    ends = np.cumsum([len(h) for h in hashes])
    rows = [(table.column("bucket")[0].as_py(), name, _pack_counts(*(n[at[end - len(h):end]] for n in counts)), totals)
            for name, h, end in zip(table.column("block").to_pylist(), hashes, ends) if name is not None]
    bucket, block, packed, totals = list(zip(*rows)) or [[]] * 4
    none = {name: pa.nulls(len(rows), table.schema.field(name).type) for name in ("hashes", "lengths", "ids")}
    return pa.table({"bucket": pa.array(bucket, pa.int64()), "block": pa.array(block, pa.int64()), "hashes": none["hashes"], "counts": pa.array(packed, pa.binary()),
                     "lengths": none["lengths"], "ids": none["ids"], "totals": pa.array(totals, pa.list_(pa.int64()))})


def _in_own_text(place: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How often each running item occurs in its own text."""
    _, at, n = np.unique(text.astype(np.int64) << 32 | place, return_inverse=True, return_counts=True)
    return n[at]


def _score(table: pa.Table) -> pa.Table:
    """The losses of one block's texts, by models that have not seen the text."""
    rows = sorted(table.select(["bucket", "hashes", "counts", "lengths", "totals"]).to_pylist(), key=lambda r: r["bucket"])
    texts, answers = rows[0], rows[1:]
    (used,), (lengths, sides) = _unpack_counts(texts["counts"], 1), _unpack_counts(texts["lengths"], 2)
    places = _items(_unpack_hashes(texts["hashes"]), used, lengths)[1]
    counts = [np.concatenate(side) for side in zip(*(_unpack_counts(r["counts"], 2) for r in answers))]
    vocabulary, *sizes = np.sum([r["totals"] for r in answers], axis=0)
    text, means = np.repeat(np.arange(len(lengths)), lengths), []
    seen = sides[text] > 0
    own = [np.zeros(len(text), np.int64) for _ in places]
    for n, place in zip(own, places):
        n[seen] = _in_own_text(place[seen], text[seen])
    for n, size, side in zip(counts, sizes, (BACKGROUND, TARGET)):
        known = (sides & side) > 0
        word, context, pair = (n[place] - mine * known[text] for place, mine in zip(places, own))
        others = (size - lengths * known)[text]
        alone = (word + WORD_PRIOR) / (others + WORD_PRIOR * (vocabulary + 1))  # one more for all unknown words
        loss = -np.log((pair + PAIR_PRIOR * alone) / (context + PAIR_PRIOR))
        means.append(np.bincount(text, loss, minlength=len(lengths)) / np.maximum(lengths, 1))
    background, target = means
    ids = table.column("ids").combine_chunks().flatten()
    return pa.table([ids, pa.array(lengths, pa.int64()), *(pa.array(x, pa.float64(), mask=lengths == 0) for x in (target, background, target - background))],
                    ["id", "n_words", "target_loss", "background_loss", "difference"])


def _share(sizes: DataFrame) -> float:
    """The target's share of all text, from (size, chosen)."""
    target, everything = sizes.agg(F.sum(F.when(F.col("chosen"), F.col("size"))), F.sum("size")).first()
    return (target or 0) / (everything or 1)


def cross_entropy_difference(docs: DataFrame, is_target: Column, id_col: str = "doc_id", text_col: str = "text",
                             training: DataFrame | None = None, share: float | None = None) -> DataFrame:
    """Score every row of ``docs``; ``is_target`` is the column that marks the target's texts in ``training``.

    ``training`` is ``docs`` itself unless given; only then are a row's own words
    left out of the models that score it. ``share`` is the part of the training rows,
    chosen by hash, that the background model learns from: as much text as the target
    has unless given. Returns ``id_col``, n_words, target_loss, background_loss (mean
    loss per word, in nats) and difference, one row per input row.

    Texts without words, null ones included, have null losses. Long texts are scored
    whole. Rows that repeat a text count as texts of their own. Without any target
    text, both models are uniform. Other columns are ignored. A repeated task must
    find its rows of ``docs`` in the same order, as it does in files.
    """
    kind, n_buckets = docs.select(id_col).dtypes[0][1], buckets(docs.sparkSession, 2)
    sent_row = f"bucket long, block long, hashes binary, counts binary, lengths binary, ids array<{kind}>"
    learned, chosen = docs if training is None else training, F.coalesce(is_target, F.lit(False))
    if share is None:
        share = _share(learned.select(chosen.alias("chosen"), F.octet_length(text_col).alias("size")))
    drawn = F.pmod(F.xxhash64(id_col, text_col), F.lit(1 << 30)) < F.lit(round(share * (1 << 30)))
    sides = F.when(drawn, BACKGROUND).otherwise(0) + F.when(chosen, TARGET).otherwise(0)

    def dealt(source: DataFrame, ids: Column, sides: Column, score: bool) -> DataFrame:
        return (source.select(ids.alias("id"), F.col(text_col).alias("text"), sides.cast("long").alias("sides"))
                .mapInArrow(_deal(n_buckets, score), sent_row))

    if training is None:
        sent = dealt(docs, F.col(id_col), sides, True)
    else:
        sent = dealt(docs, F.col(id_col), F.lit(0), True).union(dealt(training, F.lit(None).cast(kind), sides, False))
    return (sent.groupBy("bucket").applyInArrow(_sum, f"{sent_row}, totals array<long>")
            .groupBy("block").applyInArrow(_score, f"id {kind}, n_words long, target_loss double, background_loss double, difference double")
            .withColumnRenamed("id", id_col))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each document reads like the documents labelled as good."""
    docs = tables.read_table(spark, data_dir, "documents").select("doc_id", "text")
    good = stored(tables.read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id").distinct(), "good_documents")
    few = good.count() <= SENT_IDS
    good = good.withColumn("good", F.lit(True))
    marked = docs.join(F.broadcast(good) if few else good, "doc_id", "left")
    sizes = docs.select("doc_id", F.octet_length("text").alias("size")).join(good, "doc_id", "left")
    share = _share(sizes.select("size", F.col("good").isNotNull().alias("chosen")))
    if not few:  # moved texts arrive in any order
        marked = marked.sortWithinPartitions("doc_id", "text")
    return cross_entropy_difference(marked, F.col("good"), share=share)
