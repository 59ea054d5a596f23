"""Fill-in-the-middle training texts: cut a text twice and move the middle to the end.

The cuts fall between units (whole words, or single other characters), so the k-th unit
border of a text must be found quickly. Each character gets a class, and a wavelet matrix
over the classes answers how many characters of a class a beginning of the text holds
(``rank``). Ranks of the classes that begin a unit add up to the number of units begun, and
bisection on that sum finds any border. One matrix serves all texts of a batch.

The cuts depend on the document id and a seed only, so every run gives the same texts.
"""

from __future__ import annotations

from collections.abc import Collection

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.llm.hashing import text_chunks
from commentlens.sources import tables

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percent of texts that are cut, and percent of those that begin with the suffix.
CUT_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20

# Classes of UTF-8 bytes. A byte inside a character belongs to the character before it.
INSIDE, WORD_GOES_ON, WORD_BEGINS, DIGIT, SPACE, SIGN, OTHER_SCRIPT = range(7)
LEVELS = 3
#: The classes that begin a unit, for units of words and for single characters.
WORDS = (WORD_BEGINS, DIGIT, SPACE, SIGN, OTHER_SCRIPT)
CHARACTERS = (WORD_GOES_ON, *WORDS)


def _byte_kinds() -> np.ndarray:
    out = np.full(256, SIGN, np.uint8)
    out[[*range(65, 91), *range(97, 123)]] = WORD_BEGINS
    out[48:58] = DIGIT
    out[[9, 10, 11, 12, 13, 32]] = SPACE
    out[128:192] = INSIDE
    out[192:] = OTHER_SCRIPT
    return out


BYTE_KINDS = _byte_kinds()


def byte_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The class of each byte of several texts; a word never goes on across two of them."""
    kinds = BYTE_KINDS[data]
    letter = kinds == WORD_BEGINS
    goes_on = np.zeros(len(data) + 1, bool)
    goes_on[1:-1] = letter[1:] & letter[:-1]
    goes_on[offsets] = False
    kinds[goes_on[:-1]] = WORD_GOES_ON
    return kinds


class Bits:
    """A bit vector that counts the ones before any position: packed words and their running counts."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[:len(packed)] = packed
        self.before = np.concatenate([np.zeros(1, np.int64), np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, position: np.ndarray) -> np.ndarray:
        word, bit = position >> 6, (position & 63).astype(np.uint64)
        low = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[word] + np.bitwise_count(low)


class WaveletMatrix:
    """Ranks over a sequence of small numbers, one bit vector for each bit of theirs.

    On each level the sequence is stably parted by one bit, highest first: zeros, then ones.
    """

    def __init__(self, values: np.ndarray, levels: int = LEVELS):
        self.levels = []
        for level in reversed(range(levels)):
            bits = values >> level & 1 == 1
            vector = Bits(bits)
            self.levels.append((level, vector, len(values) - int(vector.before[-1])))
            values = np.concatenate([values[~bits], values[bits]])

    def rank(self, value: int, position: np.ndarray) -> np.ndarray:
        """How many of the first ``position`` numbers equal ``value``."""
        start = np.zeros_like(position)
        for level, vector, zeros in self.levels:
            if value >> level & 1:
                start, position = zeros + vector.ones(start), zeros + vector.ones(position)
            else:
                start, position = start - vector.ones(start), position - vector.ones(position)
        return position - start

    def ranks(self, values: Collection[int], position: np.ndarray) -> np.ndarray:
        """How many of the first ``position`` numbers are among ``values``."""
        return sum(self.rank(v, position) for v in values)


def unit_starts(matrix: WaveletMatrix, begins: Collection[int], low: np.ndarray, high: np.ndarray, unit: np.ndarray) -> np.ndarray:
    """Where unit number ``unit`` (from 0) of each text begins, or its end if it has no more units.

    Texts lie between ``low`` and ``high``. The place sought is the last position with
    at most ``unit`` units begun before it; bisection halves what is left of each text.
    """
    wanted = matrix.ranks(begins, low) + unit
    low, high = low.copy(), high.copy()
    while (low < high).any():
        middle = (low + high + 1) >> 1
        fits = matrix.ranks(begins, middle) <= wanted
        low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
    return low


def cut_texts(texts: pa.Array, draws: list[np.ndarray], begins: Collection[int]) -> list[np.ndarray]:
    """For each text: its number of units n, and in characters where its two cuts lie.

    The cuts come after as many units as the two ``draws`` leave when divided by n + 1.
    """
    out = [[np.zeros(0, np.int64)] * 3]
    for first, end, data, offsets in text_chunks(texts):
        matrix = WaveletMatrix(byte_classes(data, offsets))
        low, high = offsets[:-1], offsets[1:]
        n = matrix.ranks(begins, high) - matrix.ranks(begins, low)
        after = np.sort([d[first:end] % (n + 1) for d in draws], axis=0)
        inside = lambda position: position - low - matrix.rank(INSIDE, position) + matrix.rank(INSIDE, low)
        out.append([n, *(inside(unit_starts(matrix, begins, low, high, k)) for k in after)])
    return [np.concatenate(column) for column in zip(*out)]


def draws(id_value: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 from an id and a seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_value.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1,
                   begins: Collection[int] = WORDS, cut_percent: int = CUT_PERCENT,
                   suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """Rewrite texts so that a model learns to fill gaps.

    Most texts come out as prefix, suffix, middle (form ``psm``) or suffix, prefix, middle
    (``spm``), each part after its mark; the rest stays ``plain``. Returns ``id_col``, n
    (units), form, prefix_chars, middle_chars (null if plain) and output, one row per input
    row; other columns are left out.

    Null and empty texts stay plain, with empty output, and so do texts that hold one of the
    marks. Any part may be empty. Rows that repeat an id are cut by the same draws, and rows
    without an id by those of an empty one. Very long texts are handled whole. An empty
    table gives an empty result.
    """

    @F.arrow_udf("n long, first long, second long")
    def cuts(texts: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
        found = cut_texts(texts, [one.to_numpy(), two.to_numpy()], begins)
        return pa.StructArray.from_arrays([pa.array(column) for column in found], ["n", "first", "second"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    one, two, cut, order = draws(F.col(id_col), seed)
    plain = (text == "") | (cut % 100 >= cut_percent)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        plain |= F.contains(text, F.lit(mark))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), cuts(text, one, two).alias("cuts"),
                       F.when(plain, "plain").when(order % 100 < suffix_first_percent, "spm").otherwise("psm").alias("form"))
    part = lambda start, length: F.substring("text", (start + 1).cast("int"), length.cast("int"))
    first, second = F.col("cuts.first"), F.col("cuts.second")
    prefix = F.concat(F.lit(PREFIX), part(F.lit(0), first))
    suffix = F.concat(F.lit(SUFFIX), part(second, F.char_length("text") - second))
    middle = F.concat(F.lit(MIDDLE), part(first, second - first))
    cut_up = F.col("form") != "plain"
    return rows.select(
        F.col("id").alias(id_col), F.col("cuts.n").alias("n"), "form", F.when(cut_up, first).alias("prefix_chars"),
        F.when(cut_up, second - first).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(F.col("text")).alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text before it was cut. Cut texts hold each mark once, so their parts fall out by splitting."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(
        form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)


def document_infill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut every document; digests of the rewritten text and of the text restored from it."""
    cut = fill_in_middle(tables.read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
