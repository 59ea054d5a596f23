"""Quality rules with thresholds learned from each language and source.

Fixed rules reject texts that are too short or mostly repeat themselves. The other
measures have no cutoff that suits every source: quantile sketches (KLL) of each
measure are built per language and source, merged to languages and to the whole
table. The usual range of a measure is the narrowest one that holds half of the
group's texts, so that junk in up to half of a source can't widen it, and a text is
rejected where it lies far outside. Groups with few texts use the sketch of their
language, or of all.

Everything is DataFrame functions; sketches are merged, never the measures.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.llm import rows
from commentlens.llm.storage import stored
from commentlens.sources import tables

SPACE = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A group needs so many texts for thresholds of its own.
MIN_GROUP = 200
#: How many widths of the usual range a text may lie outside of it.
REACH = 3.0
#: Steps between the quantiles among which the usual range is sought; it spans half of them.
STEPS = 20
#: Measure -> the least width assumed, so that a group of near-equal texts rejects no small deviation.
MEASURES = {"symbols_per_word": 0.05, "repeated_line_share": 0.15, "repeated_word_share": 0.15, "word_length": 0.5}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, evaluating ``value`` once per row."""
    return F.transform(F.array(value), use)[0]


def _pairs(items: Column, join: Callable[[Column, Column], Column]) -> Column:
    """``join`` of each item of a non-empty array and the next."""
    n = F.size(items) - 1
    return F.zip_with(F.slice(items, F.lit(1), n), F.slice(items, F.lit(2), n), join)


def repeated_words(words: Column) -> Column:
    """How many words lie in windows of three words that occur twice or more."""

    def covered(windows: Column) -> Column:
        order = F.sort_array(F.arrays_zip(windows.alias("h"), F.sequence(F.lit(0), F.size(windows) - 1).alias("p")))
        again = _let(order, lambda s: F.flatten(_pairs(
            s, lambda a, b: F.when(a["h"] == b["h"], F.array(a["p"], b["p"])).otherwise(F.array().cast("array<int>")))))
        places = F.sort_array(F.array_distinct(again))
        return _let(places, lambda p: F.aggregate(
            _pairs(p, lambda a, b: F.least(b - a, F.lit(3))), F.lit(3), lambda total, step: total + step))

    n = F.size(words) - 2
    windows = F.transform(
        F.arrays_zip(F.slice(words, F.lit(1), n), F.slice(words, F.lit(2), n), F.slice(words, F.lit(3), n)),
        lambda w: F.xxhash64(w["0"], w["1"], w["2"]))
    counted = _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))
    return F.when(F.size(words) < 4, F.lit(0)).otherwise(counted).cast("long")


def measures(text: Column) -> dict[str, Column]:
    """The counts of one text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = _let(F.array_remove(F.split(text, SPACE), ""), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words")))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "words": words,
        "word_chars": F.char_length(F.regexp_replace(text, SPACE, "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "lines": _let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup"))),
    }


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          source_col: str = "source") -> DataFrame:
    """Measure every text and say which to keep.

    Returns ``id_col``, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (a fixed rule failed) and kept, one row per input row. Other columns
    of the input are ignored.

    A null or empty text has no words and fails; long texts are measured whole. Null languages and null sources
    are groups like any other. Equal texts of one group get equal verdicts. An
    empty table gives an empty result.
    """
    counted = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"),
                          F.struct(*(c.alias(name) for name, c in measures(F.col(text_col)).items())).alias("m"))
    counted = stored(counted.select(
        "id", "lang", "source", "m.words.n_words", "m.word_chars", "m.n_symbols", F.col("m.lines.n_dup").alias("n_dup_lines"),
        "m.words.n_repeat_words", F.col("m.lines.n").alias("n_lines")), "quality_measures")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    words = F.greatest("n_words", F.lit(1))
    counted = counted.withColumns({
        "base_failed": failed,
        "symbols_per_word": F.col("n_symbols") / words,
        "repeated_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeated_word_share": F.col("n_repeat_words") / words,
        "word_length": F.col("word_chars") / words})

    groups = (counted.filter(~F.col("base_failed")).groupBy("lang", "source")
              .agg(*(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES)))
    limits = _limits(stored(groups, "quality_sketches"))
    usual = F.lit(True)
    for m in MEASURES:
        usual &= F.coalesce(F.col(m).between(F.col(f"limits.{m}.low"), F.col(f"limits.{m}.high")), F.lit(True))
    joined = counted.alias("d").join(
        limits.alias("g"), F.col("d.lang").eqNullSafe(F.col("g.lang")) & F.col("d.source").eqNullSafe(F.col("g.source")), "left")
    return joined.select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", (~F.col("base_failed") & usual).alias("kept"))


def _limits(groups: DataFrame) -> DataFrame:
    """(lang, source, limits): the usual range of every measure in each group."""
    merged = [F.kll_merge_agg_double(m).alias(m) for m in MEASURES]
    sketch = lambda side: F.struct(*(F.col(f"{side}.{m}") for m in MEASURES)).alias(f"{side}_sketches")
    languages = groups.groupBy("lang").agg(*merged)
    everything = groups.agg(*merged)
    first = next(iter(MEASURES))
    enough = lambda side: F.kll_sketch_get_n_double(F.col(f"{side}_sketches.{first}")) >= MIN_GROUP
    chosen = (groups.alias("own").join(languages.alias("wide"), F.col("own.lang").eqNullSafe(F.col("wide.lang")))
              .select("own.lang", "own.source", sketch("own"), sketch("wide"))
              .join(F.broadcast(everything.alias("all").select(sketch("all"))))  # one row
              .select("lang", "source", F.when(enough("own"), F.col("own_sketches"))
                      .when(enough("wide"), F.col("wide_sketches")).otherwise(F.col("all_sketches")).alias("s")))

    def limit(m: str) -> Column:
        quantiles = F.kll_sketch_get_quantile_double(F.col(f"s.{m}"), F.array(*(F.lit(k / STEPS) for k in range(STEPS + 1))))
        halves = _let(quantiles, lambda q: F.array_min(F.array(*(
            F.struct((q[k + STEPS // 2] - q[k]).alias("width"), q[k].alias("low"), q[k + STEPS // 2].alias("high")) for k in range(STEPS // 2 + 1)))))
        return _let(halves, lambda half: _let(F.greatest(half["width"], F.lit(MEASURES[m])) * REACH, lambda far: F.struct(
            (half["low"] - far).alias("low"), (half["high"] + far).alias("high")))).alias(m)

    return chosen.select("lang", "source", F.struct(*(limit(m) for m in MEASURES)).alias("limits"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document, and whether to keep it."""
    return judge(tables.read_table(spark, data_dir, "documents"))


def keep_good(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
              source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, unchanged; rows without id or with the same id are judged one by one."""
    judged = text_col, lang_col, source_col
    verdicts = judge(docs.select(rows.key(id_col, *judged).alias("key"), *judged), "key", *judged)
    return rows.without(docs, verdicts.filter(~F.col("kept")), id_col, *judged)
