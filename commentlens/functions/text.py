"""Text column expressions, all evaluated inside the JVM.

The character classes below reproduce Python's ``str.split()`` whitespace,
``string.punctuation`` and Unicode uppercase rules as Java regular expressions,
so the counts run in whole-stage code generation instead of Python UDFs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal run of non-whitespace, whitespace being Unicode separators, tab to
# carriage return, U+001C to U+001F and U+0085 (Python's str.split rule).
WORD_PATTERN = r"[^\t-\r\x1c-\x20\x85\p{Z}]+"
# One of the 32 ASCII punctuation marks !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~
PUNCT_PATTERN = r"[!-/:-@\[-`{-~]"
# One character of Unicode category Lu (uppercase letter).
UPPER_PATTERN = r"\p{Lu}"
# Java's \s: space, tab, line feed, vertical tab, form feed, carriage return.
JAVA_SPACE_CLASS = r"[ \t\n\x0B\f\r]"
# Run of whitespace as in WORD_PATTERN's complement.
WHITESPACE_RUN = r"[\t-\r\x1c-\x20\x85\p{Z}]+"
# Characters outside ASCII word characters.
NON_ASCII_WORD = r"[^a-z0-9_]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def regex_count(c: str | Column, pattern: str) -> Column:
    """Occurrences of ``pattern`` in a text; null text counts 0."""
    return F.coalesce(F.regexp_count(_col(c), F.lit(pattern)), F.lit(0)).cast("int")


def word_count(c: str | Column) -> Column:
    """Whitespace-separated words (maximal non-whitespace runs); null gives 0."""
    return regex_count(c, WORD_PATTERN)


def punctuation_count(c: str | Column) -> Column:
    """ASCII punctuation characters; null gives 0."""
    return regex_count(c, PUNCT_PATTERN)


def capital_count(c: str | Column) -> Column:
    """Uppercase letters (Unicode category Lu); null gives 0."""
    return regex_count(c, UPPER_PATTERN)


def long_tokens(c: str | Column, longer_than: int = 8) -> Column:
    """Lower-cased tokens split on single spaces, keeping those longer than ``longer_than``.

    Punctuation stays attached and other whitespace stays inside tokens. Null
    text gives an empty array.
    """
    tokens = F.split(F.lower(_col(c)), " ", -1)
    kept = F.filter(tokens, lambda t: F.length(t) > F.lit(longer_than))
    return F.coalesce(kept, F.array().cast("array<string>"))


def whitespace_tokens(c: str | Column) -> Column:
    """Lower-cased tokens split at each Java whitespace character.

    Leading and inner empty tokens stay and trailing ones go; an empty text
    gives one empty token, a whitespace-only text none, null none. This is the
    tokenisation of ``pyspark.ml.feature.Tokenizer``, without its failure on null.
    """
    text = F.lower(_col(c))
    trimmed = F.regexp_replace(text, F.lit(JAVA_SPACE_CLASS + r"+\z"), F.lit(""))
    empty = F.array().cast("array<string>")
    return (F.when(text.isNull(), empty)
            .when((F.length(text) > 0) & (F.length(trimmed) == 0), empty)
            .otherwise(F.split(trimmed, JAVA_SPACE_CLASS, -1)))


def regex_tokens(c: str | Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and underscores; null gives []."""
    pieces = F.split(F.lower(_col(c)), NON_ASCII_WORD, -1)
    kept = F.filter(pieces, lambda t: F.length(t) > 0)
    return F.coalesce(kept, F.array().cast("array<string>"))


def strip_punctuation(c: str | Column) -> Column:
    """Deletes every ASCII punctuation character (so don't becomes dont)."""
    return F.regexp_replace(_col(c), F.lit(PUNCT_PATTERN), F.lit(""))


def words(c: str | Column) -> Column:
    """Non-empty pieces of a text split on whitespace runs (Python ``str.split()``)."""
    return F.coalesce(F.regexp_extract_all(_col(c), F.lit("(" + WORD_PATTERN + ")"), F.lit(1)),
                      F.array().cast("array<string>"))


def clean_text(c: str | Column, stop_words: list[str]) -> Column:
    """Punctuation removed, then stop words dropped case-insensitively, case kept.

    Stop words are compared with their apostrophes removed, as the punctuation
    has already gone from the text. Null stays null; no remaining word gives ''.
    """
    normalized = sorted({w.replace("'", "") for w in stop_words})
    pieces = words(strip_punctuation(c))
    kept = F.filter(pieces, lambda w: ~F.lower(w).isin(normalized))
    return F.when(_col(c).isNull(), F.lit(None).cast("string")).otherwise(F.array_join(kept, " "))


def text_statistics(comment: str | Column = "comment",
                    parent: str | Column = "parent_comment") -> list[Column]:
    """The six text counts: capitals, words and punctuation of comment and parent."""
    return [
        capital_count(comment).alias("capital_letters_count"),
        word_count(comment).alias("word_count"),
        punctuation_count(comment).alias("total_punctuation"),
        capital_count(parent).alias("parent_capital_letters_count"),
        word_count(parent).alias("parent_word_count"),
        punctuation_count(parent).alias("parent_total_punctuation"),
    ]
