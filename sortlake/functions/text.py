"""Word rules for titles, word clouds and sentiment.

Three different notions of a word are used, each matching what its
consumer needs:

* ``word_count`` counts maximal runs of characters that are not Unicode
  white space (NBSP, tab and newline separate words). The staging filters
  use it to drop short titles and descriptions.
* ``TOKEN_PATTERN`` is the word-cloud token: it starts with a letter, digit
  or underscore and continues with those or apostrophes, so ``can't`` stays
  one token while emoji and punctuation split words.
* ``SENTIMENT_WORD_PATTERN`` is the sentiment word: any maximal run of
  letters, digits, underscores and apostrophes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NON_SPACE_RUN = r"(?U)\S+"
TOKEN_PATTERN = r"[\p{L}\p{N}_][\p{L}\p{N}_']*"
SENTIMENT_WORD_PATTERN = r"[\p{L}\p{N}_']+"
DIGITS_ONLY = r"^\p{Nd}+$"
POSSESSIVE = r"'[sS]$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_count(text: Column | str) -> Column:
    """Number of white-space separated words; null stays null, blank is 0."""
    return F.regexp_count(_col(text), F.lit(NON_SPACE_RUN))


def tokens(text: Column | str) -> Column:
    """All word-cloud tokens of a text, in order, case kept."""
    return F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0)


def strip_possessive(token: Column | str) -> Column:
    """Drop a trailing ``'s`` (any case) from a token."""
    t = _col(token)
    return F.when(t.rlike(POSSESSIVE), t.substr(F.lit(1), F.length(t) - 2)).otherwise(t)


def is_digits(token: Column | str) -> Column:
    return _col(token).rlike(DIGITS_ONLY)


def lexicon_words(lexicon: DataFrame, kind: str) -> DataFrame:
    """Lower-case words of one lexicon kind, one row per word."""
    return (
        lexicon.filter(F.col("kind") == kind)
        .select(F.lower("word").alias("word"))
        .dropDuplicates(["word"])
    )
