"""Column expressions shared by every job."""

from sortlake.functions.timestamps import format_date, parse_timestamp
from sortlake.functions.text import (
    SENTIMENT_WORD_PATTERN,
    TOKEN_PATTERN,
    lexicon_words,
    strip_possessive,
    word_count,
)

__all__ = [
    "SENTIMENT_WORD_PATTERN",
    "TOKEN_PATTERN",
    "format_date",
    "lexicon_words",
    "parse_timestamp",
    "strip_possessive",
    "word_count",
]
