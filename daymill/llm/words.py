"""Column expressions for tokenizing text into words on ASCII whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract_all,
    size,
    transform,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Java equivalent of WORD_PATTERN. Java matches a predefined character class faster than a negated union.
_JAVA_WORD_PATTERN = r"\S+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into an ordered array of words. Null text gives an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(_JAVA_WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count the words in the text, returning 0 for null."""
    return size(split_words(text)).cast("long")


def hash_word_ngrams(words: Column, n: int) -> Column:
    """Hash each word n-gram. ``words`` is re-evaluated for every n-gram, so bind it with ``let``."""
    last_words = F.slice(words, n, size(words))
    prefix_offsets = range(n - 1)
    return transform(
        last_words,
        lambda last, i: xxhash64(
            *(words[i + offset] for offset in prefix_offsets), last
        ),
    )
