"""Text tokenization and normalisation."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    trim,
)


def tokens(text: Column) -> Column:
    """Lowercase the text and tokenize it into maximal runs of Unicode letters and numbers."""
    # The redundant ASCII range is a fast path that skips the slower Unicode lookup for most characters.
    return regexp_extract_all(lower(text), lit(r"[a-z\p{L}\p{N}]+"), 0)


def normalise_label(text: Column | str) -> Column:
    """Trim spaces from a category label and lowercase it, returning null if the result is empty."""
    return nullif(lower(trim(text)), lit(""))


def normal_phrase(text: Column | str) -> Column:
    """Collapse each run of spaces, tabs and line breaks into one space, then apply ``normalise_label``."""
    return normalise_label(regexp_replace(text, r"[ \t\n\r]+", " "))
