"""BM25 relevance scoring (Robertson and Zaragoza, "The Probabilistic Relevance Framework", 2009).

A term's score is computed from the columns ``tf``, ``field_len``, ``doc_freq``, ``field_docs`` and ``avg_len``.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log, pmod, when

K1 = 1.2
B = 0.75

# A search server encodes field length in one byte: exact below this value, then quantized to four significant bits.
EXACT_LENGTHS = 24
LENGTH_BITS = 4


@dataclass(frozen=True)
class Scoring:
    """Scoring configuration: the per-posting score, final score rounding, and whether repeated query terms count."""

    term_score: Callable[[], Column]
    final_score: Callable[[Column], Column]
    counts_repeated_words: bool


def _idf() -> Column:
    return log(
        1 + (col("field_docs") - col("doc_freq") + 0.5) / (col("doc_freq") + 0.5)
    )


def _exact_term_score() -> Column:
    tf = col("tf")
    return (
        _idf()
        * (K1 + 1)
        * tf
        / (tf + K1 * (1 - B + B * col("field_len") / col("avg_len")))
    )


def quantize_length(length: Column) -> Column:
    """Quantize a field length to match a search server's lossy one-byte encoding."""
    excess = length - EXACT_LENGTHS
    step = F.pow(2, greatest(F.length(F.bin(excess)) - LENGTH_BITS, lit(0))).cast(
        "long"
    )
    return when(excess > 0, length - pmod(excess, step)).otherwise(length)


def _to_float32(value: Column | float) -> Column:
    return lit(value).cast("float")


def _server_term_score() -> Column:
    """Compute the term score in single precision at every step, since rounding determines which close scores tie."""
    one = _to_float32(1)
    k1 = _to_float32(K1)
    b = _to_float32(B)
    weight = (k1 + one) * _to_float32(_idf())
    relative_length = _to_float32(
        b * _to_float32(quantize_length(col("field_len"))) / _to_float32(col("avg_len"))
    )
    inverse_norm = _to_float32(one / (k1 * (one - b + relative_length)))
    return weight - _to_float32(weight / (one + _to_float32(col("tf")) * inverse_norm))


BM25 = Scoring(
    _exact_term_score, lambda score: F.round(score, 6), counts_repeated_words=False
)
UNROUNDED_BM25 = Scoring(
    _exact_term_score, lambda score: score, counts_repeated_words=False
)
SERVER_BM25 = Scoring(
    _server_term_score,
    lambda score: _to_float32(score).cast("double"),
    counts_repeated_words=True,
)
