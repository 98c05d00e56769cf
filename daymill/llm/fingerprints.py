"""Homomorphic fingerprints of a text's multiset of paragraphs. Built-in functions only.

A paragraph is a non-empty line. Its SHA-512 digest is read as a vector of 128 lanes, each an odd number
from -15 to 15, and a text's fingerprint is the sum of its paragraphs' vectors modulo 2**16, written
as 512 hex digits (after Bellare and Micciancio, "A New Paradigm for Collision-free Hashing", 1997).

Sums ignore order, and a paragraph is inserted or deleted by adding or subtracting its vector, without
the rest of the text. Since the lanes are small and centred, a fingerprint is also a random projection
of the paragraph counts, from which ``likeness`` estimates overlap. Counts wrap like the lanes: 65,536
copies of a paragraph equal none. The fingerprint guards against accidents, not against forgery.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    call_function,
    conv,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    sha2,
    shiftleft,
    shiftright,
    split,
    substring,
    transform,
    when,
    zip_with,
)

from daymill.llm.expressions import let
from daymill.llm.words import null_to_empty

LANES = 128
MODULUS = 1 << 16

_LANE_DIGITS = 4
_DIGITS_PER_WORD = 8


def with_fingerprints(
    docs: DataFrame, text_col: str = "text", name: str = "fingerprint"
) -> DataFrame:
    """Add every text's fingerprint as ``name``, replacing a column of that name, without a shuffle.

    Null, empty and blank-lines-only texts have the fingerprint of all zeros. Repeated rows stay.
    """
    return docs.withColumn(name, fingerprint(text_col))


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text; null counts as empty."""
    return _encode_lanes(_sum_paragraph_vectors(text))


def insert_paragraphs(before: Column | str, text: Column | str) -> Column:
    """The fingerprint ``before`` after the paragraphs of ``text`` are inserted anywhere. Null stays null."""
    return _encode_lanes(
        zip_with(
            _decode_lanes(before),
            _sum_paragraph_vectors(text),
            lambda old, change: old + change,
        )
    )


def delete_paragraphs(before: Column | str, text: Column | str) -> Column:
    """The fingerprint ``before`` after the paragraphs of ``text`` are deleted. Null stays null."""
    return _encode_lanes(
        zip_with(
            _decode_lanes(before),
            _sum_paragraph_vectors(text),
            lambda old, change: old - change,
        )
    )


def estimate_similarity(first: Column | str, second: Column | str) -> Column:
    """An estimate, from 0 to 1, of the Jaccard similarity of two fingerprinted texts' paragraphs.

    It is the Tanimoto coefficient of the two vectors: 1 exactly for equal fingerprints, within
    about 0.1 of 0 for texts that share nothing, and null if either is null.
    """

    def total(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda so_far, value: so_far + value)

    def tanimoto(both: Column) -> Column:
        shared = greatest(
            total(zip_with(both[0], both[1], lambda a, b: a * b)), lit(0.0)
        )
        apart = total(zip_with(both[0], both[1], lambda a, b: (a - b) * (a - b)))
        return let(
            apart,
            lambda distance: when(distance == 0, 1.0).otherwise(
                1 - distance / (shared + distance)
            ),
        )

    return let(array(_decode_lanes(first), _decode_lanes(second)), tanimoto)


def _sum_paragraph_vectors(text: Column | str) -> Column:
    def digest_words(digest: Column) -> Column:
        parts = (
            substring(digest, start + 1, _DIGITS_PER_WORD)
            for start in range(0, LANES, _DIGITS_PER_WORD)
        )
        return array(*(conv(part, 16, 10).cast("long") for part in parts))

    def add(sums: Column, words: Column) -> Column:
        def digit(lane: Column) -> Column:
            shift = 28 - shiftleft(lane.bitwiseAND(_DIGITS_PER_WORD - 1), 2)
            return call_function(
                "shiftright", words[shiftright(lane, 3)], shift
            ).bitwiseAND(15)

        return transform(sums, lambda so_far, lane: so_far + 2 * digit(lane) - 15)

    paragraphs = array_remove(split(null_to_empty(text), r"\r?\n"), "")
    digests = transform(
        transform(paragraphs, lambda paragraph: sha2(paragraph, 512)), digest_words
    )
    return aggregate(digests, array_repeat(lit(0).cast("long"), LANES), add)


def _encode_lanes(lanes: Column) -> Column:
    digits = transform(
        lanes, lambda lane: lpad(F.hex(pmod(lane, lit(MODULUS))), _LANE_DIGITS, "0")
    )
    return lower(array_join(digits, ""))


def _decode_lanes(written: Column | str) -> Column:
    """The lanes as signed numbers."""
    groups = regexp_extract_all(written, lit(f".{{{_LANE_DIGITS}}}"), 0)
    half = MODULUS // 2
    return transform(
        groups,
        lambda digits: (conv(digits, 16, 10).cast("long") + half) % MODULUS - half,
    )
