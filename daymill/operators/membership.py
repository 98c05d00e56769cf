"""A Bloom-style membership filter that drops most rows absent from another table without shuffling them."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, getbit, lit, pmod, shiftright

from daymill.functions.literals import array_subquery

_BITS_PER_HASH = 32
# Caps the bitset at 8 MB. A more saturated bitset gives more false positives, but never false negatives.
_MAX_LONGS = 1 << 20


def might_contain(value: Column, hashes_df: DataFrame) -> Column:
    """Test whether ``value`` may be among the 64-bit hashes in the single-column ``hashes_df``.

    There are no false negatives, and the false positive rate is about 1 in 32.
    """
    num_words = min(_MAX_LONGS, hashes_df.count() * _BITS_PER_HASH // 64 + 1)

    def get_word_index(hash_col: Column) -> Column:
        return pmod(shiftright(hash_col, 6), lit(num_words))

    hashes_by_word = hashes_df.toDF("hash").groupBy(get_word_index(col("hash")))
    word_indices, bitmasks = (
        hashes_by_word.agg(expr("bit_or(shiftleft(1L, int(hash & 63)))"))
        .toArrow()
        .columns
    )
    bitset = np.zeros(num_words, np.int64)
    bitset[word_indices.to_numpy()] = bitmasks.to_numpy()
    return (
        getbit(
            array_subquery(hashes_df.sparkSession, bitset)[get_word_index(value)],
            value.bitwiseAND(63).cast("int"),
        )
        == 1
    )
