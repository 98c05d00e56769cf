"""Estimating how many exact and near copies of each text a corpus holds. Built-in functions only."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    first,
    get,
    lit,
    octet_length,
    shiftright,
    size,
    sort_array,
    xxhash64,
)

from daymill.llm.expressions import let
from daymill.llm.lookups import with_lookup
from daymill.llm.words import null_to_empty, hash_word_ngrams, split_words
from daymill.operators.hot_keys import HotKeys
from daymill.operators.joins import lookup_join
from daymill.operators.membership import might_contain
from daymill.session import limit, materialize_as_table

_SHINGLE_WORDS = 5
# With a single key, every near copy whose edit touches that window would count as a text of its own.
_NUM_SKETCH_KEYS = 24


def text_key_columns(text_col: str) -> list[Column]:
    """``hash`` and ``n_bytes``, which together stand for a text. Neither is ever null."""
    return [
        xxhash64(text_col).alias("hash"),
        octet_length(null_to_empty(text_col)).alias("n_bytes"),
    ]


def sketch_texts(
    docs: DataFrame, text_col: str, windows: Column, carry: Sequence[str] = ()
) -> DataFrame:
    """Store one row per distinct text: its ``text_identity``, its number of ``rows`` and its ``keys``.

    ``windows`` are the distinct hashes of its five-word windows. The columns ``carry`` must follow from the text.
    """
    keys = F.slice(sort_array(windows), 1, _NUM_SKETCH_KEYS).alias("keys")
    rows = materialize_as_table(
        docs.select(
            *text_key_columns(text_col), lit(1).cast("long").alias("rows"), keys, *carry
        ),
        "keys",
    )
    # A sketch is many times the size of its hash, so it is shuffled only if that may come more than once.
    repeated = materialize_as_table(
        rows.groupBy("hash").count().filter(col("count") > 1).select("hash"), "repeated"
    )
    may_repeat = might_contain(col("hash"), repeated)
    of_text = (first(name).alias(name) for name in ("keys", *carry))
    merged = (
        rows.filter(may_repeat)
        .groupBy("hash", "n_bytes")
        .agg(count("*").alias("rows"), *of_text)
    )
    return rows.filter(~may_repeat).unionByName(materialize_as_table(merged, "merged"))


def with_group_size(
    docs: DataFrame, text_col: str = "text", sketches: DataFrame | None = None
) -> DataFrame:
    """Add ``group_size``: about how many rows, itself included, hold most of a row's text.

    A text's keys are the lowest hashes of its five-word windows, and its size is the median number of
    rows that have such a key. A quoted line therefore makes no copy, and a few edits no original.
    A text without a window has size 1. All rows stay, and only those that may have copies are joined.
    Giving the ``sketch_texts`` of the same rows saves a pass.
    """
    if sketches is None:
        windows = let(
            split_words(text_col), lambda found: hash_word_ngrams(found, _SHINGLE_WORDS)
        )
        sketches = sketch_texts(docs, text_col, array_distinct(windows))
    text_hash = xxhash64(text_col)
    sizes = _estimate_group_sizes(sketches)
    copied = might_contain(text_hash, sizes.select("hash"))
    joined = with_lookup(docs.filter(copied), text_hash, sizes, "group_size").fillna(
        {"group_size": 1}
    )
    return docs.filter(~copied).withColumn("group_size", lit(1)).unionByName(joined)


def _estimate_group_sizes(sketches: DataFrame) -> DataFrame:
    """``(hash, size)`` of the texts with a size above 1."""
    keys = sketches.select(
        "hash", "rows", size("keys").alias("n_keys"), explode("keys").alias("key")
    )
    shared = materialize_as_table(
        keys.groupBy("key")
        .agg(F.sum("rows").alias("holders"))
        .filter(col("holders") > 1),
        "shared",
    )
    # Most keys have one holder and need no shuffle to find that out again. The counts also tell which are hot.
    candidates = keys.filter(might_contain(col("key"), shared.select("key")))
    common = shared.filter(col("holders") > limit(sketches.sparkSession, "hotKeyRows"))
    held = lookup_join(
        candidates,
        shared,
        ["key"],
        hot_keys=HotKeys(common, ["key"], counted_in="holders"),
    )
    descending = sort_array(collect_list("holders"), asc=False)
    median = get(descending, shiftright(col("n_keys") - 1, 1)).alias("size")
    sizes = held.groupBy("hash", "n_keys").agg(median)
    return materialize_as_table(sizes.select("hash", "size").dropna(), "sizes")
