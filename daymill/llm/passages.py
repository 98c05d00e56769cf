"""Detect passages shared between documents, with the minimum length measured in words rather than bytes.

1. Compute an anchor for each sliding window of words: the minimum hash of its n-grams, where n is a third of
   the window width. Identical windows have the same anchor, so anchors unique to one document can be pruned.
2. Hash the remaining windows. Consecutive windows with the same anchor are shuffled together as one run.
3. Deduplicate identical runs before counting their windows, so duplicate text adds little work.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count_if,
    lag,
    lit,
    posexplode,
    size,
    xxhash64,
)
from pyspark.sql.types import StructType

from daymill.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    positions_within_rows,
    iter_text_batches,
    splitmix64,
)
from daymill.llm.shingles import hash_words
from daymill.llm.words import null_to_empty
from daymill.session import materialize_as_table

_TEXT_BATCH_BYTES = 1 << 18
_WINDOW_RUN_SCHEMA = "doc long, first int, names array<long>"


class _WindowRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor, in text order. All windows in a run overlap."""

    text: np.ndarray
    # Word offset of the run's first window within its text.
    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def document_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Return ``doc_key``, a hash of id and text that distinguishes documents even with duplicate or null ids."""
    return xxhash64(id_col, null_to_empty(text_col)).alias("doc_key")


def find_shared_passages(
    docs: DataFrame, min_words: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Find every maximal span covered by windows of ``min_words`` words that also occur in another document.

    Returns ``id_col``, ``doc_key`` (see ``document_key``), and the word offsets ``start`` and ``end``
    (exclusive). Matching ignores whitespace between words and ASCII case.

    Rows with the same id and text count as one document, and repetition within a single document does
    not count as shared. Null text is treated as empty, and empty input yields no passages.
    """
    if min_words < 1:
        raise ValueError("passages must be at least one word long")
    texts = docs.select(
        id_col, document_key(id_col, text_col), null_to_empty(text_col)
    ).toDF("id", "doc", "text")

    anchors = materialize_as_table(
        texts.drop("id").mapInArrow(
            partial(_extract_anchors, min_words), "doc long, anchor long"
        ),
        "anchors",
    )
    shared_anchors = materialize_as_table(
        _aggregate_doc_bounds(anchors, "anchor")
        .filter(~_is_in_single_document())
        .select("anchor"),
        "anchors",
    )
    anchors_by_doc = (
        anchors.join(shared_anchors.hint("shuffle_hash"), "anchor")
        .groupBy("doc")
        .agg(collect_set("anchor").alias("tied"))
    )
    schema = StructType([texts.schema["id"], *StructType.fromDDL(_WINDOW_RUN_SCHEMA)])
    runs = texts.join(anchors_by_doc.hint("shuffle_hash"), "doc").mapInArrow(
        partial(_extract_candidate_runs, min_words), schema
    )
    runs = materialize_as_table(
        runs.withColumn("variant", xxhash64("names")), "stretches"
    )

    start = col("first") + col("low")
    end = col("first") + col("high") + min_words
    spans = runs.join(
        materialize_as_table(_find_shared_windows(runs), "ranges").hint("shuffle_hash"),
        "variant",
    )
    passages = _merge_adjacent_spans(
        spans.select("id", "doc", start.alias("start"), end.alias("end"))
    )
    return passages.toDF(id_col, "doc_key", "start", "end")


def _aggregate_doc_bounds(df: DataFrame, *keys: str) -> DataFrame:
    """Return the min and max document key per group. Both are partially aggregated before the shuffle."""
    return df.groupBy(*keys).agg(
        F.min("doc").alias("lowest"), F.max("doc").alias("highest")
    )


def _is_in_single_document() -> Column:
    return col("lowest") == col("highest")


def _find_shared_windows(runs: DataFrame) -> DataFrame:
    """For each distinct run (``variant``), return the indices of its first and last window shared across documents."""
    variants = materialize_as_table(
        _aggregate_doc_bounds(runs, "variant", "names"), "variants"
    )
    windows = variants.select(
        "variant", "lowest", "highest", posexplode("names").alias("window", "name")
    )
    is_needed = (F.min("lowest") < F.max("highest")) & bool_or(_is_in_single_document())
    shared_hashes = (
        windows.groupBy("name")
        .agg(is_needed.alias("is_needed"))
        .filter("is_needed")
        .select("name")
    )
    matched_windows = windows.filter(_is_in_single_document()).join(
        materialize_as_table(shared_hashes, "windows").hint("shuffle_hash"), "name"
    )
    partial_ranges = matched_windows.groupBy("variant").agg(
        F.min("window").alias("low"), F.max("window").alias("high")
    )
    return partial_ranges.union(
        variants.filter(~_is_in_single_document()).select(
            "variant", lit(0), size("names") - 1
        )
    )


def _merge_adjacent_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans. Assumes that a span starting later in a document also ends later."""
    window_spec = Window.partitionBy("doc").orderBy("start")
    flagged = spans.withColumn("is_new", col("start") > lag("end").over(window_spec))
    numbered = flagged.withColumn("run", count_if("is_new").over(window_spec))
    return (
        numbered.groupBy("id", "doc", "run")
        .agg(F.min("start"), F.max("end"))
        .drop("run")
    )


def _extract_anchors(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_batches(batch["text"], _TEXT_BATCH_BYTES):
            runs = _find_window_runs(hash_words(texts), width)
            yield pa.record_batch(
                {"doc": batch["doc"][rows].take(runs.text), "anchor": runs.anchor}
            )


def _extract_candidate_runs(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_batches(batch["text"], _TEXT_BATCH_BYTES):
            word_hashes = hash_words(texts)
            runs = _find_window_runs(word_hashes, width)
            has_shared_anchor = np.isin(
                runs.anchor, batch["tied"][rows].flatten().to_numpy()
            )
            text_indices, run_offsets, window_counts, _ = (
                column[has_shared_anchor] for column in runs
            )
            window_starts = np.repeat(
                word_hashes.offsets[text_indices] + run_offsets, window_counts
            ) + positions_within_rows(window_counts)
            window_hashes = _reduce_sliding_windows(
                _combine_hashes, word_hashes.values, width
            )[window_starts].view(np.int64)
            yield pa.record_batch(
                {
                    **{
                        name: batch[name][rows].take(text_indices)
                        for name in ("id", "doc")
                    },
                    "first": run_offsets.astype(np.int32),
                    "names": pa.ListArray.from_arrays(
                        lengths_to_offsets(window_counts).astype(np.int32),
                        window_hashes,
                    ),
                }
            )


def _find_window_runs(word_hashes: Ragged, width: int) -> _WindowRuns:
    window_counts = np.maximum(word_hashes.lengths - width + 1, 0)
    text_indices = np.repeat(np.arange(len(window_counts)), window_counts)
    positions = positions_within_rows(window_counts)
    ngram_size = (width + 2) // 3
    min_hashes = _reduce_sliding_windows(
        np.minimum,
        _reduce_sliding_windows(_combine_hashes, word_hashes.values, ngram_size),
        width - ngram_size + 1,
    )
    anchors = min_hashes[word_hashes.offsets[text_indices] + positions].view(np.int64)
    boundaries = np.flatnonzero((positions == 0) | (anchors != np.roll(anchors, 1)))
    # Periodic text can keep the same anchor across non-overlapping windows, so cap each run at `width` windows.
    run_starts = np.flatnonzero(
        positions_within_rows(np.diff(boundaries, append=len(anchors))) % width == 0
    )
    return _WindowRuns(
        text_indices[run_starts],
        positions[run_starts],
        np.diff(run_starts, append=len(anchors)),
        anchors[run_starts],
    )


def _reduce_sliding_windows(
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
    values: np.ndarray,
    width: int,
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``combine``, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return splitmix64(left) + right
