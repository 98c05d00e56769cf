"""Exact substring deduplication using prefix doubling on a sparse suffix array.

1. Rank the suffixes at content-defined anchors (see ``anchors``) by their first phrase.
2. Pair each rank with that of the suffix 1, 2, 4, ... phrases later, then sort and re-rank the pairs in
   Spark. A suffix drops out once its rank is unique, or once doubling again would extend past the end
   of its windows (doubling with discarding: Dementiev et al., "Better External Memory Suffix
   Array Construction", 2008).
3. Suffixes that still share a rank form an equivalence class and match in the middle of their windows.
   Compare the boundary bytes (``fringe``) on both sides to determine exactly which windows, and
   therefore which bytes, are duplicated.

Sorting one suffix in fifty gives the same result as sorting all of them with a fiftieth of the shuffle.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from daymill.llm.anchors import Anchors, AnchorSampler
from daymill.llm.ragged import Ragged, iter_text_batches
from daymill.llm.words import null_to_empty
from daymill.session import limit, materialize_as_table, make_unique_name

# Rows that match on these two columns have the same id and the same text.
_DOC_KEY = ["doc", "version"]
_CLASS_KEY = ["depth", "rank"]
_TEXT_BATCH_BYTES = 1 << 20
_BATCH_ROWS = 10_000

_SUFFIX_SCHEMA = "doc long, version int, at int, phrases int, rank long"
_BOUNDARY_SCHEMA = pa.schema(
    {
        "doc": pa.int64(),
        "version": pa.int32(),
        "depth": pa.int32(),
        "rank": pa.int64(),
        "members": pa.int64(),
        **dict.fromkeys(("first", "windows", "lead"), pa.int32()),
        "fringe": pa.binary(),
    }
)
_SPAN_SCHEMA = pa.schema(
    {"doc": pa.int64(), "version": pa.int32(), "start": pa.int32(), "end": pa.int32()}
)
_SPAN_LIST_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once in the corpus.

    Texts are compared as UTF-8 and matches never span documents. All occurrences are removed, including
    overlapping ones and those within a single text. Adds ``removed_spans`` (maximal byte ranges, end
    exclusive), ``kept_bytes`` and ``kept_text``, in which partially removed characters become U+FFFD.

    Null text is treated as empty. Every row counts as an occurrence regardless of its id, so duplicate
    rows all lose their text. Empty input gives empty output. Existing output columns are overwritten.
    """
    sampler = AnchorSampler(min_bytes)
    data = null_to_empty(text_col).cast("binary")
    key_exprs = [coalesce(col(id_col).cast("long"), xxhash64(data)), F.hash(data)]
    texts = (
        docs.select(*key_exprs, data)
        .toDF(*_DOC_KEY, "data")
        .where(F.length("data") >= min_bytes)
    )

    tied_suffixes = _find_tied_suffixes(
        texts.mapInArrow(partial(_compute_initial_ranks, sampler), _SUFFIX_SCHEMA)
    )
    ties_by_doc = tied_suffixes.groupBy(*_DOC_KEY).agg(
        collect_set(struct("at", *_CLASS_KEY, "members")).alias("tied")
    )
    texts_with_ties = texts.join(ties_by_doc.hint("shuffle_hash"), _DOC_KEY)
    boundaries = texts_with_ties.mapInArrow(
        partial(_extract_boundaries, sampler), from_arrow_schema(_BOUNDARY_SCHEMA)
    )
    spans = materialize_as_table(
        _find_duplicate_spans(materialize_as_table(boundaries, "fringes"), min_bytes),
        "spans",
    )

    doc_col, version_col, spans_col = (
        make_unique_name(name) for name in (*_DOC_KEY, "spans")
    )
    spans_by_doc = (
        spans.groupBy(*_DOC_KEY)
        .agg(sort_array(collect_set(struct("start", "end"))))
        .toDF(doc_col, version_col, spans_col)
    )
    keyed_docs = docs.withColumns(dict(zip([doc_col, version_col], key_exprs)))
    deduplicated = keyed_docs.join(
        spans_by_doc.hint("shuffle_hash"), [doc_col, version_col], "left"
    ).withColumn(spans_col, _remove_spans(data, col(spans_col)))
    kept_bytes = col(spans_col)["kept"]
    kept_text = make_valid_utf8(kept_bytes.cast("string"))
    output_cols = {
        "removed_spans": col(spans_col)["spans"],
        "kept_bytes": kept_bytes,
        "kept_text": kept_text,
    }
    return deduplicated.withColumns(output_cols).drop(doc_col, version_col, spans_col)


def _compute_initial_ranks(
    sampler: AnchorSampler, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, texts in iter_text_batches(batch["data"], _TEXT_BATCH_BYTES):
            anchors = sampler.anchors(texts)
            positions = np.arange(len(anchors.text)) - np.searchsorted(
                anchors.text, anchors.text
            )
            # Skip the interior of a periodic run: all its windows also occur at the two ends.
            is_needed = np.ones(len(positions), bool)
            for start, end in anchors.start[
                sampler.periodic_runs(texts.values, anchors)
            ]:
                interior = np.searchsorted(
                    anchors.start, [start + 2 * sampler.length, end - sampler.length]
                )
                is_needed[slice(*interior)] = False
            yield pa.record_batch(
                {
                    **{
                        name: batch[name][row_slice].take(anchors.text)
                        for name in _DOC_KEY
                    },
                    "at": positions.astype(np.int32),
                    "phrases": anchors.phrases.astype(np.int32),
                    "rank": sampler.phrase_names(texts.values, anchors.start),
                }
            ).filter(is_needed)


def _find_tied_suffixes(suffixes: DataFrame) -> DataFrame:
    """Return the suffixes whose final rank, covering ``depth`` phrases, is shared with ``members - 1`` others.

    Rank pairs are partially aggregated before the shuffle, and adaptive execution can split the joins
    that attach the ranks, so even a passage found in a third of all documents causes no skewed task.
    """
    shared_ranks = (
        suffixes.groupBy("rank")
        .agg(F.count("*").alias("members"))
        .where(col("members") > 1)
    )
    tied_suffixes = suffixes.join(
        materialize_as_table(shared_ranks, "ranks").hint("shuffle_hash"), "rank"
    )
    ranked = materialize_as_table(
        tied_suffixes.withColumn("copies", lit(1).cast("long")), "suffixes"
    )
    max_phrases = ranked.agg(F.max("phrases")).first()[0] or 1
    finalized = []
    for depth in (1 << step for step in range(max_phrases.bit_length())):
        if depth > 1:
            ranked = _prefix_doubling_step(ranked, depth // 2)
        finalized.append(
            ranked.where(col("phrases") < 2 * depth).withColumn("depth", lit(depth))
        )
    return reduce(DataFrame.unionByName, finalized)


def _prefix_doubling_step(ranked: DataFrame, offset: int) -> DataFrame:
    """Extend ranks from ``offset`` to ``2 * offset`` phrases and drop the suffixes that become unique."""
    if offset == 1:
        # Collapse duplicate rows into one text before pairing suffixes by their distance within it.
        ranked = (
            ranked.repartition(*_DOC_KEY)
            .groupBy(ranked.drop("copies").columns)
            .agg(F.count("*").alias("copies"))
        )
    doc_window = Window.partitionBy(*_DOC_KEY).orderBy("at")
    # A gap means that an intermediate suffix was unique, so this one is unique too.
    is_contiguous = F.lead("at", offset).over(doc_window) == col("at") + offset
    paired = ranked.drop("members").withColumn(
        "next_rank", when(is_contiguous, F.lead("rank", offset).over(doc_window))
    )
    paired = materialize_as_table(
        paired.where(col("next_rank").isNotNull() & (col("phrases") >= 2 * offset)),
        "pairs",
    )

    pair_key = ["rank", "next_rank"]
    shared_pairs = (
        paired.groupBy(*pair_key)
        .agg(F.sum("copies").alias("members"))
        .where(col("members") > 1)
    )
    ranks = materialize_as_table(
        shared_pairs.orderBy(*pair_key).withColumn(
            "new_rank", monotonically_increasing_id()
        ),
        "ranks",
    )
    reranked = (
        paired.join(ranks.hint("shuffle_hash"), pair_key)
        .drop(*pair_key)
        .withColumnRenamed("new_rank", "rank")
    )
    return materialize_as_table(reranked, "suffixes")


def _extract_boundaries(
    sampler: AnchorSampler, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, texts in iter_text_batches(batch["data"], _TEXT_BATCH_BYTES):
            docs = batch.select(_DOC_KEY)[row_slice]
            anchors = sampler.anchors(texts)
            ties_by_doc = batch["tied"][row_slice]
            yield _extract_periodic_windows(sampler, docs, texts, anchors)
            ties = ties_by_doc.flatten()
            text_idx = np.repeat(
                np.arange(len(ties_by_doc)), ties_by_doc.value_lengths()
            )
            anchor_idx = (
                np.searchsorted(anchors.text, text_idx) + ties.field("at").to_numpy()
            )
            ties_with_windows = np.flatnonzero(anchors.windows[anchor_idx])
            for start in range(0, len(ties_with_windows), _BATCH_ROWS):
                tie_idx = ties_with_windows[start : start + _BATCH_ROWS]
                yield _extract_tied_windows(
                    sampler,
                    docs,
                    texts,
                    anchors,
                    ties.take(tie_idx),
                    anchor_idx[tie_idx],
                )


def _extract_tied_windows(
    sampler: AnchorSampler,
    docs: pa.RecordBatch,
    texts: Ragged,
    anchors: Anchors,
    ties: pa.Array,
    anchor_idx: np.ndarray,
) -> pa.RecordBatch:
    """Extract the bytes of each tied suffix's windows, excluding the middle already covered by its rank.

    The first window starts at ``first`` and has ``lead`` bytes before the middle; the others follow it.
    """
    text_idx, middle_start, first_start, n_windows, _ = (
        column[anchor_idx] for column in anchors
    )
    middle_end = (
        anchors.start[anchor_idx + ties.field("depth").to_numpy() - 1]
        + sampler.phrase_bytes
    )
    bounds = np.column_stack(
        [
            first_start,
            middle_start,
            middle_end,
            first_start + n_windows - 1 + sampler.length,
        ]
    ).tolist()
    data = memoryview(texts.values)
    boundaries = pa.array(
        [b"".join((data[a:b], data[c:d])) for a, b, c, d in bounds], pa.binary()
    )
    rank_cols = map(ties.field, (*_CLASS_KEY, "members"))
    columns = [
        *docs.take(text_idx).columns,
        *rank_cols,
        first_start - texts.offsets[text_idx],
        n_windows,
        middle_start - first_start,
        boundaries,
    ]
    return pa.record_batch(columns, _BOUNDARY_SCHEMA.names).cast(_BOUNDARY_SCHEMA)


def _extract_periodic_windows(
    sampler: AnchorSampler, docs: pa.RecordBatch, texts: Ragged, anchors: Anchors
) -> pa.RecordBatch:
    """Return periodic runs as windows with a null rank, since they duplicate themselves and need no comparison."""
    runs = sampler.periodic_runs(texts.values, anchors)
    text_idx, (start, end) = anchors.text[runs[:, 0]], anchors.start[runs].T
    populated_cols = {
        **dict(zip(_DOC_KEY, docs.take(text_idx).columns)),
        "first": start - texts.offsets[text_idx],
        "windows": end + sampler.phrase_bytes - start - sampler.length + 1,
    }
    return pa.record_batch(
        dict.fromkeys(_BOUNDARY_SCHEMA.names, pa.nulls(len(runs))) | populated_cols
    ).cast(_BOUNDARY_SCHEMA)


def _find_duplicate_spans(boundaries: DataFrame, length: int) -> DataFrame:
    """Return byte ranges that together cover exactly the duplicate windows."""
    is_skewed = col("members") > limit(boundaries.sparkSession, "hotKeyRows")
    unskewed = boundaries.where(~is_skewed).select(
        *_CLASS_KEY, "lead", "windows", "fringe", *_DOC_KEY, "first"
    )
    by_class = unskewed.repartition(*_CLASS_KEY).sortWithinPartitions("rank", "depth")
    spans = by_class.mapInArrow(
        partial(_compare_classes, length), from_arrow_schema(_SPAN_SCHEMA)
    )
    periodic = boundaries.where(col("rank").isNull())
    spans = spans.union(
        periodic.select(*_DOC_KEY, "first", col("first") + col("windows") - 1 + length)
    )
    skewed = boundaries.where(is_skewed)
    return (
        spans
        if skewed.isEmpty()
        else spans.union(_find_skewed_class_spans(skewed, length))
    )


def _compare_classes(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_numpy(False).tolist() for column in batch.columns))
    )
    spans = (
        span
        for _, members in groupby(rows, itemgetter(0, 1))
        for span in _find_class_spans(list(members), length)
    )
    for span_batch in batched(spans, _BATCH_ROWS):
        yield pa.record_batch(list(zip(*span_batch)), schema=_SPAN_SCHEMA)


def _find_class_spans(
    members: list[tuple], length: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield the span from each suffix's first to last duplicate window. Its windows all overlap, so one is enough."""
    variant_counts = Counter(member[2:5] for member in members)
    duplicate_ranges = {
        variant: (0, variant[1] - 1)
        for variant, count in variant_counts.items()
        if count > 1
    }
    if len(duplicate_ranges) < len(variant_counts) > 1:
        duplicate_ranges = _find_shared_windows(list(variant_counts)) | duplicate_ranges
    for member in members:
        if (window_range := duplicate_ranges.get(member[2:5])) is not None:
            doc, version, first_start = member[5:]
            yield doc, version, first_start + window_range[
                0
            ], first_start + window_range[1] + length


def _find_shared_windows(
    variants: list[tuple[int, int, bytes]],
) -> dict[tuple, tuple[int, int]]:
    """Map each ``(lead, windows, fringe)`` variant that shares windows to its first and last shared window index."""
    width = len(variants[0][2]) - variants[0][1] + 1
    shared_ranges = {}
    for lead in reversed(range(max(variant[0] for variant in variants) + 1)):
        variants_by_content = {}
        for variant in variants:
            if 0 <= (window_idx := variant[0] - lead) < variant[1]:
                variants_by_content.setdefault(
                    variant[2][window_idx : window_idx + width], []
                ).append(variant)
        for matches in variants_by_content.values():
            for variant in matches if len(matches) > 1 else ():
                window_idx = variant[0] - lead
                shared_ranges[variant] = (
                    shared_ranges.get(variant, (window_idx,))[0],
                    window_idx,
                )
    return shared_ranges


def _find_skewed_class_spans(boundaries: DataFrame, length: int) -> DataFrame:
    """Find duplicate spans in classes too large for one task by counting the windows of distinct boundaries."""
    variant_key = [*_CLASS_KEY, "variant"]
    boundaries = boundaries.withColumn("variant", xxhash64("lead", "fringe"))
    variant_counts = boundaries.groupBy(
        *variant_key, "lead", "windows", "fringe"
    ).count()
    windows = variant_counts.select(
        "*", explode(sequence(lit(0), col("windows") - 1)).alias("window")
    )
    content = substring(
        "fringe", col("window") + 1, F.length("fringe") - col("windows") + 1
    )
    window_hash = xxhash64(col("lead") - col("window"), content).alias("name")
    windows = materialize_as_table(
        windows.select(*variant_key, "window", "count", window_hash), "windows"
    )
    duplicate_hashes = (
        windows.groupBy(*_CLASS_KEY, "name")
        .agg(F.sum("count").alias("total"))
        .where(col("total") > 1)
    )
    duplicate_windows = windows.join(
        duplicate_hashes, [*_CLASS_KEY, "name"], "left_semi"
    )
    bounds = F.min("window").alias("low"), F.max("window").alias("high")
    ranges = materialize_as_table(
        duplicate_windows.groupBy(*variant_key).agg(*bounds), "ranges"
    )
    start = col("first") + col("low")
    end = col("first") + col("high") + length
    return boundaries.join(ranges, variant_key).select(
        *_DOC_KEY, start.alias("start"), end.alias("end")
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Merge sorted ``spans`` that overlap or touch, and return them with the bytes left after removing them."""

    @arrow_udf("spans array<struct<start int, end int>>, kept binary")
    def merge_and_remove(texts: pa.Array, spans_by_doc: pa.Array) -> pa.Array:
        flat_spans = spans_by_doc.flatten()
        span_iter = zip(
            flat_spans.field("start").to_numpy().tolist(),
            flat_spans.field("end").to_numpy().tolist(),
        )
        merged_by_doc, kept_bytes = [], []
        for text, n_spans in zip(
            texts, spans_by_doc.value_lengths().fill_null(0).to_pylist()
        ):
            merged = []
            for _, (start, end) in zip(range(n_spans), span_iter):
                if merged and start <= merged[-1][1]:
                    merged[-1] = (merged[-1][0], max(merged[-1][1], end))
                else:
                    merged.append((start, end))
            bounds, text = [
                0,
                *(bound for span in merged for bound in span),
                None,
            ], text.as_py()
            kept_bytes.append(
                b"".join(text[start:end] for start, end in batched(bounds, 2))
            )
            merged_by_doc.append(merged)
        columns = [
            pa.array(merged_by_doc, _SPAN_LIST_TYPE),
            pa.array(kept_bytes, pa.binary()),
        ]
        return pa.StructArray.from_arrays(columns, ["spans", "kept"])

    return merge_and_remove(data, spans)
