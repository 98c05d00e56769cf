"""Score document quality with heuristics and a hashed n-gram likelihood ratio, using only Spark built-in functions.

The ratio is the importance weight of Xie et al., "Data Selection for Language Models via Importance
Resampling" (2023), normalised by document length and compared with a threshold calibrated on trusted documents.
"""

import math
import re
import string
from array import array
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    explode,
    get,
    inline,
    least,
    length,
    lit,
    log,
    octet_length,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    rint,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from daymill.functions.literals import array_subquery
from daymill.llm.copies import sketch_texts, text_key_columns, with_group_size
from daymill.llm.expressions import let
from daymill.llm.words import WORD_PATTERN, null_to_empty, hash_word_ngrams, split_words
from daymill.operators.columns import quoted, assert_rows
from daymill.session import limit, settings, materialize_as_table, make_unique_name

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
# Threshold floor: drop a document if its typical n-gram is under 60% as likely in trusted text as in the corpus.
MIN_SCORE = math.log(0.6)
# With fewer buckets, clean n-grams fill them all, and hash collisions mask rare low-quality n-grams.
BUCKETS = 1 << 20

# One fold of the trusted texts is held out to calibrate the threshold.
_NUM_FOLDS = 5
_LOW_QUANTILE = 0.01
_THRESHOLD_MARGIN = math.log(0.9)

_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_SYMBOL_PATTERN = r"[#*$%&|<>]"
# Java's regex engine matches literal characters with one table lookup, but tests named classes sequentially.
_PUNCTUATION = re.escape(string.punctuation)
# Runs of ASCII punctuation are tokenized separately from adjacent words.
_TOKEN_PATTERN = rf"[^ \t\n\x0B\f\r{_PUNCTUATION}]+|[{_PUNCTUATION}]+"
_BIGRAM_HASH_MULTIPLIER = 40_503
# Round ratios to four decimals to mask differences caused by floating-point summation order.
_RATIO_SCALE = 10_000
_BUCKETS_PER_FETCH = 1 << 18


class QualityModel(NamedTuple):
    """Fitted parameters, in the order that ``score_quality`` and ``filter_by_quality`` take them after ``docs``."""

    log_ratios: Sequence[float]
    min_score: float


def compute_text_metrics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Materialize metrics and sketches per distinct text, so fitting and scoring split it into words only once.

    Pass the result as ``measured`` to ``fit_quality_model`` and ``score_quality``, along with the same documents.
    """
    metrics = docs.select(col(text_col).alias("text")).select(
        "text", _text_metrics("text", with_windows=True)
    )
    return sketch_texts(metrics, "text", col("windows"), _METRIC_COLUMNS)


def fit_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    buckets: int = BUCKETS,
    max_trusted: int = 200_000,
    smoothing: float = 5.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    measured: DataFrame | None = None,
) -> QualityModel:
    """Fit log ratios as in ``fit_log_ratios`` and calibrate a threshold just below the scores of trusted documents.

    Scores on training data are optimistically biased, so a fifth of the trusted texts are held out and scored
    with ratios fitted on the rest. The threshold is 10% lower in likelihood than their first-percentile score
    or a score of 0, whichever is less. Smaller holdout sets move it closer to ``MIN_SCORE``.
    No negative examples are needed; a mostly clean corpus has few of them.
    """
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    trusted_ids = _broadcast_trusted_ids(trusted, id_col, max_trusted)
    counts = _count_ngrams(texts, trusted_ids, buckets, measured)
    held_out = texts.filter(_is_held_out(col("text"))).join(
        trusted_ids, "id", "left_semi"
    )
    min_score = MIN_SCORE
    if _sum_counts(counts, "held_in"):
        min_score = _calibrate_threshold(
            held_out, _compute_log_ratios(counts, "held_in", buckets, smoothing)
        )
    return QualityModel(
        _compute_log_ratios(counts, "target", buckets, smoothing), min_score
    )


def fit_log_ratios(
    docs: DataFrame,
    trusted: DataFrame,
    buckets: int = BUCKETS,
    max_trusted: int = 200_000,
    smoothing: float = 5.0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Sequence[float]:
    """Return log(probability in trusted text / probability in the corpus) per unigram and bigram hash bucket.

    The corpus multinomial counts every row of ``docs``. The target counts rows whose id is in
    ``trusted``, limited to the ``max_trusted`` ids with the lowest hashes to bound the broadcast size.
    In both, a row is weighted by 1 / its duplicate group size, so no text is penalised by its own duplicates.
    Both are counted in one pass, and each task shuffles at most ``buckets`` rows. ``smoothing`` is added to
    each bucket's observed and expected trusted counts, so sparse buckets get a log ratio near 0, and all
    log ratios are exactly 0 if there is no trusted text.
    """
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    counts = _count_ngrams(
        texts, _broadcast_trusted_ids(trusted, id_col, max_trusted), buckets
    )
    return _compute_log_ratios(counts, "target", buckets, smoothing)


def score_quality(
    docs: DataFrame,
    log_ratios: Sequence[float],
    min_score: float = MIN_SCORE,
    text_col: str = "text",
    measured: DataFrame | None = None,
) -> DataFrame:
    """Add text metrics, a quality score and filter flags to each row, without a shuffle.

    * ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``)
    * ``n_dup_lines``: lines that contain a word and duplicate an earlier line
    * ``n_repeat_words``: words covered by five-word windows that occur more than once in the text
    * ``base_failed``: fewer than 10 words, or more than 20% of words in repeated windows
    * ``score``: the mean of ``log_ratios`` over the text's n-grams, or 0 if it has none
    * ``kept``: not ``base_failed``, and a score of at least ``min_score``

    Null text is treated as empty and fails. Rows are scored independently, so duplicate rows are preserved
    and get identical results. Existing columns with these names are replaced.

    If ``measured`` is given, the metrics are joined from it instead. The join shuffles the columns used
    downstream, so it is worthwhile when the text column is not among them.
    """
    df = docs.drop(*_METRIC_COLUMNS, "score")
    if measured is None:
        df = _with_score(df.select("*", _text_metrics(text_col)), log_ratios, text_col)
    else:
        join_keys = [make_unique_name("hash"), make_unique_name("n_bytes")]
        scored = _with_score(df, log_ratios, text_col).withColumns(
            dict(zip(join_keys, text_key_columns(text_col)))
        )
        metrics = measured.select("hash", "n_bytes", *_METRIC_COLUMNS).toDF(
            *join_keys, *_METRIC_COLUMNS
        )
        joined = assert_rows(
            scored.join(metrics, join_keys, "left"),
            col("n_words").isNotNull(),
            "a text was not measured",
        )
        df = joined.select(*map(quoted, df.columns), *_METRIC_COLUMNS, "score")
    base_failed = _counts_fail_base_filter(col("n_words"), col("n_repeat_words"))
    return df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & (col("score") >= min_score)}
    )


def filter_by_quality(
    docs: DataFrame,
    log_ratios: Sequence[float],
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``score_quality`` would flag as ``kept``, with their columns unchanged."""
    score_col = make_unique_name("score")
    scored = _with_score(docs, log_ratios, text_col, score_col)
    return scored.filter(
        ~_text_fails_base_filter(col(text_col)) & (col(score_col) >= min_score)
    ).drop(score_col)


def _broadcast_trusted_ids(
    trusted: DataFrame, id_col: str, max_trusted: int
) -> DataFrame:
    ids = (
        trusted.select(col(id_col).alias("id"))
        .distinct()
        .orderBy(xxhash64("id"), "id")
        .limit(max_trusted)
    )
    return broadcast(ids.withColumn("trusted", lit(True)))


def _is_held_out(text: Column) -> Column:
    return pmod(xxhash64(text), lit(_NUM_FOLDS)) == 0


def _count_ngrams(
    texts: DataFrame,
    trusted_ids: DataFrame,
    buckets: int,
    measured: DataFrame | None = None,
) -> DataFrame:
    """Materialize weighted n-gram counts per ``bucket`` for all texts, trusted texts and the trusted training split."""
    # Each task shuffles a full table of counts, so its input should be much larger than that table.
    spark = texts.sparkSession
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = max(
        spark.sparkContext.defaultParallelism, n_bytes // limit(spark, "taskBytes")
    )
    flagged = (
        with_group_size(texts, sketches=measured)
        .join(trusted_ids, "id", "left")
        .coalesce(n_partitions)
    )
    subsets = {
        "raw": lit(True),
        "target": col("trusted"),
        "held_in": col("trusted") & ~_is_held_out(col("text")),
    }
    weights = (
        when(in_subset, 1 / col("group_size")).otherwise(0.0).alias(name)
        for name, in_subset in subsets.items()
    )
    tokenized = flagged.select(*weights, "text").select(
        *subsets, explode(F.array(_tokenize(col("text")))).alias("all")
    )
    tokens = tokenized.select("*", posexplode("all").alias("at", "token"))
    token_pairs = tokens.withColumns(
        {
            "unigram": _unigram_bucket(col("token"), buckets),
            "next": get("all", col("at") + 1),
        }
    )
    bigram = when(
        col("next").isNotNull(),
        _bigram_bucket(col("unigram"), _unigram_bucket(col("next"), buckets), buckets),
    )
    ngrams = token_pairs.select(
        *subsets, explode(F.array("unigram", bigram)).alias("bucket")
    ).dropna(subset="bucket")
    # By default, Spark aggregates only the first 65,536 keys of a task in its fast hash map.
    with settings(spark, {"spark.sql.codegen.aggregate.fastHashMap.capacityBit": 20}):
        return materialize_as_table(
            ngrams.groupBy("bucket").agg(
                *(F.sum(name).alias(name) for name in subsets)
            ),
            "counts",
        )


def _sum_counts(counts: DataFrame, count_col: str) -> float:
    return counts.agg(F.sum(count_col)).first()[0] or 0.0


def _compute_log_ratios(
    counts: DataFrame, count_col: str, buckets: int, smoothing: float
) -> Sequence[float]:
    """Compute smoothed log ratios on the executors and collect them in chunks into a compact float64 array."""
    expected = col("raw") * (
        _sum_counts(counts, count_col) / max(1, _sum_counts(counts, "raw"))
    )
    log_ratio = coalesce(
        log((col(count_col) + smoothing) / (expected + smoothing)), lit(-math.inf)
    )
    ratios_df = counts.select(
        col("bucket").cast("int"),
        (rint(log_ratio * _RATIO_SCALE) / _RATIO_SCALE).alias("ratio"),
    )
    log_ratios = array("d", [0.0]) * buckets
    for start in range(0, buckets, _BUCKETS_PER_FETCH):
        chunk = ratios_df.filter(
            col("bucket").between(start, start + _BUCKETS_PER_FETCH - 1)
        ).toArrow()
        np.asarray(log_ratios)[chunk["bucket"].to_numpy()] = chunk["ratio"].to_numpy()
    return log_ratios


def _calibrate_threshold(held_out: DataFrame, log_ratios: Sequence[float]) -> float:
    scored = _with_score(held_out, log_ratios, "text").select(
        when(~_text_fails_base_filter(col("text")), col("score"))
    )
    scores = scored.distinct().toArrow()[0].drop_null().to_numpy()
    if not len(scores):
        return MIN_SCORE
    quantile_score = min(0.0, float(np.quantile(scores, _LOW_QUANTILE)))
    return max(
        MIN_SCORE,
        round(
            quantile_score + _THRESHOLD_MARGIN + MIN_SCORE / math.sqrt(len(scores)), 4
        ),
    )


def _apply_to_words(
    text: Column, func: Callable[[Column, Column, Column], Column]
) -> Column:
    """Apply ``func`` to a text's words, window hashes and distinct window hashes, evaluating each only once."""

    def apply_with_hashes(words: Column, hashes: Column) -> Column:
        return let(array_distinct(hashes), partial(func, words, hashes))

    return let(
        split_words(text),
        lambda words: let(
            hash_word_ngrams(words, REPEAT_WINDOW), partial(apply_with_hashes, words)
        ),
    )


def _text_metrics(text_col: str, with_windows: bool = False) -> Column:
    """Return the metric columns through a Spark generator, so they are not recomputed for each downstream column."""
    text = null_to_empty(text_col)

    def build_metrics(words: Column, hashes: Column, distinct_hashes: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(hashes, distinct_hashes),
        }
        windows = [distinct_hashes.alias("windows")] if with_windows else []
        return struct(
            *(counts[name].cast("long").alias(name) for name in _METRIC_COLUMNS),
            *windows,
        )

    return inline(F.array(_apply_to_words(text, build_metrics)))


def _text_fails_base_filter(text: Column) -> Column:
    return _apply_to_words(
        text,
        lambda words, *hashes: _counts_fail_base_filter(
            size(words).cast("long"), _count_repeated_words(*hashes)
        ),
    )


def _counts_fail_base_filter(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(null_to_empty(text), lit(_TOKEN_PATTERN), 0)


def _unigram_bucket(token: Column, buckets: int) -> Column:
    return pmod(xxhash64(token), lit(buckets))


def _bigram_bucket(first: Column, second: Column, buckets: int) -> Column:
    """Derive a bigram's bucket from its two unigram buckets, so each token is hashed only once."""
    return (first * _BIGRAM_HASH_MULTIPLIER + second) % buckets


def _with_score(
    docs: DataFrame,
    log_ratios: Sequence[float],
    text_col: str,
    score_col: str = "score",
) -> DataFrame:
    # Higher-order functions reject subqueries but accept columns. A column referenced once is inlined, not copied.
    temp_col = make_unique_name("ratios")
    ratios = array_subquery(docs.sparkSession, np.asarray(log_ratios, np.float64))
    score = let(
        col(temp_col),
        lambda bound_ratios: _score_text(col(text_col), bound_ratios, len(log_ratios)),
    )
    return (
        docs.withColumn(temp_col, ratios)
        .withColumn(temp_col, score)
        .withColumnRenamed(temp_col, score_col)
    )


def _score_text(text: Column, ratios: Column, buckets: int) -> Column:
    def mean_log_ratio(unigrams: Column) -> Column:
        def score_token(previous: Column, unigram: Column) -> Column:
            return ratios[unigram] + ratios[_bigram_bucket(previous, unigram, buckets)]

        token_scores = zip_with(
            *(F.slice(unigrams, start, size(unigrams) - 1) for start in (1, 2)),
            score_token,
        )
        total = aggregate(token_scores, ratios[unigrams[0]], lambda acc, x: acc + x)
        return when(size(unigrams) > 0, total / (2 * size(unigrams) - 1)).otherwise(0.0)

    return let(
        transform(_tokenize(text), lambda token: _unigram_bucket(token, buckets)),
        mean_log_ratio,
    )


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        lines, lambda bound_lines: size(bound_lines) - size(array_distinct(bound_lines))
    )


def _count_repeated_words(hashes: Column, distinct_hashes: Column) -> Column:
    """Count words covered by repeated windows. Sorting makes duplicates adjacent, keeping long texts O(n log n)."""

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return (get(sorted_windows, i - 1)["hash"] == window["hash"]) | (
                get(sorted_windows, i + 1)["hash"] == window["hash"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    sorted_windows = sort_array(
        transform(
            hashes, lambda value, i: struct(value.alias("hash"), i.alias("start"))
        )
    )
    all_distinct = size(distinct_hashes) == size(hashes)
    return (
        when(all_distinct, 0)
        .otherwise(let(let(sorted_windows, find_repeated_starts), count_covered_words))
        .cast("long")
    )
