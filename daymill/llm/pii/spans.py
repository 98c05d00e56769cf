"""Train a span classifier on a corpus and use it to detect and redact PII."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from daymill.llm.pii.candidates import PII_KINDS, candidates
from daymill.llm.pii.gazetteers import Gazetteers
from daymill.llm.pii.label_model import (
    estimate_reliabilities,
    sigmoid,
    train_classifier,
    compute_vote_weights,
)
from daymill.llm.pii.labelers import (
    FEATURE_BUCKETS,
    LABELERS,
    features_of,
    extract_mention,
    apply_labelers,
)
from daymill.llm.ragged import Ragged, lengths_to_offsets
from daymill.operators.ordering import top_k
from daymill.session import materialize_as_table

_VOTES_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "votes": pa.list_(pa.int8()),
        "features": pa.list_(pa.int32()),
    }
)
_SPAN_LIST_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "base": pa.bool_(),
            "score": pa.float64(),
        }
    )
)
# Fraction of the labelers' log odds used as the classifier's offset, so it generalises to unseen vote patterns.
_VOTE_SHARE = 0.5


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler reliabilities, in ``LABELERS`` order, and the classifier trained from them."""

    lists: Gazetteers
    reliabilities: np.ndarray
    weights: np.ndarray
    min_score: float = 0.6

    def spans(self, text: str | None) -> list[tuple[str, int, int, bool, float]]:
        """Return all base spans plus the highest-scoring non-overlapping candidates, sorted by kind and start."""
        scored_spans = []
        for span in candidates(text or "", self.lists):
            mention = extract_mention(text, span)
            votes = apply_labelers(mention, self.lists)
            logit_offset = (
                _VOTE_SHARE * compute_vote_weights(self.reliabilities) @ votes
            )
            scored_spans.append(
                (
                    span,
                    float(
                        sigmoid(
                            logit_offset
                            + self.weights[features_of(mention, votes)].sum()
                        )
                    ),
                )
            )
        selected_spans = []
        coverage_mask = bytearray(len(text or ""))
        for span, score in sorted(scored_spans, key=lambda pair: (-pair[1], pair[0])):
            if (
                span.base
                or score >= self.min_score
                and coverage_mask.find(1, span.start, span.end) < 0
            ):
                coverage_mask[span.start : span.end] = b"\1" * (span.end - span.start)
                selected_spans.append((*span, score))
        return sorted(
            selected_spans, key=lambda span: (PII_KINDS.index(span[0]), span[1])
        )

    def redacted(self, text: str | None) -> str | None:
        parts, cursor = [], 0
        for kind, start, end, *_ in sorted(
            self.spans(text), key=lambda span: (span[1], -span[2])
        ):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]]) if parts else text


def fit_span_model(
    docs: DataFrame,
    gazetteers: Gazetteers = Gazetteers(),
    examples_per_pattern: int = 500,
    max_examples: int = 100_000,
    text_col: str = "text",
) -> SpanModel:
    """Apply the labelers to every candidate span in the corpus and fit a model using only their votes as labels.

    Reliabilities are estimated from the counts of all vote patterns, whose number is bounded.
    The classifier is trained on the spans with the lowest hashes, up to ``examples_per_pattern`` per
    pattern and ``max_examples`` in total, with all patterns weighted equally. If there are no
    candidates, the model falls back to an equally weighted vote of the labelers.
    """

    def label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (text.as_py() or "" for batch in batches for text in batch.column(0))
        mentions = (
            extract_mention(text, span)
            for text in texts
            for span in candidates(text, gazetteers)
        )
        for mention_batch in batched(mentions, 10_000):
            votes = [apply_labelers(mention, gazetteers) for mention in mention_batch]
            columns = [
                [mention.kind for mention in mention_batch],
                votes,
                list(map(features_of, mention_batch, votes)),
            ]
            yield pa.record_batch(columns, schema=_VOTES_SCHEMA)

    votes_df = materialize_as_table(
        docs.select(text_col).mapInArrow(
            label_candidates, from_arrow_schema(_VOTES_SCHEMA)
        ),
        "votes",
    )
    pattern_counts = sorted(votes_df.groupBy("votes").count().collect())
    reliabilities = estimate_reliabilities(
        _build_vote_matrix(pattern_counts),
        np.array([row["count"] for row in pattern_counts]),
    )

    ranked = top_k(
        votes_df,
        ["kind", "votes"],
        [xxhash64("features"), "features"],
        examples_per_pattern,
        "place",
    )
    examples = ranked.orderBy("place", "kind", "votes").take(max_examples)
    log_odds = _build_vote_matrix(examples) @ compute_vote_weights(reliabilities)
    example_counts = Counter((row.kind, *row.votes) for row in examples)
    sample_weights = np.array(
        [1 / example_counts[row.kind, *row.votes] for row in examples]
    )
    features = Ragged(
        np.fromiter(chain.from_iterable(row.features for row in examples), np.int64),
        lengths_to_offsets([len(row.features) for row in examples]),
    )
    weights = train_classifier(
        features,
        sigmoid(log_odds),
        _VOTE_SHARE * log_odds,
        sample_weights,
        FEATURE_BUCKETS,
    )
    return SpanModel(gazetteers, reliabilities, weights)


def find_personal_data(
    docs: DataFrame, model: SpanModel, text_col: str = "text"
) -> DataFrame:
    """Add ``spans``: an array of ``(kind, start, end, base, score)`` with code point offsets, end exclusive.

    Valid email addresses, IPv4 addresses, card numbers and international phone numbers are ``base``
    spans and are always included; the classifier adds the rest. Null and empty texts get an empty array.
    No shuffle is needed. Duplicate rows and other columns are preserved; an existing ``spans`` column is replaced.
    """

    @arrow_udf(from_arrow_type(_SPAN_LIST_TYPE))
    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array([model.spans(text.as_py()) for text in texts], _SPAN_LIST_TYPE)

    return docs.withColumn("spans", detect_spans(text_col))


def redact(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """Replace each span that ``find_personal_data`` detects with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans share one placeholder. Null text stays null, and all rows and other columns are preserved.
    """

    @arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            (model.redacted(text.as_py()) for text in texts),
            pa.string(),
            size=len(texts),
        )

    return docs.withColumn(text_col, redact_texts(text_col))


def _build_vote_matrix(rows: list) -> np.ndarray:
    return np.array([row.votes for row in rows], np.float64).reshape(
        len(rows), len(LABELERS)
    )
