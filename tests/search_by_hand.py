"""Plain Python reference implementations of indexing and ranking that process one document at a time."""

import math
import re
from collections import Counter
from collections.abc import Mapping, Sequence

from numpy import float32

from daymill.sources.inputs import ADDRESS_FIELDS

# Field lengths representable in one byte: the first 32 exactly, then eight steps per doubling.
QUANTIZED_LENGTHS = [
    *range(32),
    *(24 + (mantissa << shift) for shift in range(28) for mantissa in range(8, 16)),
]


def reference_postings(address: Sequence[str | None]) -> list[tuple]:
    """Return ``(field, term, tf, field_len)`` postings for the four address fields of a document."""
    postings = []
    for field, text in zip(ADDRESS_FIELDS, address):
        tokens = re.findall(r"[^\W_]+", (text or "").lower())
        postings += [
            (field, term, tf, len(tokens)) for term, tf in Counter(tokens).items()
        ]
    return postings


def reference_server_ranking(
    documents: Mapping[int, list[str]], terms: list[str], top_k: int
) -> list[tuple[int, float]]:
    """Return the top ``(doc_id, score)`` hits by BM25, using float32 and field lengths quantized to one byte."""
    non_empty = {doc_id: tokens for doc_id, tokens in documents.items() if tokens}
    avg_length = float32(sum(map(len, non_empty.values())) / len(non_empty))
    one = float32(1)
    k1 = float32(1.2)
    b = float32(0.75)
    scores = Counter()
    for term in terms:
        matches = {
            doc_id: tokens for doc_id, tokens in non_empty.items() if term in tokens
        }
        weight = (k1 + one) * float32(
            math.log(1 + (len(non_empty) - len(matches) + 0.5) / (len(matches) + 0.5))
        )
        for doc_id, tokens in matches.items():
            length = float32(
                max(
                    quantized
                    for quantized in QUANTIZED_LENGTHS
                    if quantized <= len(tokens)
                )
            )
            inverse_norm = one / (k1 * (one - b + b * length / avg_length))
            scores[doc_id] += float(
                weight - weight / (one + float32(tokens.count(term)) * inverse_norm)
            )
    hits = [(doc_id, float(float32(score))) for doc_id, score in scores.items()]
    return sorted(hits, key=lambda hit: (-hit[1], hit[0]))[:top_k]
