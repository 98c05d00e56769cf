"""Pure-Python reference implementations of the corpus operators, for verifying results on small inputs."""

import random
import re
from collections import Counter
from itertools import combinations, groupby
from string import ascii_lowercase, ascii_uppercase

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def prose(seed: object, num_words: int, vocab_size: int = 5000) -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(str(seed))
    numbers = " ".join(str(rng.randrange(vocab_size)) for _ in range(num_words))
    return numbers.translate(str.maketrans("0123456789", "aetnsiorld"))


def shingles(text: str | None, ngram_size: int) -> set[tuple[str, ...]]:
    words = WORD_PATTERN.findall((text or "").translate(_LOWER))
    return {
        tuple(words[start : start + ngram_size])
        for start in range(max(1, len(words) - ngram_size + 1))
    } - {()}


def near_duplicate_components(
    texts: dict[int, str | None], ngram_size: int
) -> dict[int, int]:
    shingle_sets = {
        doc_id: shingles(text, ngram_size) for doc_id, text in texts.items()
    }
    parent = {doc_id: doc_id for doc_id in shingle_sets}

    def find_root(doc_id: int) -> int:
        return doc_id if parent[doc_id] == doc_id else find_root(parent[doc_id])

    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if left and 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right)):
            intersection_size = len(left & right)
            if 5 * intersection_size >= 4 * (
                len(left) + len(right) - intersection_size
            ):
                min_root, max_root = sorted((find_root(left_id), find_root(right_id)))
                parent[max_root] = min_root
    return {doc_id: find_root(doc_id) for doc_id in shingle_sets}


def remove_repeated_spans(
    texts: list[str | None], min_length: int
) -> list[tuple[bytes, list[tuple[int, int]]]]:
    """Remove repeated byte spans and return each text's remaining bytes and removed ranges."""
    encoded = [(text or "").encode() for text in texts]
    hash_counts = Counter(
        hash(data[start : start + min_length])
        for data in encoded
        for start in range(len(data) - min_length + 1)
    )
    results = []
    for data in encoded:
        removed_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if hash_counts[hash(data[start : start + min_length])] > 1:
                removed_mask[start : start + min_length] = b"\1" * min_length
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results.append(
            (
                remaining_bytes,
                [match.span() for match in re.finditer(b"\1+", removed_mask)],
            )
        )
    return results


def find_shared_spans(
    texts: list[str | None], ngram_size: int
) -> list[list[tuple[int, int]]]:
    """Return each text's maximal word spans covered by n-grams that also occur in another text."""
    words_by_doc = [
        WORD_PATTERN.findall((text or "").translate(_LOWER)) for text in texts
    ]
    ngrams_by_doc = [
        [
            tuple(words[start : start + ngram_size])
            for start in range(len(words) - ngram_size + 1)
        ]
        for words in words_by_doc
    ]
    doc_freq = Counter(ngram for ngrams in ngrams_by_doc for ngram in set(ngrams))
    results = []
    for words, ngrams in zip(words_by_doc, ngrams_by_doc):
        shared_mask = bytearray(len(words))
        for start, ngram in enumerate(ngrams):
            if doc_freq[ngram] > 1:
                shared_mask[start : start + ngram_size] = b"\1" * ngram_size
        results.append([match.span() for match in re.finditer(b"\1+", shared_mask)])
    return results


def base_quality_metrics(text: str | None) -> tuple[int, int, int, int, int, bool]:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * repeated_word_count > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        failed,
    )


def mix_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        remaining_budget = sum(sizes.values()) - sum(targets.values())
        allocations = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        capped_targets = {
            source: 3.0 * sizes[source]
            for source in uncapped_weights
            if allocations[source] > 3 * sizes[source]
        }
        if not capped_targets:
            return targets | allocations
        targets |= capped_targets


def find_base_pii(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card_number(value: str) -> bool:
        luhn_terms = (
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return (
            13 <= len(extract_digits(value)) <= 19
            and sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def sequence_token_counts(chunks: list) -> list[int]:
    """Return the token count of each packed sequence, asserting that its chunks are contiguous."""
    token_counts = []
    sorted_chunks = sorted(chunks, key=lambda row: (row.sequence_id, row.offset))
    for _, sequence_chunks in groupby(sorted_chunks, lambda row: row.sequence_id):
        token_counts.append(0)
        for chunk in sequence_chunks:
            assert chunk.offset == token_counts[-1]
            token_counts[-1] += chunk.length
    return token_counts
