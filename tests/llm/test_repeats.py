import random
from hashlib import sha256

import pytest

from daymill.llm import queries
from daymill.llm.repeats import remove_duplicate_substrings
from tests.helpers import to_multiset, fail_first_attempts
from tests.llm.by_hand import prose, find_shared_spans, remove_repeated_spans
from tests.llm.corpus import EDGE_CASE_TEXTS, make_docs_df


def assert_matches_reference(docs, texts: list, min_length: int) -> None:
    rows = remove_duplicate_substrings(docs, min_length).collect()
    actual = [
        (row.text, row.kept_bytes, *map(tuple, row.removed_spans)) for row in rows
    ]
    expected = [
        (text, kept_bytes, *spans)
        for text, (kept_bytes, spans) in zip(
            texts, remove_repeated_spans(texts, min_length)
        )
    ]
    assert to_multiset(actual) == to_multiset(expected)


def test_query_matches_brute_force_reference(spark, small_tables, small_texts):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (kept_bytes, spans) in zip(
            small_texts.items(), remove_repeated_spans(list(small_texts.values()), 400)
        )
    ]
    shared_word_counts = [
        sum(end - start for start, end in spans)
        for spans in find_shared_spans(list(small_texts.values()), 51)
    ]
    expected = [
        (*row, word_count) for row, word_count in zip(expected, shared_word_counts)
    ]
    assert to_multiset(queries.repeated_strings(spark, small_tables)) == to_multiset(
        expected
    )


def test_query_counts_shared_passages_below_removal_threshold(spark, tmp_path):
    passages = [prose("over", 51)] * 2 + [prose("under", 50)] * 2
    assert all(len(passage) < 390 for passage in passages)
    texts = [f"{i} {passage} {i}" for i, passage in enumerate(passages)]
    rows = [*enumerate(texts), (0, texts[0]), (0, "another text"), (None, None)]
    make_docs_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = to_multiset(
        queries.repeated_strings(spark, str(tmp_path)),
        "doc_id",
        "n_removed",
        "n_shared_words",
    )
    assert actual == to_multiset(
        [
            (0, 0, 51),
            (1, 0, 51),
            (2, 0, 0),
            (3, 0, 0),
            (0, 0, 51),
            (0, 0, 0),
            (None, 0, 0),
        ]
    )


def test_overlapping_excerpts_near_threshold(spark, at_either_scale):
    rng = random.Random(1)
    source = prose("source", 800)

    def sample_excerpt() -> str:
        start = rng.randrange(len(source))
        return source[start : start + rng.randrange(30, 90)]

    spliced = [
        "".join(sample_excerpt() for _ in range(rng.randrange(5))) for _ in range(150)
    ]
    low_entropy = [
        "".join(rng.choices("ab", [12, 1], k=rng.randrange(200))) for _ in range(40)
    ]
    units = [prose(seed, 4)[: 1 + seed % 12].upper() for seed in range(40)]
    length_samplers = [lambda: rng.randrange(100, 400), lambda: rng.randrange(44, 56)]
    periodic = [
        sample_excerpt()
        + (unit * 500)[rng.randrange(9) :][: sample_length()]
        + sample_excerpt()
        for unit in units
        for sample_length in length_samplers
    ]
    texts = [
        *spliced,
        *low_entropy,
        *periodic,
        *(text[-110:] for text in periodic[::8]),
        "x" * 48,
        "y" * 49,
        "abc" * 17,
    ]
    assert_matches_reference(make_docs_df(spark, texts), texts, 48)


def test_handles_edge_case_rows_and_task_retries(spark):
    passage = prose("passage", 200)
    duplicate_text = prose("twice", 200)
    texts = [
        *EDGE_CASE_TEXTS,
        f"<{passage[:400]}>",
        f"[{passage[:400]}]",
        f"({passage[450:849]})",
        f"{{{passage[450:849]}}}",
        duplicate_text,
        duplicate_text,
        prose("nameless", 200),
        prose("also nameless", 200),
    ]
    ids = [*range(len(texts) - 4), 0, 0, None, None]
    docs = make_docs_df(spark, list(zip(ids, texts)), "doc", "rank", "kept_bytes")
    assert_matches_reference(fail_first_attempts(docs), texts, 400)


def test_split_multibyte_character_decodes_to_replacement_character(spark):
    shared_prefix = prose("shared", 10)
    result = remove_duplicate_substrings(
        make_docs_df(spark, [f"{shared_prefix}é", f"{shared_prefix}è"]), 32
    )
    assert to_multiset(result, "kept_bytes", "kept_text") == to_multiset(
        [(b"\xa9", "�"), (b"\xa8", "�")]
    )


def test_handles_empty_input_and_rejects_threshold_below_minimum(no_docs):
    assert remove_duplicate_substrings(no_docs).isEmpty()
    with pytest.raises(ValueError):
        remove_duplicate_substrings(no_docs, 8)
