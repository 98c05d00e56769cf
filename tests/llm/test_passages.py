import random

import pytest

from daymill.llm.passages import find_shared_passages
from tests.helpers import to_multiset, fail_first_attempts
from tests.llm.by_hand import prose, find_shared_spans
from tests.llm.corpus import EDGE_CASE_TEXTS, make_docs_df


def assert_matches_reference(docs, texts: list, width: int) -> None:
    expected = [
        (doc_id, *span)
        for doc_id, spans in enumerate(find_shared_spans(texts, width))
        for span in spans
    ]
    assert expected and to_multiset(
        find_shared_passages(docs, width), "doc_id", "start", "end"
    ) == to_multiset(expected)


@pytest.mark.parametrize("width", [1, 12])
def test_overlapping_excerpts_near_threshold(spark, width):
    rng = random.Random(1)
    source = prose("source", 1500).split()

    def sample_excerpt() -> str:
        start = rng.randrange(len(source))
        return " ".join(source[start : start + rng.randrange(8, 30)])

    spliced = [
        " ".join(sample_excerpt() for _ in range(rng.randrange(5))) for _ in range(150)
    ]
    low_entropy = [
        " ".join(rng.choices("ab", [5, 1], k=rng.randrange(100))) for _ in range(20)
    ]
    texts = [
        *spliced,
        *spliced[:10],
        *low_entropy,
        "x y " * 100,
        "y x " * 6,
        "z " * 100,
    ]
    assert_matches_reference(make_docs_df(spark, texts), texts, width)


def test_handles_edge_case_rows_and_task_retries(spark):
    passage = prose("passage", 60)
    repeated_text = prose("refrain", 60)
    texts = [
        *EDGE_CASE_TEXTS,
        f"é {passage}",
        passage.upper().replace(" ", "\r\n"),
        f"{repeated_text} {repeated_text}",
    ]
    assert_matches_reference(
        fail_first_attempts(make_docs_df(spark, texts, "doc", "id", "tied")), texts, 51
    )


def test_documents_are_keyed_by_id_and_text(spark):
    rows = [
        ("a", "one two"),
        ("a", "one two"),
        ("b", "x y z"),
        ("b", "w x y"),
        (None, "y z"),
        (None, "z y"),
    ]
    passages = find_shared_passages(
        spark.createDataFrame(rows, "name string, body string"), 2, "name", "body"
    )
    assert to_multiset(passages, "name", "start", "end") == to_multiset(
        [("b", 0, 3), ("b", 1, 3), (None, 0, 2)]
    )


def test_handles_empty_input_and_rejects_threshold_below_minimum(no_docs):
    assert find_shared_passages(no_docs, 51).isEmpty()
    with pytest.raises(ValueError):
        find_shared_passages(no_docs, 0)
