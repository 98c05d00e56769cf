"""Tests for PII detection and redaction. All names, numbers, addresses and credentials are synthetic."""

import random
import time
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daymill.llm import queries
from daymill.llm.pii.candidates import BASE_PII_KINDS, candidates
from daymill.llm.pii.gazetteers import Gazetteers
from daymill.llm.pii.label_model import estimate_reliabilities
from daymill.llm.pii.spans import find_personal_data, fit_span_model, redact
from tests.helpers import to_multiset
from tests.llm.by_hand import find_base_pii, prose
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, make_docs_df


def sentences(seed: int) -> list[tuple[str, str | None, str]]:
    """Generate (text, PII kind, embedded value) examples. The kind is None for negative examples."""
    rng = random.Random(seed)

    def random_string(alphabet: str, length: int) -> str:
        return "".join(rng.choices(alphabet, k=length))

    def random_digits(length: int) -> str:
        return "1" + random_string("23457", length - 1)

    full_name = f"{rng.choice(['Laura', 'Klaus', 'Pierre'])} {rng.choice(['Weber', 'Smith', 'Qorvan'])}"
    cases = [
        ("call", "phone", f"({random_digits(3)}) 555-{random_digits(4)}"),
        ("and", "phone", f"{random_digits(3)}-555-{random_digits(4)}"),
        ("phone:", "phone", random_digits(10)),
        (
            "ssn",
            "national_id",
            f"{random_digits(3)}-{random_digits(2)}-{random_digits(4)}",
        ),
        ("to", "iban", "DE89 3704 0044 0532 0130 00"),
        ("password =", "secret", "9" + random_string("abcdef0123456789", 17)),
        ("with", "secret", "AKIA" + random_string("ABCDEFGH234567", 16)),
        ("from", "ip", f"2001:db8::{random_digits(4)}"),
        ("mail", "email", "kim [at] example [dot] org"),
        ("met", "name", full_name),
        ("saw Dr.", "name", "Zelbrin"),
        ("lives at", "address", f"{random_digits(3)} Maple Street"),
        ("order", None, random_digits(10)),
        ("about", None, random_digits(9)),
        ("commit", None, "9" + random_string("abcdef0123456789", 39)),
        ("at", None, "12:30:45"),
        ("on", None, "2018-03-01"),
        ("under the", None, "General Public License"),
        ("near", None, "Great Salt Lake"),
        ("password:", None, "required"),
    ]
    return [
        (f"{prose((seed, value), 6)} {prefix} {value} {prose(seed, 4)}", kind, value)
        for prefix, kind, value in cases
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(
        make_docs_df(
            spark, [text for seed in range(30) for text, _, _ in sentences(seed)]
        )
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                *"@.+- ()_aé\n07",
                "256",
                "25",
                "x@y.z",
                "1.2",
                "4111 1111",
                "4111111111111111",
            ]
        )
    )
)
def test_base_spans_match_reference(fragments):
    text = "".join(fragments)
    assert [
        span[:3] for span in candidates(text, Gazetteers()) if span.base
    ] == find_base_pii(text)


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "+1", "a@", "Aa ", "f:", "a.", "key="]
)
def test_scans_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    candidates(unit * 100_000 + " @ 1 [at]", Gazetteers())
    assert time.process_time() - start_time < 10


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.75, 0.6])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    is_correct = rng.random((50_000, 4)) < true_reliabilities
    has_vote = rng.random((50_000, 4)) < 0.7
    votes = np.where(is_correct, true_labels, -true_labels) * has_vote
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_reliabilities(patterns, counts) == pytest.approx(
        true_reliabilities, abs=0.02
    )


def test_detects_held_out_spans_and_ignores_negative_examples(model):
    for text, kind, value in (
        case for seed in range(100, 120) for case in sentences(seed)
    ):
        actual = [(span[0], text[span[1] : span[2]]) for span in model.spans(text)]
        incidental_matches = [
            (base_kind, text[start:end])
            for base_kind, start, end in find_base_pii(text)
        ]
        assert actual == (incidental_matches or [(kind, value)] * bool(kind))


@pytest.mark.parametrize(
    ("names", "redacted"),
    [
        ("Juan Carlos García López", "[NAME]"),
        ("Mr. John Smith Mrs. Jane Doe", "Mr. [NAME] Mrs. [NAME]"),
        ("Laura Weber Klaus Schmidt Pierre Dubois", "[NAME] [NAME] [NAME]"),
        ("Prof. Dr. Zelbrin Orlo Qorvan Tesk", "Prof. Dr. [NAME]"),
    ],
)
def test_fully_redacts_each_name_in_phrase(model, names, redacted):
    assert model.redacted(f"we met {names} today") == f"we met {redacted} today"


def test_long_name_list_yields_one_span_per_name():
    text = "John Smith " * 20_000
    assert [text[span.start : span.end] for span in candidates(text, Gazetteers())] == [
        "John Smith"
    ] * 20_000


def test_query_keeps_base_spans_and_ignores_non_pii_text(
    spark, small_tables, small_texts
):
    result = queries.personal_data(spark, small_tables).collect()
    assert len(result) == len(small_texts)
    for row in result:
        text = small_texts[row.doc_id]
        base_spans = [":".join(map(str, span)) for span in find_base_pii(text)]
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in base_spans) for kind in BASE_PII_KINDS
        )
        assert row.base_sha256 == sha256(",".join(base_spans).encode()).hexdigest()
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("secret")
        ] == base_spans
        assert row.spans.count("secret") == text.lower().count("token = ")


def test_handles_edge_case_rows(spark, model, no_docs):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "é😀 a@b.example"),
        (None, "é😀 a@b.example"),
    ]
    docs = make_docs_df(spark, rows, "spans", "votes")
    actual = collect_sorted_by_id(find_personal_data(docs, fit_span_model(docs)))
    assert [[span[:4] for span in row.spans] for row in actual] == [[]] * len(
        EDGE_CASE_TEXTS
    ) + [[("email", 3, 14, True)]] * 2
    assert find_personal_data(no_docs, fit_span_model(no_docs)).isEmpty()


def test_redaction(spark, model):
    texts = [
        None,
        "",
        "write a@b.example or call +1 (555) 010-0199.",
        "root@10.0.0.1 is one span",
    ]
    expected = [None, "", "write [EMAIL] or call [PHONE].", "[EMAIL] is one span"]
    assert to_multiset(redact(make_docs_df(spark, texts), model)) == to_multiset(
        list(enumerate(expected))
    )
