import json
import unicodedata

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from daymill.llm import queries
from daymill.llm.inputs import read_tokenizer
from daymill.llm.ragged import encode_utf8
from daymill.llm.token_counts import TokenCounter, count_tokens
from tests.helpers import to_multiset
from tests.llm.by_hand import prose
from tests.llm.corpus import EDGE_CASE_TEXTS, make_docs_df

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        " ",
        "\n",
        " ",
        "\x1c",
        "\x85",
        "'s",
        "aa",
        "the",
        "0",
        "...",
        "<|endoftext|>",
        "<",
    ]
)


@pytest.fixture(scope="module")
def counter() -> TokenCounter:
    return TokenCounter(json.loads(read_tokenizer(queries.COUNTING_TOKENIZER)))


@settings(deadline=None, database=None, max_examples=400)
@given(
    texts=st.lists(
        st.lists(
            EDGE_CASE_FRAGMENTS | st.characters(exclude_categories=["Cs", "Cn"])
        ).map("".join),
        min_size=1,
    )
)
def test_counts_match_tokenizer(counter, byte_tokenizer, texts):
    assert counter.count(encode_utf8(pa.array(texts))).tolist() == [
        len(byte_tokenizer.encode(text)) for text in texts
    ]


def test_counts_match_tokenizer_across_unicode_versions(spark, byte_tokenizer):
    alphanumerics = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(0x34000))))
    newly_assigned = [
        char for char in alphanumerics if unicodedata.category(char) == "Cn"
    ]
    texts = [
        f"a{char}'s the{char}1.. {char}e"
        for char in [*map(chr, range(0x600)), *newly_assigned[::9]]
    ]
    result = count_tokens(make_docs_df(spark, texts), queries.COUNTING_TOKENIZER)
    assert to_multiset(result, "text", "n_tokens") == to_multiset(
        [(text, len(byte_tokenizer.encode(text))) for text in texts]
    )


def test_handles_edge_case_rows(spark, byte_tokenizer, no_docs):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (-1, prose("one word", 10_000).replace(" ", "")),
        (None, "twice"),
        (None, "twice"),
    ]
    result = count_tokens(
        make_docs_df(spark, rows, "n_tokens"), queries.COUNTING_TOKENIZER
    )
    assert to_multiset(result) == to_multiset(
        [(*row, len(byte_tokenizer.encode(row[1] or ""))) for row in rows]
    )
    assert count_tokens(no_docs, queries.COUNTING_TOKENIZER).isEmpty()


def test_query_counts_tokens_for_every_document(
    spark, small_tables, small_texts, byte_tokenizer
):
    counts = {
        doc_id: len(byte_tokenizer.encode(text)) for doc_id, text in small_texts.items()
    }
    expected = [
        (doc_id, len(small_texts[doc_id].encode()), count, count > 512)
        for doc_id, count in counts.items()
    ]
    assert to_multiset(queries.token_counts(spark, small_tables)) == to_multiset(
        expected
    )


def test_rejects_non_byte_level_tokenizer(no_docs):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(no_docs, queries.PACKING_TOKENIZER)
