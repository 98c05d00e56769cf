import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daymill.llm import queries
from daymill.llm.differencing import (
    balance_windows,
    fill_window_gaps,
    pack_into_windows,
)
from daymill.llm.inputs import read_tokenizer
from daymill.llm.packing import assemble_sequences, pack_pieces
from daymill.llm.ragged import encode_utf8
from daymill.llm.token_ids import ID_TYPE, TokenEncoder, tokenize_and_chunk
from tests.helpers import to_multiset, fail_first_attempts, physical_plan
from tests.llm.by_hand import sequence_token_counts
from tests.llm.corpus import EDGE_CASE_TEXTS, make_docs_df

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \n'É\u0301İΣ7<", "'s", "aa", "The", "...", "<|endoftext|>"]
)


@pytest.mark.parametrize(
    ("count", "loads"), [(2, [14, 16]), (3, [8, 11, 11]), (9, [4, 5, 6, 7, 8])]
)
def test_differencing_matches_known_partitions(count, loads):
    lengths = np.array([8, 7, 6, 5, 4])
    assert sorted(np.bincount(balance_windows(lengths, count), lengths)) == loads


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 20), max_size=60))
def test_windows_do_not_exceed_capacity(lengths):
    lengths = np.array(lengths, np.int64)
    assert np.bincount(pack_into_windows(lengths, 20), lengths).max(initial=0) <= 20


def test_windows_are_added_only_as_needed():
    assert sorted(np.bincount(pack_into_windows(np.array([4] * 10), 10))) == [2] * 5
    with pytest.raises(ValueError):
        pack_into_windows(np.array([11]), 10)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(0, 20), min_size=1, max_size=60), st.integers(1, 20))
def test_gap_filling_preserves_tokens_and_bounds_padding(lengths, min_gap):
    lengths = np.array(lengths, np.int64)
    items, starts, sizes, windows = fill_window_gaps(
        lengths, pack_into_windows(lengths, 20), 20, min_gap
    )
    tokens = [
        (item, start + n)
        for item, start, size in zip(items, starts, sizes)
        for n in range(size)
    ]
    assert tokens == [
        (item, n) for item, length in enumerate(lengths) for n in range(length)
    ]
    assert np.count_nonzero(sizes == 0) == np.count_nonzero(lengths == 0)
    token_counts = np.bincount(windows, sizes)
    assert (
        token_counts.max() <= 20
        and (20 - token_counts).sum() < min_gap * len(token_counts) + 20
    )


def test_gap_filling_splits_only_to_reduce_window_count():
    lengths = np.array([15, 15, 15])
    assert fill_window_gaps(lengths, pack_into_windows(lengths, 20), 20, 1)[
        2
    ].tolist() == [15, 15, 15]


@pytest.mark.parametrize(
    ("file", "tokenizer"),
    [
        (queries.PACKING_TOKENIZER, "word_tokenizer"),
        (queries.COUNTING_TOKENIZER, "byte_tokenizer"),
    ],
)
def test_chunked_token_ids_match_tokenizer(spark, request, file, tokenizer):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    expected = []
    for doc_id, text in rows:
        encoding = request.getfixturevalue(tokenizer).encode(
            text or "", add_special_tokens=False
        )
        ids = np.array([*encoding.ids, 2], ID_TYPE)
        pieces = (
            (start, ids[start : start + 100]) for start in range(0, len(ids), 100)
        )
        expected += [
            (doc_id, start, len(piece), len(ids), piece.tobytes())
            for start, piece in pieces
        ]
    assert to_multiset(
        tokenize_and_chunk(make_docs_df(spark, rows, "ids", "start"), file, 2, 100)
    ) == to_multiset(expected)


@pytest.fixture(scope="module")
def encoder() -> TokenEncoder:
    return TokenEncoder(read_tokenizer(queries.PACKING_TOKENIZER))


def encode_texts(encoder: TokenEncoder, texts: list[str]) -> list[list[int]]:
    values, offsets = encoder.encode(encode_utf8(pa.array(texts)))
    return [row.tolist() for row in np.split(values, offsets[1:-1])]


@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.characters(exclude_categories=["Cs"])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_tokenizer(encoder, word_tokenizer, texts):
    assert encode_texts(encoder, texts) == [
        word_tokenizer.encode(text).ids for text in texts
    ]


def test_european_letter_encoding_matches_tokenizer(encoder, word_tokenizer):
    texts = [f"{letter} A{letter}b{letter}." for letter in map(chr, range(0x600))]
    assert encode_texts(encoder, texts) == [
        word_tokenizer.encode(text).ids for text in texts
    ]


def assert_tightly_packed(pieces: list, texts: dict, tokenizer) -> None:
    token_counts = sequence_token_counts(pieces)
    assert (
        max(token_counts) <= 4096
        and len(token_counts) <= sum(token_counts) / 4096 * 1.02 + 1
    )
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], ID_TYPE
        )
        offset = 0
        for piece in sorted(piece for piece in pieces if piece.doc_id == doc_id):
            assert (piece.start, piece.doc_tokens) == (offset, len(ids))
            assert piece.ids_crc32 == zlib.crc32(ids[offset : offset + piece.length])
            offset += piece.length
        assert offset == len(ids)


def test_query_packs_each_token_once_with_little_padding(
    spark, small_tables, small_texts, word_tokenizer
):
    assert_tightly_packed(
        queries.packed_pieces(spark, small_tables).collect(),
        small_texts,
        word_tokenizer,
    )


def test_duplicates_just_over_half_capacity_pack_with_little_padding(
    spark, word_tokenizer
):
    texts = dict.fromkeys(range(60), " ".join(map(str, range(100, 800))))
    packed = queries.pack_documents(make_docs_df(spark, list(texts.items())))
    assert_tightly_packed(packed.collect(), texts, word_tokenizer)
    assert "Exchange" not in physical_plan(packed)


def test_identical_pieces_are_balanced_across_pools_and_stable_on_retry(spark):
    rows = [(5, "own", "own")] * 300 + [(None, "own", "own")]
    input_df = spark.createDataFrame(rows, "length long, offset string, pool string")
    packed = pack_pieces(fail_first_attempts(input_df), capacity=20, pool_pieces=50)
    pieces = packed.collect()
    assert to_multiset(fail_first_attempts(packed)) == to_multiset(pieces)
    assert to_multiset([(piece.length, piece.pool) for piece in pieces]) == to_multiset(
        input_df, "length", "pool"
    )
    assert sorted(
        to_multiset([(piece.sequence_id >> 32,) for piece in pieces]).values()
    ) == [75, 75, 75, 76]
    assert max(sequence_token_counts([piece for piece in pieces if piece.length])) == 20


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    placements = [(0, 2, [3]), (0, 0, [1, 2]), (1, 0, [4, 5, 6, 7])]
    rows = [
        (sequence_id, offset, len(ids), np.array(ids, ID_TYPE).tobytes())
        for sequence_id, offset, ids in placements
    ]
    pieces = spark.createDataFrame(
        rows, "sequence_id long, offset long, length long, ids binary"
    )
    sequences = sorted(assemble_sequences(pieces, capacity=6, pad_id=9).collect())
    assert [np.frombuffer(row.ids, ID_TYPE).tolist() for row in sequences] == [
        [1, 2, 3, 9, 9, 9],
        [4, 5, 6, 7],
    ]
    assert sequences[0].piece_offsets == [0, 2]


def test_empty_input_returns_no_sequences(no_docs):
    assert pack_pieces(queries.chunk_documents(no_docs)).isEmpty()
