"""Tokenize documents and split the token ids into chunks that fit a training context window."""

import json
import re
import string
from collections.abc import Iterator
from itertools import batched
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from daymill.llm.chunks import dictionary_encode_chunks, get_chunk_safe_special_tokens
from daymill.llm.inputs import read_tokenizer
from daymill.llm.merges import MergeTable
from daymill.llm.ragged import (
    Ragged,
    to_binary_array,
    lengths_to_offsets,
    positions_within_rows,
    iter_text_batches,
    concat_ragged,
)

ID_TYPE = np.dtype("<u4")

# The normalization and pre-tokenization steps of a word-level tokenizer, as listed in its config.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]

# Latin, Greek and Cyrillic letters that the steps above only lowercase, each to a single character.
_LETTERS = "".join(
    letter
    for letter in map(chr, range(0x500))
    if letter.isalpha()
    and normalize("NFC", letter) == letter
    and len(letter.lower()) == 1
)
_PUNCTUATION = string.punctuation.replace("<", "")
_PLAIN_CHUNK_PATTERN = rf"\A[ \n]?[{_LETTERS}]+[{re.escape(_PUNCTUATION)}]*\z"

_TEXT_BATCH_BYTES = 8 << 20
_PIECES_PER_CALL = 256


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    chunk_size: int,
    tokenizer_dir: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``eos_token_id`` and split into chunks of at most ``chunk_size`` tokens.

    Returns one row per chunk with ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens`` and ``ids`` (little-endian uint32). A null or empty text yields one chunk containing
    only ``eos_token_id``. Each row is a separate document, even if its id is null or duplicated. Other
    columns are not read.
    """
    encoder = TokenEncoder(read_tokenizer(tokenizer_file, tokenizer_dir))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_text_batches(batch["text"], _TEXT_BATCH_BYTES):
                yield _build_chunk_batch(
                    batch["doc_id"][row_slice],
                    encoder.encode(texts),
                    eos_token_id,
                    chunk_size,
                )

    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"), col(text_col).alias("text")
    )
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: Ragged, eos_token_id: int, chunk_size: int
) -> pa.RecordBatch:
    ids_with_eos = np.insert(token_ids.values, token_ids.offsets[1:], eos_token_id)
    doc_tokens = token_ids.lengths + 1
    chunk_counts = -(-doc_tokens // chunk_size)
    doc_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    starts = positions_within_rows(chunk_counts) * chunk_size
    lengths = np.minimum(doc_tokens[doc_idx] - starts, chunk_size)
    serialized_ids = to_binary_array(
        Ragged(
            ids_with_eos.view(np.uint8), lengths_to_offsets(lengths) * ID_TYPE.itemsize
        )
    ).cast(pa.binary())
    columns = [
        doc_ids.take(doc_idx),
        starts,
        lengths,
        doc_tokens[doc_idx],
        serialized_ids,
    ]
    return pa.record_batch(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])


class TokenEncoder:
    """Encodes texts as token ids, with a fast path for tokenizers that lowercase and use an end-of-word suffix.

    Such tokenizers encode each word independently. The distinct plain words of a batch use vectorized
    BPE merges, and only the remaining distinct fragments are passed to the ``tokenizers`` library.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        config = json.loads(tokenizer_json)
        self._special = get_chunk_safe_special_tokens(config)
        self._merges = (
            MergeTable(config["model"])
            if _supports_per_word_encoding(config, self._special)
            else None
        )

    def encode(self, texts: Ragged) -> Ragged:
        if self._merges is None:
            decoded = (text.decode() for text in to_binary_array(texts).to_pylist())
            encodings = (
                self._tokenizer.encode(text, add_special_tokens=False)
                for text in decoded
            )
            return concat_ragged(
                [
                    Ragged(
                        np.array(encoding.ids, ID_TYPE),
                        lengths_to_offsets([len(encoding)]),
                    )
                    for encoding in encodings
                ],
                ID_TYPE,
            )
        chunks, chunk_ids = dictionary_encode_chunks(texts, self._special)
        is_plain = pc.match_substring_regex(chunks, _PLAIN_CHUNK_PATTERN)
        words = pc.utf8_lower(
            pc.ascii_trim(pc.if_else(is_plain, chunks, ""), " \n" + _PUNCTUATION)
        ).dictionary_encode()
        remainders = pc.if_else(
            is_plain, pc.utf8_ltrim(chunks, " \n" + _LETTERS), chunks
        ).dictionary_encode()
        encoded_parts = concat_ragged(
            [
                self._merges.encode(words.dictionary),
                *self._ask(remainders.dictionary.to_pylist()),
            ],
            ID_TYPE,
        )
        part_idx = np.column_stack(
            [words.indices, remainders.indices.to_numpy() + len(words.dictionary)]
        )
        values, offsets = encoded_parts.take(part_idx.ravel())
        token_ids = Ragged(values, offsets[::2]).take(chunk_ids.values)
        return Ragged(token_ids.values, token_ids.offsets[chunk_ids.offsets])

    def _ask(self, fragments: list[str]) -> Iterator[Ragged]:
        for batch in batched(fragments, _PIECES_PER_CALL):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            yield Ragged(
                np.array(encoding.ids, ID_TYPE),
                np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1)),
            )


def _supports_per_word_encoding(config: dict, special_tokens: list[str] | None) -> bool:
    model = config["model"]
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        config["normalizer"] == {"type": "Sequence", "normalizers": _WORD_NORMALIZERS}
        and len(pre_tokenizers) == len(_WORD_PRE_TOKENIZERS)
        and all(
            actual | expected == actual
            for actual, expected in zip(pre_tokenizers, _WORD_PRE_TOKENIZERS)
        )
        and bool(model.get("end_of_word_suffix"))
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and special_tokens is not None
        and all("<" in token for token in special_tokens)
    )
