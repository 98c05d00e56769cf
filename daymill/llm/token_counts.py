"""Byte-level BPE token counting using rank-synchronous merges on ragged arrays (see ``merges``)."""

import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from daymill.llm.chunks import dictionary_encode_chunks, get_chunk_safe_special_tokens
from daymill.llm.inputs import read_tokenizer
from daymill.llm.merges import MergeTable
from daymill.llm.ragged import Ragged, lengths_to_offsets, iter_text_batches
from daymill.llm.words import null_to_empty

# The pre-tokenization pattern that byte-level tokenizers apply before BPE merges.
PRE_TOKEN_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# End of the Latin, Greek and Cyrillic range. Above it, letter classification depends on a library's Unicode version.
_MAX_STABLE_CHAR = "\u052f"

_TEXT_BATCH_BYTES = 8 << 20


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    tokenizer_dir: str | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text under a byte-level BPE ``tokenizer.json``.

    No BOS or EOS token is added, and a special token that appears in a text counts as one token.
    Null and empty texts have 0 tokens. Counting needs no shuffle and preserves duplicate rows and
    all other columns. An existing ``n_tokens`` column is overwritten.
    """
    counter = TokenCounter(json.loads(read_tokenizer(tokenizer_file, tokenizer_dir)))

    @arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                np.concatenate(
                    [
                        counter.count(texts)
                        for _, texts in iter_text_batches(batch, _TEXT_BATCH_BYTES)
                    ]
                )
            )

    return docs.withColumn("n_tokens", count_tokens_udf(null_to_empty(text_col)))


class TokenCounter:
    """Counts BPE tokens, encoding each distinct pre-token only once per batch."""

    def __init__(self, config: dict):
        self._special = _get_validated_special_tokens(config)
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = regex.compile(
            "|".join(map(regex.escape, longest_first)) or "(?!)"
        )
        self._merges = MergeTable(config["model"])
        self._splitter = Split(Regex(PRE_TOKEN_PATTERN.pattern), "isolated")

    def count(self, texts: Ragged) -> np.ndarray:
        """Return the token count of each text."""
        chunks, chunk_ids = dictionary_encode_chunks(texts, self._special)
        split_chunks = [
            self._pre_tokens(chunk) for chunk in chunks.to_numpy(zero_copy_only=False)
        ]
        pre_tokens = pa.array(
            list(chain.from_iterable(split_chunks)), pa.large_string()
        ).dictionary_encode()
        encoded_lengths = self._merges.encode(pre_tokens.dictionary).lengths
        tokens_per_chunk = Ragged(
            encoded_lengths[pre_tokens.indices.to_numpy()],
            lengths_to_offsets(list(map(len, split_chunks))),
        ).sums()
        return Ragged(tokens_per_chunk[chunk_ids.values], chunk_ids.offsets).sums()

    def _pre_tokens(self, chunk: str) -> list[str]:
        is_unicode_stable = chunk.isascii() or max(chunk) <= _MAX_STABLE_CHAR
        if is_unicode_stable and chunk.removeprefix(" ").isalpha():
            return [chunk]
        split = (
            PRE_TOKEN_PATTERN.findall if is_unicode_stable else self._split_as_tokenizer
        )
        segments = self._special_pattern.split(chunk)
        # A single byte is always one token, so use a space as the placeholder for each special token.
        return [token for segment in segments for token in split(segment)] + [" "] * (
            len(segments) - 1
        )

    def _split_as_tokenizer(self, text: str) -> list[str]:
        return [token for token, _ in self._splitter.pre_tokenize_str(text)]


def _get_validated_special_tokens(config: dict) -> list[str]:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    special_tokens = get_chunk_safe_special_tokens(config)
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_plain_bpe = model["type"] == "BPE" and not any(
        map(model.get, unsupported_options)
    )
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if (
        not (is_plain_bpe and is_byte_level)
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or special_tokens is None
    ):
        raise ValueError(
            "token counts need a byte-level BPE tokenizer without normalizer, prefix or suffix"
        )
    return special_tokens
