"""Split texts at boundaries that no token can span, so that each distinct chunk is tokenized only once."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from daymill.llm.ragged import Ragged, to_binary_array, is_space

# Possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = (
    *range(0x09, 0x0E),
    *range(0x1C, 0x21),
    0xC2,
    0xE1,
    0xE2,
    0xE3,
)


def dictionary_encode_chunks(
    texts: Ragged, special_tokens: Iterable[str]
) -> tuple[pa.Array, Ragged]:
    """Split texts into chunks and return the distinct chunks plus a row of chunk indexes per text.

    A chunk is typically a word with its leading space. Texts are split before the last character of a
    whitespace run, where byte-level and word-level pre-tokenizers also split. A run before a special
    token is not split, because the tokenizer treats it as the end of a text.
    """
    can_start_word = np.ones(256, bool)
    can_start_word[
        [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in special_tokens)]
    ] = False
    data = texts.values
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_space(data[:-1]) & can_start_word[data[1:]]
    # Don't split before a text's last byte: the byte after it belongs to the next text.
    is_boundary[texts.offsets - 1] = False
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = to_binary_array(Ragged(data, boundaries)).dictionary_encode()
    chunks = encoded.dictionary.cast(pa.large_string())
    return chunks, Ragged(
        encoded.indices.to_numpy(), np.searchsorted(boundaries, texts.offsets)
    )


def get_chunk_safe_special_tokens(tokenizer_config: dict) -> list[str] | None:
    """Return a tokenizer's added tokens, or None if any contains or consumes whitespace and so could span chunks."""
    added_tokens = tokenizer_config["added_tokens"]
    if any(
        t["lstrip"]
        or t["rstrip"]
        or t["single_word"]
        or t["content"].split() != [t["content"]]
        for t in added_tokens
    ):
        return None
    return [token["content"] for token in added_tokens]
