"""Batched byte-pair encoding that encodes each distinct word only once."""

from collections.abc import Callable
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa

# UTF-8 lead bytes of every character that a pre-tokeniser may treat as whitespace.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)

# The pre-tokeniser overflows its stack on a run of about a million whitespace characters.
_MAX_WHITESPACE_RUN = 2**16


def encode_long_word(word: str, encode: Callable[[str], list[int]]) -> list[int]:
    """Encode ``word``, splitting very long whitespace runs into chunks."""
    offsets = range(_MAX_WHITESPACE_RUN, len(word), _MAX_WHITESPACE_RUN)
    bounds = [
        0,
        *(i for i in offsets if word[i - _MAX_WHITESPACE_RUN : i].isspace()),
        len(word),
    ]
    return list(
        chain.from_iterable(encode(word[start:end]) for start, end in pairwise(bounds))
    )


def encode_texts(
    texts: pa.Array, encode: Callable[[str], list[int]]
) -> list[np.ndarray]:
    """Encode non-null texts. Assumes ``encode`` starts a new token at every space before a word."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    text_bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    content = np.frombuffer(data or b"", np.uint8)[text_bounds[0] : text_bounds[-1]]
    text_bounds = text_bounds - text_bounds[0]
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[:-2] = (content[:-1] == ord(" ")) & ~_IS_WHITESPACE_LEAD_BYTE[
        content[1:]
    ]
    is_boundary[text_bounds] = True
    word_bounds = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_bounds) - 1, pa.py_buffer(word_bounds), pa.py_buffer(content)
    ).dictionary_encode()
    encoded = [encode(word) for word in words.dictionary.to_numpy(zero_copy_only=False)]
    tokens = pa.LargeListArray.from_arrays(
        np.cumsum([0, *map(len, encoded)]),
        np.fromiter(chain.from_iterable(encoded), np.int32),
    ).take(words.indices)
    token_offsets = tokens.offsets.to_numpy()[np.searchsorted(word_bounds, text_bounds)]
    return np.split(tokens.values.to_numpy(), token_offsets[1:-1])
