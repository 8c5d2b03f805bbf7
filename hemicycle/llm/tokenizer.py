"""Tokenisation of a text column with a pretrained byte-level BPE vocabulary."""

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from hemicycle.llm.kernels.tokens import encode_long_word, encode_texts

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# The pre-tokeniser pattern used to train the public rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BYTES_PER_BATCH = 4 * 2**20
_WORD_CACHE_SIZE = 2**18
_MAX_CACHED_WORD_LENGTH = 64


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokeniser defined by its merge ranks. The end-of-document id follows the last rank."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a tiktoken rank file, by default from the TOKENIZER_DIR directory.

        Only the driver needs the file.
        """
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
        entries = map(bytes.split, file.read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    @property
    def end_of_document(self) -> int:
        return max(self.ranks.values()) + 1

    @property
    def id_type(self) -> np.dtype:
        """The smallest little-endian dtype that holds every token id."""
        return np.min_scalar_type(self.end_of_document).newbyteorder("<")

    def encode(self, spark: SparkSession, text: str | Column) -> Column:
        """Encode ``text`` as token ids plus an end-of-document id, packed as :attr:`id_type` bytes.

        Null is treated as an empty string, and invalid UTF-8 bytes become replacement characters.
        """
        ranks = spark.sparkContext.broadcast(self.ranks)
        id_type = self.id_type
        end_marker = np.array(self.end_of_document, id_type).tobytes()

        @arrow_udf("binary")
        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode_uncached = tiktoken.Encoding(
                "ranks",
                pat_str=SPLIT_PATTERN,
                mergeable_ranks=ranks.value,
                special_tokens={},
            ).encode_ordinary
            encode_cached = lru_cache(_WORD_CACHE_SIZE)(encode_uncached)

            def encode_word(word: str) -> list[int]:
                is_short = len(word) <= _MAX_CACHED_WORD_LENGTH
                return (
                    encode_cached(word)
                    if is_short
                    else encode_long_word(word, encode_uncached)
                )

            for texts in batches:
                chunk_ids = np.cumsum(pc.binary_length(texts)) // _BYTES_PER_BATCH
                _, starts, sizes = np.unique(
                    chunk_ids, return_index=True, return_counts=True
                )
                documents = [
                    ids.astype(id_type).tobytes() + end_marker
                    for start, size in zip(starts, sizes)
                    for ids in encode_texts(texts.slice(start, size), encode_word)
                ]
                yield pa.array(documents, pa.binary())

        return encode_batches(make_valid_utf8(coalesce(text, lit(""))))
