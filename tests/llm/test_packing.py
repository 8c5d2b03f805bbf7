"""Tests that sequence packing is lossless and follows best-fit decreasing."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from hemicycle.llm import packing
from hemicycle.llm.kernels.bins import best_fit_decreasing
from hemicycle.llm.kernels.tokens import encode_texts
from hemicycle.llm.packing import pack_sequences, training_costs
from hemicycle.llm.tokenizer import SPLIT_PATTERN, Tokenizer
from hemicycle.operators import joins
from tests.llm.corpus import documents, generate_text, with_clashing_columns
from tests.support.compare import collect_records

COSTS = {4: 6.0, 8: 9.0, 16: 20.0}


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.load()


@pytest.fixture(scope="module")
def encode(tokenizer):
    return tiktoken.Encoding(
        "whole",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    ).encode_ordinary


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text("ab's1. \n\t\u00a0\u2003\u3000é語", max_size=20), min_size=1, max_size=4
    )
)
def test_per_word_encoding_matches_full_text_encoding(encode, texts):
    actual = encode_texts(pa.array(["skipped", *texts]).slice(1), encode)
    assert [ids.tolist() for ids in actual] == list(map(encode, texts))


def test_best_fit_opens_fills_and_downsizes_bins():
    # 13 needs the largest bin, 6 and 5 open the most cost-efficient size, and the last 3 fits the smallest.
    lengths = [3, 13, 5, 2, 6, 3, 3]
    assert best_fit_decreasing(lengths, COSTS) == [
        (16, [1, 0]),
        (8, [4, 3]),
        (8, [2, 5]),
        (4, [6]),
    ]
    # Two of the 5s open bins of size 8, which are downsized to 5 because nothing else fits.
    assert best_fit_decreasing([5, 5, 5], {5: 7.0, 8: 9.0}) == [
        (5, [0]),
        (5, [1]),
        (5, [2]),
    ]


@given(st.lists(st.integers(1, 16), max_size=40))
def test_each_chunk_is_packed_once_in_cheapest_fitting_bin(lengths):
    bins = best_fit_decreasing(lengths, COSTS)
    assert sorted(chunk for _, chunks in bins for chunk in chunks) == list(
        range(len(lengths))
    )
    for capacity, chunks in bins:
        assert capacity == min(
            size for size in COSTS if size >= sum(lengths[i] for i in chunks)
        )


def test_packing_round_trips_all_documents(spark, tokenizer, encode):
    rng = random.Random(14)
    texts = [generate_text(rng, int(rng.expovariate(1 / 20)), "bb") for _ in range(600)]
    texts += [None, "", "<|endoftext|>", generate_text(rng, 30_000), *["a copy"] * 300]
    doc_rows = [*enumerate(texts), (None, "no id"), (-1, "twice"), (-1, "twice")]
    docs_df = with_clashing_columns(documents(spark, doc_rows))
    costs = training_costs((64, 128, 256), 8)
    actual, repartitioned = (
        sorted(collect_records(pack_sequences(df, tokenizer, costs, 100_000)), key=str)
        for df in (docs_df, docs_df.repartition(3))
    )
    assert actual == repartitioned and len(
        {row["sequence_id"] for row in actual}
    ) == len(actual)

    chunks_by_doc = defaultdict(list)
    for row in actual:
        assert row["capacity"] in costs and 0 <= row["n_padding"]
        assert (
            sum(row["lengths"]) == row["n_tokens"] == row["capacity"] - row["n_padding"]
        )
        ids = iter(row["token_ids"])
        for doc_id, start, length in zip(
            row["doc_ids"], row["starts"], row["lengths"], strict=True
        ):
            chunks_by_doc[doc_id].append((start, [next(ids) for _ in range(length)]))
    expected = defaultdict(list)
    for doc_id, text in doc_rows:
        ids = [*encode(text or ""), tokenizer.end_of_document]
        expected[doc_id] += [
            (start, ids[start : start + 256]) for start in range(0, len(ids), 256)
        ]
    assert {
        doc_id: sorted(chunks) for doc_id, chunks in chunks_by_doc.items()
    } == expected
    assert sum(row["n_padding"] for row in actual) < 0.01 * sum(
        row["capacity"] for row in actual
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_duplicate_rows_are_balanced_across_pools(
    spark, tokenizer, encode, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(packing, "_LISTINGS_PER_BATCH", 500)
    rng = random.Random(21)
    doc_rows = [(doc_id, generate_text(rng, 8)) for doc_id in range(1000)]
    doc_rows += [
        *[(None, generate_text(rng, 8))] * 2001,
        *[(7, generate_text(rng, 50))] * 500,
    ]
    doc_rows += [(8, None)] * 499
    costs = training_costs((32, 64), 8)
    actual = collect_records(
        pack_sequences(documents(spark, doc_rows), tokenizer, costs, 50_000)
    )

    chunk_counts, pool_sizes = Counter(), Counter()
    for row in actual:
        pool_sizes[row["sequence_id"] >> packing._POOL_SHIFT] += row["n_tokens"]
        chunks = np.split(row["token_ids"], np.cumsum(row["lengths"])[:-1])
        chunk_counts.update(
            zip(row["doc_ids"], row["starts"], map(tuple, chunks), strict=True)
        )
    expected = Counter()
    for doc_id, text in doc_rows:
        ids = (*encode(text or ""), tokenizer.end_of_document)
        expected.update(
            (doc_id, start, ids[start : start + 64]) for start in range(0, len(ids), 64)
        )
    assert chunk_counts == expected
    assert len(pool_sizes) >= 10 and max(pool_sizes.values()) < 1.5 * min(
        pool_sizes.values()
    )


def test_encodes_very_long_whitespace_runs(spark, tokenizer):
    text = "a" + " \n" * 10**6 + "b"
    token_by_rank = {rank: t for t, rank in tokenizer.ranks.items()}
    (ids,) = (
        documents(spark, [(1, text)]).select(tokenizer.encode(spark, "text")).first()
    )
    *ranks, last = np.frombuffer(ids, tokenizer.id_type).tolist()
    assert (
        b"".join(map(token_by_rank.get, ranks)).decode() == text
        and last == tokenizer.end_of_document
    )


def test_handles_empty_input_and_rejects_empty_costs(spark, tokenizer):
    assert pack_sequences(documents(spark, []), tokenizer).isEmpty()
    with pytest.raises(ValueError, match="length"):
        pack_sequences(documents(spark, []), tokenizer, {})
