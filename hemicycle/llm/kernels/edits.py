"""Edit distance computation for the lines within a tile."""

from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_EDGES_PER_BATCH = 10_000
_ROWS_PER_SLICE = 1_000


def banded_distance(first: str, second: str, limit: int) -> int:
    """Return the Levenshtein distance between two texts, or ``limit + 1`` if it exceeds ``limit``.

    Uses Hyyrö's (2003) banded variant of Myers's bit-vector algorithm. Only the ``2 * limit + 1``
    diagonals around the main diagonal are stored, one bit each, and the band shifts down one row
    per character. The distance is tracked along the diagonal that ends in the last cell.
    """
    longer, shorter = (first, second) if len(first) >= len(second) else (second, first)
    distance = len(longer) - len(shorter)
    if distance > limit:
        return limit + 1
    prefix_len = _common_prefix_length(longer, shorter)
    longer = longer[prefix_len:]
    shorter = shorter[prefix_len:]
    band_mask = (1 << 2 * limit + 1) - 1
    bottom_bit = 1 << 2 * limit
    diag_bit = 1 << limit + distance
    # Maps each character to the column where it last entered the band and its bitmask at that point.
    char_masks: dict[str, tuple[int, int]] = {}
    vert_neg = (1 << limit) - 1
    vert_pos = band_mask ^ vert_neg
    for column in range(-limit, len(shorter)):
        if column + limit < len(longer):
            last_column, mask = char_masks.get(longer[column + limit], (column, 0))
            char_masks[longer[column + limit]] = (
                column,
                mask >> column - last_column | bottom_bit,
            )
        if column < 0:
            continue
        last_column, mask = char_masks.get(shorter[column], (column, 0))
        eq_mask = mask >> column - last_column
        diag_zero = (
            ((eq_mask & vert_pos) + vert_pos ^ vert_pos) | eq_mask | vert_neg
        ) & band_mask
        if not diag_zero & diag_bit:
            distance += 1
            if distance > limit:
                break
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        vert_pos = (horiz_neg | ~(diag_zero >> 1 | horiz_pos)) & band_mask
        vert_neg = diag_zero >> 1 & horiz_pos
    return distance


def _common_prefix_length(first: str, second: str) -> int:
    low, high = 0, min(len(first), len(second))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if first[low:middle] == second[low:middle]
            else (low, middle - 1)
        )
    return low


def _parity_signatures(text: str) -> tuple[np.uint64, np.uint64]:
    """Compute parity signatures of a text's hashed character unigrams and bigrams.

    A single edit flips at most 2 bits of the unigram signature and 4 of the bigram signature.
    """
    unigrams = np.frombuffer(text.encode("utf-32-le"), np.uint32) * _HASH_MULTIPLIER
    bigrams = (unigrams[:-1] ^ unigrams[1:] >> np.uint64(7)) * _HASH_MULTIPLIER
    return tuple(
        np.bitwise_xor.reduce(np.uint64(1) << (hashes >> np.uint64(58)))
        for hashes in (unigrams, bigrams)
    )


def _find_earliest_matches(rows: list[tuple], limit: int) -> Iterator[tuple]:
    """Yield each row's earliest preceding match within ``limit`` edits.

    At least one row of each pair must be indexed in the bucket (``hosts`` is true).
    """
    _, labels, texts, is_indexed = zip(*rows)
    is_candidate = np.tril(np.logical_or.outer(is_indexed, is_indexed), -1)
    for bits_per_edit, signatures in zip(
        (2, 4), np.array([_parity_signatures(text) for text in texts]).T
    ):
        is_candidate &= (
            np.bitwise_count(signatures[:, None] ^ signatures) <= bits_per_edit * limit
        )
    for row_idx in np.flatnonzero(is_candidate.any(axis=1)):
        for candidate_idx in np.flatnonzero(is_candidate[row_idx]):
            distance = banded_distance(texts[row_idx], texts[candidate_idx], limit)
            if 0 < distance <= limit:
                yield labels[row_idx], labels[candidate_idx], distance
                break


def verify_tiles(
    batches: Iterator[pa.RecordBatch], limit: int, schema: pa.Schema
) -> Iterator:
    """Verify the candidate pairs in each tile and yield the matches as batches of edges.

    Input rows must be (``tile``, ``label``, ``text``, ``hosts``), sorted by tile and label.
    """
    rows = (
        row
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_SLICE)
        for row in zip(*batch.slice(start, _ROWS_PER_SLICE).to_pydict().values())
    )
    edges = (
        edge
        for _, tile_rows in groupby(rows, itemgetter(0))
        for edge in _find_earliest_matches(list(tile_rows), limit)
    )
    while edge_batch := list(islice(edges, _EDGES_PER_BATCH)):
        yield pa.record_batch(
            [list(column) for column in zip(*edge_batch)], schema=schema
        )
