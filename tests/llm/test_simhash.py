"""Tests comparing SimHash fingerprints, near-duplicate pairs and groups with brute force."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from hemicycle.llm import queries
from hemicycle.llm.components import find_component_roots
from hemicycle.llm.popcount_grid import PopcountGrid
from hemicycle.llm.simhash import NearDuplicates
from hemicycle.sources.workspace import checkpoint, create_local_df
from tests.llm.corpus import documents, generate_text, with_clashing_columns
from tests.support import plain
from tests.support.compare import assert_same_rows, rows

MASK = 2**64 - 1


def fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingle_starts = range(max(len(words) - 2, 1)) if words else ()
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in shingle_starts
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def pairs_within_hamming_radius(
    fingerprints: set[int], radius: int
) -> set[tuple[int, int]]:
    return {
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if (a ^ b).bit_count() <= radius
    }


def connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def expected_groups(doc_rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in doc_rows]
    fingerprints = {fp for _, fp in doc_fingerprints}
    components = connected_components(
        fingerprints, pairs_within_hamming_radius(fingerprints, 3)
    )

    def get_min_doc_id(component: set[int]) -> int | None:
        return min(
            (
                doc_id
                for doc_id, fp in doc_fingerprints
                if fp in component and doc_id is not None
            ),
            default=None,
        )

    return [
        (doc_id, fp, get_min_doc_id(components[fp])) for doc_id, fp in doc_fingerprints
    ]


@pytest.mark.parametrize(
    "grid",
    [
        PopcountGrid(),
        PopcountGrid(cell_capacity=3),
        PopcountGrid(radius=4, segment_bits=8, cell_capacity=0),
        PopcountGrid(radius=1, segment_bits=4, cell_capacity=2),
    ],
    ids=str,
)
def test_grid_finds_exactly_the_pairs_within_hamming_radius(spark, grid):
    rng, fingerprints = random.Random(2), set()
    for centre in (0, MASK, *(rng.getrandbits(64) for _ in range(6))):
        bits = [0, 1, 62, 63, *rng.sample(range(2, 62), 6)]
        for _ in range(60):
            fingerprints.add(
                centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randrange(5)))
            )
    fingerprints_df = checkpoint(
        create_local_df(spark, zip(map(signed, fingerprints)), "fingerprint bigint")
    )
    actual = {
        tuple(sorted(fp & MASK for fp in pair))
        for pair in rows(grid.links(fingerprints_df))
    }
    assert actual == pairs_within_hamming_radius(fingerprints, grid.radius)


def test_finds_components_of_long_chain_and_star_graphs(spark):
    nodes = random.Random(3).sample(range(-1000, 1000), 400)
    edges = [
        *zip(nodes[:299], nodes[1:300]),
        *((nodes[300], leaf) for leaf in nodes[301:]),
    ]
    edges_df = create_local_df(
        spark, edges + edges[:5], "a bigint, b bigint"
    ).repartition(16)
    roots = {
        node: min(component)
        for node, component in connected_components(nodes, edges).items()
    }
    assert_same_rows(
        find_component_roots(edges_df),
        [pair for pair in roots.items() if len(set(pair)) > 1],
    )


def test_deduplicates_edge_cases_and_large_near_duplicate_cluster(spark):
    rng = random.Random(4)
    base_words = generate_text(rng, 300).split()
    variants = [
        " ".join(base_words[:i] + ["edit"] + base_words[i:]) for i in range(0, 300, 3)
    ]
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "ONE",
        "É b",
        "é b",
        "a b c d",
        "a\u00a0b",
        *variants,
    ]
    texts += [generate_text(rng, 20_000), *[variants[0]] * 50]
    doc_rows = [
        *enumerate(texts),
        (None, "one"),
        (None, "all alone"),
        (3, "One"),
        (3, "another"),
    ]
    docs_df = with_clashing_columns(documents(spark, doc_rows))
    duplicates = NearDuplicates(docs_df)
    expected = expected_groups(doc_rows)
    assert_same_rows(
        duplicates.groups(),
        [(doc_id, signed(fp), group_id) for doc_id, fp, group_id in expected],
    )

    deduplicated_df = duplicates.representatives()
    assert deduplicated_df.columns == docs_df.columns
    representatives = {
        row
        for row, (doc_id, _, group_id) in zip(doc_rows, expected)
        if doc_id == group_id
    }
    assert_same_rows(deduplicated_df.select("doc_id", "text"), representatives)


def test_handles_empty_input(spark):
    duplicates = NearDuplicates(documents(spark, []))
    assert duplicates.groups().isEmpty() and duplicates.representatives().isEmpty()


@pytest.mark.tables("sf0.001")
def test_query_matches_reference_on_stored_corpus(spark, data_dir):
    doc_rows = [
        (row["doc_id"], row["text"]) for row in plain.table(data_dir, "documents")
    ]
    expected = [
        (doc_id, f"{fp:016x}", group_id)
        for doc_id, fp, group_id in expected_groups(doc_rows)
    ]
    assert_same_rows(queries.simhash_groups(spark, data_dir), expected)
