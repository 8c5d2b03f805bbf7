"""Test benchmark overlap detection against a brute-force sliding-window reference."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
import pytest

from hemicycle.llm import queries, queries_sql, screen
from hemicycle.llm.decontamination import BenchmarkOverlap, OverlapRule
from hemicycle.operators import joins
from hemicycle.sources.workspace import create_local_df
from tests.llm.corpus import documents, generate_text, with_clashing_columns
from tests.support.compare import assert_same_rows

ITEM_SCHEMA = "item_id bigint, text string"


def tokenise(text: str | None) -> list[str]:
    lowercased = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def sliding_window_overlap(
    text: str | None, items: list[tuple]
) -> tuple[int, int, list[int]]:
    words = tokenise(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenise(item)
        size = min(len(item), 10)
        windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} - {
            ()
        }
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in windows:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(matched_ids - {None})


def make_contaminated_corpus() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(1)
    long = generate_text(rng, 30)
    short = generate_text(rng, 12)
    items = [
        (2, long),
        (10, long),
        (10, short),
        (3, "Élan vital"),
        (4, "x y " * 5),
        (5, None),
    ]
    items += [
        (6, "?!"),
        (7, "solo"),
        (None, "one two three four five six seven"),
        (2, long),
    ]
    texts = [
        None,
        "",
        long.upper().replace(" ", ",\n"),
        " ".join(long.split()[:9]),
        " ".join(long.split()[5:15]),
        f"{generate_text(rng, 30_000)} {short}",
        f"{short} gap {short}",
        "élan vital",
        "Élan VITAL, solo",
        "y x " * 5,
        "x y " * 9,
        "one two three four five six",
        "one\x00two_three four five six seven",
        *(f"{generate_text(rng, 8)} {short}" for _ in range(40)),
    ]
    return [
        *enumerate(texts),
        (None, short),
        (None, "none"),
        (4, "solo"),
        (4, "solo"),
    ], items


@pytest.mark.parametrize("is_large", [False, True], ids=["broadcast", "shuffled"])
def test_overlap_matches_sliding_window_reference(spark, monkeypatch, is_large):
    if is_large:
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(screen, "N_SLOTS", 1)
    rows, items = make_contaminated_corpus()
    docs = with_clashing_columns(documents(spark, rows))
    overlap = BenchmarkOverlap(
        docs, with_clashing_columns(create_local_df(spark, items, ITEM_SCHEMA))
    )
    assert_same_rows(
        overlap.summary(),
        [(doc_id, *sliding_window_overlap(text, items)) for doc_id, text in rows],
    )
    assert overlap.clean_documents().columns == docs.columns
    clean = [row for row in rows if not sliding_window_overlap(row[1], items)[1]]
    assert_same_rows(overlap.clean_documents().select("doc_id", "text"), clean)
    assert_same_rows(
        overlap.spans().filter("doc_id = 6"), [(6, 10, 0, 12), (6, 10, 13, 25)]
    )


def test_lower_containment_threshold_allows_word_substitutions(spark):
    words = "a b c d e f g h i j".split()
    variants = [" ".join([*words[:i], "z", *words[i + 1 :]]) for i in range(10)]
    docs = documents(
        spark, enumerate([*variants, "a b z d e f z h i j", "b c d e f g h i j"])
    )
    items = create_local_df(spark, [(1, " ".join(words))], ITEM_SCHEMA)
    overlap = BenchmarkOverlap(
        docs, items, OverlapRule(shingle_words=2, containment=0.75)
    )
    assert_same_rows(overlap.spans(), [(doc_id, 1, 0, 10) for doc_id in range(10)])


def test_empty_tables(spark):
    docs = documents(spark, [(1, "a b")])
    items = create_local_df(spark, [(1, "a b")], ITEM_SCHEMA)
    assert_same_rows(BenchmarkOverlap(docs, items.limit(0)).summary(), [(1, 2, 0, [])])
    assert BenchmarkOverlap(docs.limit(0), items).summary().isEmpty()


@pytest.mark.tables("sf0.001")
def test_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = pa.table(conn.sql(queries_sql.BENCHMARK_CONTAMINATION))
    actual = queries.benchmark_contamination(spark, data_dir).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
    assert any(actual["contaminated"].to_pylist())
