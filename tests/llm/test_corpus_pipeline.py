"""Test that each pipeline stage removes only the bad data injected for it."""

import random

import pytest

import corpus_pipeline
from hemicycle.sources.tables import InputError
from hemicycle.sources.workspace import create_local_df
from tests.llm.corpus import generate_text, with_clashing_columns
from tests.support.compare import collect_records
from tests.support.faults import get_file_mtimes, stopped_before_publishing

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_corpus(spark, folder, texts: list[tuple], benchmark_text: str) -> list[str]:
    rows = [
        (doc_id, text, None if doc_id == 70 else "aa", None, None)
        for doc_id, text in texts
    ]
    docs = with_clashing_columns(create_local_df(spark, rows, DOCUMENT_SCHEMA))
    docs.write.parquet(str(folder / "documents.parquet"))
    benchmark = create_local_df(
        spark, [(1, benchmark_text)], "item_id bigint, text string"
    )
    benchmark.write.parquet(str(folder / "benchmark.parquet"))
    return docs.columns


def test_each_stage_removes_expected_data(spark, tmp_path):
    rng = random.Random(19)
    benchmark_text = generate_text(rng, 12)
    footer = generate_text(rng, 9)
    clean = {doc_id: generate_text(rng, rng.randint(60, 400)) for doc_id in range(60)}
    injected = [
        (61, None),
        (62, "12 34"),
        (63, "Why would my fuzzy dog jump? " * 40),
        (64, f"{generate_text(rng, 80)}\n{footer}"),
        (65, f"{generate_text(rng, 80)}\n{footer}!"),
        (66, clean[3].upper()),
        (67, f"{generate_text(rng, 50)} {benchmark_text} {generate_text(rng, 50)}"),
        *[(70, generate_text(rng, 20_000))] * 2,
        (None, generate_text(rng, 90)),
    ]
    columns = write_corpus(spark, tmp_path, [*clean.items(), *injected], benchmark_text)
    packed = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    names = [name for name, _ in corpus_pipeline.STAGES[:-1]]
    outputs = [
        collect_records(spark.read.parquet(str(tmp_path / "out" / name)))
        for name in names
    ]
    assert [sorted(row["doc_id"] or 0 for row in rows)[61:] for rows in outputs] == [
        [64, 65, 66, 67, 70, 70],
        [64, 65, 66, 67, 70, 70],
        [64, 65, 67, 70],
        [64, 65, 70],
    ]
    assert all(list(rows[0]) == columns for rows in outputs)
    actual = {row["doc_id"]: row["text"] for row in outputs[-1]}
    assert (
        clean.items() <= actual.items()
        and footer in actual[64]
        and footer not in actual[65]
    )
    assert all(row["n_chars"] == len(row["text"]) for row in outputs[-1])
    assert {
        doc_id for row in collect_records(packed) for doc_id in row["doc_ids"]
    } == actual.keys()


def test_interrupted_run_resumes_and_rejects_changed_inputs(
    spark, tmp_path, monkeypatch
):
    stages = [
        ("unchanged", lambda spark, docs, sf_dir: docs),
        corpus_pipeline.STAGES[-1],
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    input_dir = tmp_path / "tables"
    other_dir = tmp_path / "others"
    output_dir = tmp_path / "out"
    write_corpus(spark, input_dir, [(1, "kalo mine"), (2, "suta ripo")], "an item")
    with stopped_before_publishing("best_fit_packing"):
        corpus_pipeline.run(spark, str(input_dir), str(output_dir))
    mtimes_before = get_file_mtimes(output_dir / "unchanged")
    assert mtimes_before and not (output_dir / "best_fit_packing").exists()

    packed = corpus_pipeline.run(spark, str(input_dir), str(output_dir))
    assert sorted(
        doc_id for row in collect_records(packed) for doc_id in row["doc_ids"]
    ) == [1, 2]
    assert get_file_mtimes(output_dir / "unchanged") == mtimes_before

    write_corpus(spark, other_dir, [(3, "anel")], "an item")
    with pytest.raises(InputError, match="documents"):
        corpus_pipeline.run(spark, str(other_dir), str(output_dir))


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_empty_corpus_produces_empty_output(spark, tmp_path, stage):
    write_corpus(spark, tmp_path, [], "an item")
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    assert stage(spark, docs, str(tmp_path)).isEmpty()
