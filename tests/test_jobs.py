"""Check that batch jobs resume after a failure and that feed ingestion is idempotent."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hemicycle.jobs import merge_feed, topics_and_keywords, whole_archive
from hemicycle.operators.versions import CORRECTED_COLUMNS
from hemicycle.plans import corpus, keywords_sql, maintenance, maintenance_sql
from hemicycle.sources import sinks
from hemicycle.sources.folders import Folder
from hemicycle.sources.tables import InputError
from tests.support import made_up, plain
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.faults import (
    INJECTED_FAILURE_MESSAGE,
    get_file_mtimes,
    stopped_before_publishing,
)


@pytest.fixture
def loads(parliament, tmp_path) -> list[str]:
    """Write the feed as two overlapping batches and return their paths, newest batch first."""
    feed = sorted(
        plain.table(parliament, "speech_feed"), key=lambda row: row["sent_at"]
    )
    return [
        made_up.write_feed(tmp_path / "later.parquet", feed[80:]),
        made_up.write_feed(tmp_path / "earlier.parquet", feed[:90]),
    ]


def test_topics_job_skips_completed_shards_without_duplicating_rows(
    spark, parliament, tmp_path
):
    with stopped_before_publishing("keywords/shard=2"):
        maintenance.topics_and_keywords_job(spark, parliament, str(tmp_path))
    completed = topics_and_keywords.read_summary(Folder(spark, str(tmp_path)))
    assert sorted(row.shard for row in completed.collect()) == [0, 1]
    mtimes_before = get_file_mtimes(tmp_path)

    summary = maintenance.topics_and_keywords_job(
        spark, parliament, str(tmp_path)
    ).collect()
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert sorted(row.shard for row in summary) == [0, 1, 2, 3, 4, 9]
    assert_same_rows(
        spark.read.json(str(tmp_path / "topics")).select("shard", "concept"),
        [(row.shard, concept) for row in summary for concept in range(row.n_topics)],
    )
    keywords = spark.read.json(str(tmp_path / "keywords")).selectExpr(
        "shard", "member_name", "political_party", "keywords", "int(n_keywords)"
    )
    assert_matches_sql(keywords, keywords_sql.SHARD_MEMBER_KEYWORDS, parliament)

    final_mtimes = get_file_mtimes(tmp_path)
    assert_same_rows(
        maintenance.topics_and_keywords_job(spark, parliament, str(tmp_path)), summary
    )
    assert get_file_mtimes(tmp_path) == final_mtimes


def test_sampled_models_job_resumes_and_completes_reports(spark, parliament, tmp_path):
    with stopped_before_publishing("/parties"):
        maintenance.classify_and_cluster_job(
            spark, parliament, str(tmp_path), sample=True
        )
    mtimes_before = get_file_mtimes(tmp_path)
    scores = maintenance.classify_and_cluster_job(
        spark, parliament, str(tmp_path), sample=True
    )
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()

    sampled = [
        row.asDict() for row in corpus.sampled_shard_union(spark, parliament).collect()
    ]
    documents = plain.documents(parliament, 3, sampled)
    assert scores.first().n_clustered == len(documents)
    for name in ("members", "parties"):
        report = sinks.read_csv(
            spark, str(tmp_path / name), "name string, n long", header=False
        )
        counts = report.collect()
        assert {row.cluster for row in counts} == {0, 1, 2, 3}
        assert sum(row.n for row in counts) == sum(
            r["member_name"] is not None for r in documents
        )


@pytest.mark.parametrize(
    "job",
    [
        maintenance.topics_and_keywords_job,
        maintenance.classify_and_cluster_job,
        maintenance.merge_speech_feed,
        maintenance.refresh_vocabulary,
    ],
)
def test_input_error_names_missing_column(spark, parliament, tmp_path, job):
    speeches = spark.read.parquet(f"{parliament}/speeches.parquet")
    speeches.drop("member_name").write.parquet(str(tmp_path / "speeches.parquet"))
    with pytest.raises(InputError, match="member_name"):
        job(spark, str(tmp_path))


def test_incremental_merge_is_idempotent_and_matches_full_merge(
    spark, parliament, loads, tmp_path
):
    archive = f"{parliament}/speeches.parquet"
    output = Folder(spark, str(tmp_path / "merged"))
    first_snapshot = merge_feed.run(spark, archive, loads[0], output.path).collect()
    with stopped_before_publishing("deltas/step=2"):
        merge_feed.run(spark, archive, loads[1], output.path)
    assert_same_rows(merge_feed.read_merged(output).collect(), first_snapshot)

    merge_feed.run(spark, archive, loads[1], output.path)
    mtimes_before = get_file_mtimes(tmp_path)
    merged = maintenance.merge_speech_feed(spark, parliament, output.path)
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert_matches_sql(merged, maintenance_sql.MERGE_SPEECH_FEED, parliament)
    assert [
        row.delivery_id for row in merge_feed.read_quarantine(output).collect()
    ] == [200]
    expected_unchanged = spark.read.parquet(archive).drop(*CORRECTED_COLUMNS)
    existing_rows = merge_feed.read_merged(output).filter("origin <> 'inserted'")
    assert_same_rows(
        existing_rows.select(*expected_unchanged.columns), expected_unchanged
    )


def test_correction_does_not_rewrite_shards_until_compaction(
    spark, parliament, tmp_path
):
    output_dir = tmp_path / "merged"
    output = Folder(spark, str(tmp_path / "merged"))
    n_rows = maintenance.merge_speech_feed(spark, parliament, output.path).count()
    mtimes_before = get_file_mtimes(output_dir / "speeches")
    feed = made_up.write_feed(
        tmp_path / "load.parquet", [made_up.make_delivery(900, 1, 500, "a,b")]
    )
    merged = merge_feed.run(
        spark, f"{parliament}/speeches.parquet", feed, output.path
    ).collect()
    assert get_file_mtimes(output_dir / "speeches") == mtimes_before
    assert (output / "deltas").read().count() == 1 and len(merged) == n_rows
    (row,) = (row for row in merged if row.delivery_id == 900)
    assert (row.cleaned_speech, row.shard, row.origin) == (["a", "b"], 2, "updated")

    for _ in range(2):
        superseded = [
            old.path.removeprefix(output.path) for old in merge_feed.compact(output)
        ]
        assert superseded == ["/speeches/step=1", "/deltas/step=2"]
    compacted = merge_feed.read_merged(output)
    assert all("step=3" in file for file in compacted.inputFiles())
    assert_same_rows(compacted.collect(), merged)


def test_failure_during_fit_preserves_completed_batches(
    spark, parliament, tmp_path, monkeypatch
):
    original_fit = topics_and_keywords.fit_group_topics

    def fit_or_fail(documents, *args, **kwargs):
        if not documents.filter("shard = 2").isEmpty():
            raise OSError(INJECTED_FAILURE_MESSAGE)
        return original_fit(documents, *args, **kwargs)

    monkeypatch.setattr(topics_and_keywords, "fit_group_topics", fit_or_fail)
    inputs = [f"{parliament}/{name}.parquet" for name in ("speeches", "stop_words")]
    with pytest.raises(OSError, match=INJECTED_FAILURE_MESSAGE):
        topics_and_keywords.run(spark, *inputs, str(tmp_path), speeches_at_once=300)
    completed = topics_and_keywords.read_summary(Folder(spark, str(tmp_path)))
    assert sorted(row.shard for row in completed.collect()) == [0, 1]


def test_restart_rejects_changed_settings_or_inputs(spark, made_up_dirs, tmp_path):
    original_dir = made_up_dirs["handful"]
    other_dir = made_up_dirs["monotone"]
    with stopped_before_publishing("/corpus"):
        maintenance.classify_and_cluster_job(
            spark, original_dir, str(tmp_path), sample=True
        )
    with pytest.raises(InputError, match="other inputs or settings: sample"):
        maintenance.classify_and_cluster_job(spark, original_dir, str(tmp_path))
    for job in (
        maintenance.classify_and_cluster_job,
        maintenance.topics_and_keywords_job,
        maintenance.merge_speech_feed,
        maintenance.refresh_vocabulary,
    ):
        with pytest.raises(InputError, match="other inputs or settings: .*speeches"):
            job(spark, other_dir, str(tmp_path))


def test_part_files_and_single_table_give_same_results(spark, parliament, tmp_path):
    (tmp_path / "parts").mkdir()
    for shard, speeches in plain.group_rows(
        plain.table(parliament, "speeches"), "shard"
    ).items():
        part = pa.Table.from_pylist(speeches, made_up.SPEECHES_SCHEMA).drop_columns(
            "shard"
        )
        if shard % 4:
            lists = part["cleaned_speech"].to_pylist()
            texts = [
                w and ",".join(word for word in w if word is not None) or None
                for w in lists
            ]
            part = part.drop_columns("cleaned_speech").append_column(
                "cleaned_speech", [texts]
            )
        pq.write_table(
            part, tmp_path / "parts" / f"part-{shard:05d}-made-up.snappy.parquet"
        )
    lists = [f"{parliament}/{name}.parquet" for name in ("stop_words", "focus_parties")]
    archives = [str(tmp_path / "parts"), f"{parliament}/speeches.parquet"]
    from_parts, from_table = (
        whole_archive.run(
            spark, archive, *lists, str(tmp_path / f"results-{index}")
        ).collect()
        for index, archive in enumerate(archives)
    )
    assert_same_rows(from_parts, from_table)
    documents_by_shard = plain.group_rows(plain.documents(parliament, 3), "shard")
    assert all(
        row.n_clustered == len(documents_by_shard.get(row.shard, []))
        for row in from_parts
    )

    pq.write_table(
        part.drop_columns("member_name"), tmp_path / "parts" / "part-00011-x.parquet"
    )
    with pytest.raises(InputError, match="shard 11 .* member_name"):
        whole_archive.run(
            spark, str(tmp_path / "parts"), *lists, str(tmp_path / "refused")
        )
