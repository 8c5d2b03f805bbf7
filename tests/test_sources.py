"""Test readers, writers and the shared workspace folder."""

from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from hemicycle.plans.keywords import shard_member_keywords
from hemicycle.sources import sinks, tables, workspace
from hemicycle.sources.folders import Folder
from hemicycle.sources.provenance import claim_output
from hemicycle.sources.tables import InputError
from tests.support.compare import assert_same_rows

# Synthetic names covering null, quoting, escaping and encoding edge cases in text formats.
EDGE_CASE_NAMES = [
    None,
    "",
    " padded ",
    'Doe, "Jo"',
    "back\\slash\\",
    "two\nlines",
    "NULL",
    "#1",
    "ά𝔸",
]


@pytest.fixture
def shard_root(spark, tmp_path) -> str:
    def write_shard(name: str, schema: str, rows: list[tuple]) -> None:
        workspace.create_local_df(spark, rows, schema).write.parquet(
            str(tmp_path / name)
        )

    array_rows = [("ann", ["a,b", None, "", "c"]), ("ann", []), (None, None)]
    write_shard("0", "member_name string, cleaned_speech array<string>", array_rows)
    string_rows = [("a,b,,c", "ann", "chair"), ("", "Ann", None), (None, None, None)]
    write_shard(
        "part-00001-f3",
        "cleaned_speech string, member_name string, roles string",
        string_rows,
    )
    write_shard("shard=2", "cleaned_speech string", [("a",)])
    write_shard("03", "member_name string, cleaned_speech int", [("ann", 1)])
    return str(tmp_path)


def test_lists_are_read_from_text_line_by_line(spark, tmp_path):
    path = tmp_path / "list.txt"
    path.write_bytes("Του\nκαι \r\n\none,two\nΤου\n".encode())
    lines = [row.word for row in tables.read_stop_words(spark, str(path)).collect()]
    assert lines == ["Του", "και ", "", "one,two", "Του"]
    assert tables.read_parties(spark, str(path)) == ["", "one,two", "Του", "και "]


def test_keywords_round_trip_through_csv_and_json(spark, tmp_path):
    schema = "member_name string, keywords string"
    rows = [(name, ',a,"b" ', i % 2) for i, name in enumerate(EDGE_CASE_NAMES)]
    report = workspace.create_local_df(spark, rows, f"{schema}, shard int")
    csv_path = str(tmp_path / "csv")
    json_path = str(tmp_path / "json")

    sinks.write_keywords_csv(report, csv_path)
    with pytest.raises(AnalysisException, match="already exists"):
        sinks.write_keywords_csv(report, csv_path)
    assert_same_rows(sinks.read_csv(spark, csv_path, schema, header=True), rows)

    sinks.write_json(report, json_path, "shard")
    sinks.write_json(report, json_path, "shard")
    sinks.write_json(report, json_path, "shard", mode="ignore")
    assert_same_rows(spark.read.json(json_path, schema), rows * 2)


def test_published_folder_is_never_overwritten(spark, tmp_path):
    target = Folder(spark, str(tmp_path)) / "table"
    assert target.publish(spark.range(1).write.parquet)
    assert not target.publish(spark.range(5).write.parquet)
    assert target.read().count() == 1
    with pytest.raises(FileExistsError):
        (target.parent / "other").move_to(target)


def test_intermediate_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert workspace.output_folder(spark, None, "trial").path.startswith(checkpoint_dir)
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_shard_keywords_are_written_as_json_and_csv(spark, parliament, tmp_path):
    report = shard_member_keywords(spark, parliament, str(tmp_path))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        shard_member_keywords(spark, parliament, str(tmp_path))
    json_df = spark.read.json(str(tmp_path / "json"), report.schema)
    csv_df = sinks.read_csv(spark, str(tmp_path / "csv"), report.schema, header=True)
    for written_df in (json_df, csv_df):
        assert_same_rows(written_df.select(*report.columns), report)
    assert not report.isEmpty()


def test_read_parties_enforces_max_parties(spark, parliament):
    with pytest.raises(InputError, match="more than 2 parties"):
        tables.read_parties(spark, f"{parliament}/focus_parties.parquet", max_parties=2)


def test_claim_output_accepts_moved_input_and_rejects_modified_input(spark, tmp_path):
    output = Folder(spark, str(tmp_path / "output"))
    for name, text in (("first", "the"), ("copy", "the"), ("edited", "and")):
        (tmp_path / name).write_text(text)
    for name in ("first", "copy"):
        claim_output(output, {"stop_words": str(tmp_path / name)})
    with pytest.raises(InputError, match="stop_words"):
        claim_output(output, {"stop_words": str(tmp_path / "edited")})
