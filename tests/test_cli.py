"""Tests for the command-line interface."""

import pytest

from hemicycle import cli


def test_job_accepts_paths_and_stop_words_text_file(
    spark, parliament, tmp_path, capsys
):
    (tmp_path / "stop.txt").write_text("the\nof\n")
    cli.main(
        [
            "refresh-vocabulary",
            f"--speeches={parliament}/speeches.parquet",
            f"--feed={parliament}/speech_feed.parquet",
            f"--stop-words={tmp_path}/stop.txt",
            f"--output={tmp_path}/statistics",
        ]
    )
    assert "new_term_id" in capsys.readouterr().out
    totals = spark.read.parquet(f"{tmp_path}/statistics/terms/totals/step=1")
    assert totals.filter("term IN ('the', 'of', 'chair')").select("term").collect() == [
        ("chair",)
    ]


def test_analysis_writes_result(spark, parliament, tmp_path):
    cli.main(
        ["analyse", "null_profile", f"--data={parliament}", f"--output={tmp_path}"]
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 11


def test_unknown_analysis_lists_valid_choices(capsys):
    with pytest.raises(SystemExit):
        cli.main(["analyse", "guesswork", "--data=anywhere"])
    assert "shard_topics" in capsys.readouterr().err


def test_invalid_input_exits_with_clear_error(spark, parliament, tmp_path, capsys):
    invalid = f"{parliament}/stop_words.parquet"
    with pytest.raises(SystemExit, match="1"):
        cli.main(
            [
                "merge-feed",
                f"--speeches={invalid}",
                f"--feed={invalid}",
                f"--output={tmp_path}",
            ]
        )
    assert "lacks the needed column(s): speech_id" in capsys.readouterr().err
