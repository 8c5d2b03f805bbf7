"""Command-line interface for the batch jobs, streaming jobs and individual analyses."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hemicycle.jobs import (
    classify_and_cluster,
    corpus_statistics,
    merge_feed,
    topics_and_keywords,
    whole_archive,
)
from hemicycle.jobs.topics_and_keywords import (
    MAX_SHARDS_PER_BATCH,
    MAX_SPEECHES_PER_BATCH,
)
from hemicycle.plans import (
    classification,
    clustering,
    corpus,
    features,
    keywords,
    topics,
)
from hemicycle.plans.inputs import InputTables
from hemicycle.plans.streams import FEED_JOBS, open_job
from hemicycle.session import build_session
from hemicycle.sources.folders import Folder
from hemicycle.sources.tables import InputError, read_feed, read_table
from hemicycle.sources.workspace import create_local_df
from hemicycle.streaming.feed import BACKFILL_BATCHES, with_received_at

LOCATION_HELP = {
    "speeches": "the speech archive (Parquet); the two analysis jobs also take a file per shard",
    "feed": "deliveries of new speeches and corrections (Parquet)",
    "stop-words": "the stop list (text with one word per line, or Parquet)",
    "parties": "the parties to tell apart (text with one name per line, or Parquet)",
    "data": "a folder with the standard tables as <name>.parquet",
    "output": "where results are published; give the same folder again to resume",
}


def get_analyses() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in batch analyses, keyed by name."""
    return {
        name: function
        for module in (corpus, features, keywords, topics, classification, clustering)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hemicycle", description="Analyse a speech archive."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for option in path_options:
            command.add_argument(
                f"--{option}", required=True, help=LOCATION_HELP[option]
            )
        return command

    topics_parser = add_command(
        "topics-and-keywords",
        _run_topics_and_keywords,
        "speeches",
        "stop-words",
        "output",
    )
    for unit, default in (
        ("shards", MAX_SHARDS_PER_BATCH),
        ("speeches", MAX_SPEECHES_PER_BATCH),
    ):
        help_text = f"the most {unit} to analyse before their results are published"
        topics_parser.add_argument(
            f"--{unit}-at-once", type=int, default=default, help=help_text
        )
    for name, handler in (
        ("classify-and-cluster", _run_models),
        ("whole-archive", _run_whole_archive),
    ):
        models_parser = add_command(
            name, handler, "speeches", "stop-words", "parties", "output"
        )
        models_parser.add_argument(
            "--sample", action="store_true", help="shard 0 and a tenth of the rest"
        )
    add_command("merge-feed", _run_merge_feed, "speeches", "feed", "output")
    add_command("compact", _run_compact, "output")
    add_command(
        "refresh-vocabulary",
        _run_refresh_vocabulary,
        "speeches",
        "feed",
        "stop-words",
        "output",
    )

    stream_parser = add_command("stream", _run_stream, "data", "output")
    stream_parser.add_argument("job", choices=FEED_JOBS)
    stream_parser.add_argument(
        "--inbox", help="the folder to follow; by default the stored feed is read"
    )
    stream_parser.add_argument(
        "--every", help="keep running, with a batch every e.g. '5 minutes'"
    )
    stream_parser.add_argument(
        "--feed", help="stored deliveries to read instead of the data folder's"
    )
    stream_parser.add_argument(
        "--receipts", help="a receiving log (Parquet) to replay the stored feed by"
    )
    stream_parser.add_argument(
        "--batches",
        type=int,
        default=BACKFILL_BATCHES,
        help="the batches of a stored feed",
    )

    analyse_parser = add_command("analyse", _run_analysis, "data")
    analyse_parser.add_argument("analysis", choices=get_analyses())
    analyse_parser.add_argument(
        "--output", help="a new folder for the result and any published files"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = parser.parse_args(argv)
    if options.run is _run_stream and options.every and not options.inbox:
        parser.error("--every needs an --inbox to follow")
    logging.basicConfig()
    logging.getLogger("hemicycle").setLevel(logging.INFO)
    try:
        options.run(build_session(), options).show(truncate=80)
    except InputError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _run_topics_and_keywords(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    """Publish the topics and member keywords of every shard."""
    paths = (options.speeches, options.stop_words, options.output)
    batch_limits = (options.shards_at_once, options.speeches_at_once)
    return topics_and_keywords.run(spark, *paths, *batch_limits)


def _run_models(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Evaluate the party classifiers and publish the speech clusters."""
    return classify_and_cluster.run(
        spark,
        options.speeches,
        options.stop_words,
        options.parties,
        options.output,
        options.sample,
    )


def _run_whole_archive(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run both analysis jobs and report their results per shard."""
    return whole_archive.run(
        spark,
        options.speeches,
        options.stop_words,
        options.parties,
        options.output,
        options.sample,
    )


def _run_merge_feed(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Upsert deliveries into a stored copy of the archive."""
    merged = merge_feed.run(spark, options.speeches, options.feed, options.output)
    return merged.groupBy("origin").count()


def _run_compact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compact a merged archive's deltas into a new snapshot and list the superseded folders."""
    superseded = merge_feed.compact(Folder(spark, options.output))
    return create_local_df(
        spark, [(folder.path,) for folder in superseded], "superseded string"
    )


def _run_refresh_vocabulary(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    """Update the stored term statistics from deliveries."""
    return corpus_statistics.run(
        spark, options.speeches, options.feed, options.stop_words, options.output
    )


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a streaming job over the feed."""
    inputs = InputTables(spark, options.data)
    job = open_job(options.job, inputs, Folder(spark, options.output))
    if options.inbox is None:
        feed = read_feed(spark, options.feed) if options.feed else inputs.feed()
        if options.receipts:
            receipts = read_table(
                spark, options.receipts, ("delivery_id", "received_at")
            )
            feed = with_received_at(feed, receipts)
        return job.backfill(feed, options.batches)
    job.start(options.inbox, options.every).awaitTermination()
    return job.result()


def _run_analysis(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one analysis."""
    analysis = get_analyses()[options.analysis]
    if options.output is None:
        return analysis(spark, options.data)
    output = Folder(spark, options.output)
    accepts_output_dir = "output_dir" in inspect.signature(analysis).parameters
    kwargs = {"output_dir": (output / "published").path} if accepts_output_dir else {}
    analysis(spark, options.data, **kwargs).write.parquet((output / "result").path)
    return (output / "result").read()
