"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. All stages
except the last preserve their input columns, regardless of name. Empty input produces empty
output. Null and duplicate handling is documented on each stage.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from hemicycle.llm.decontamination import BenchmarkOverlap
from hemicycle.llm.language_id import LanguageModel
from hemicycle.llm.line_dedup import RepeatedLines
from hemicycle.llm.packing import pack_sequences
from hemicycle.llm.queries import read, table_path
from hemicycle.llm.simhash import NearDuplicates
from hemicycle.llm.tokenizer import Tokenizer
from hemicycle.sources.provenance import claim_output
from hemicycle.sources.workspace import output_folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages learned from the ``lang`` labels.

    Null texts and texts with no letters are also dropped. Unlabelled documents are classified by
    their text like any other, but if no document has a ``lang``, all are dropped.
    """
    return LanguageModel.fit(docs).accepted(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and recompute ``n_chars``.

    No rows are dropped. Null text stays null, and text with every line removed becomes empty.
    """
    return (
        RepeatedLines(docs)
        .removed()
        .withColumn("n_chars", length("text").cast("bigint"))
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per near-duplicate group. Null and blank texts form one group."""
    return NearDuplicates(docs).representatives()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a passage from the benchmark table. Null texts are kept."""
    benchmark_df = read(spark, sf_dir, "benchmark", "item_id", "text")
    return BenchmarkOverlap(docs, benchmark_df).clean_documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack all rows. Null or empty text yields only the end-of-document token."""
    return pack_sequences(docs, Tokenizer.load())


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed sequences.

    Each stage writes Parquet to a subfolder of ``output_dir`` named after it, which the next stage
    reads. The default is a new directory in the shared folder. Stage output is published
    atomically, so rerunning with the same ``output_dir`` resumes after the last completed stage.
    An output folder created with different input tables or stages is rejected.
    """
    folder = output_folder(spark, output_dir, "corpus")
    docs = read(spark, sf_dir, "documents")
    if output_dir is not None:
        inputs = {
            table: table_path(sf_dir, table) for table in ("documents", "benchmark")
        }
        claim_output(folder, inputs, stages=[name for name, _ in STAGES])
    for name, stage in STAGES:
        (folder / name).publish(
            lambda path: stage(spark, docs, sf_dir).write.parquet(path)
        )
        docs = (folder / name).read()
    return docs
