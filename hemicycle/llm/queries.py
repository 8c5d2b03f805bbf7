"""Queries that run each operator with its default settings on the full tables in a data directory.

The directory contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``, each
as ``<table>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    sort_array,
)

from hemicycle.llm.decontamination import BenchmarkOverlap
from hemicycle.llm.language_id import LanguageModel
from hemicycle.llm.licences import scan_licences, standard_catalogue
from hemicycle.llm.line_dedup import RepeatedLines
from hemicycle.llm.packing import pack_sequences
from hemicycle.llm.permutation_index import PermutationIndex, select_valid_vectors
from hemicycle.llm.sampling import crc32_fold
from hemicycle.llm.segmentation import count_words
from hemicycle.llm.simhash import NearDuplicates
from hemicycle.llm.tokenizer import Tokenizer
from hemicycle.llm.toxicity import ToxicityModel
from hemicycle.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, classify_urls
from hemicycle.sources.tables import read_table
from hemicycle.sources.workspace import create_local_df, ensure_min_parallelism

# The default URL policy, as (host, path prefix, verdict).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)
N_NEIGHBOURS = 10
QUERY_ID_MODULUS = 100

_MARKUP = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<[^<>]*>|&#?\w+;"


def table_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    """Read the given ``columns`` (all by default) of a table in ``data_dir``."""
    return read_table(spark, table_path(data_dir, table), columns)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's URL. Names are segmented using unigram counts from the pages."""
    pages = read(spark, data_dir, "pages", "page_id", "url", "html")
    unigrams = count_words(
        ensure_min_parallelism(pages, "page_id"), regexp_replace("html", _MARKUP, " ")
    )
    return classify_urls(
        pages, create_local_df(spark, URL_RULES, RULE_SCHEMA), unigrams
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a fifth of the labels from training."""
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    held_out = crc32_fold("doc_id", 5) == 0
    labels = read(spark, data_dir, "labels", "doc_id", "toxic").filter(~held_out)
    scored = ToxicityModel.fit(docs, labels).score(
        ensure_min_parallelism(docs, "doc_id")
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find known licences that match a whole document, a paragraph or a line."""
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    return scan_licences(docs, standard_catalogue(spark))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third of the documents from training."""
    docs = read(spark, data_dir, "documents", "doc_id", "text", "lang")
    held_out = crc32_fold("doc_id", 3) == 1
    predicted = LanguageModel.fit(docs.filter(~held_out)).predict(
        ensure_min_parallelism(docs, "doc_id")
    )
    return predicted.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and hash the matching item ids."""
    overlap = BenchmarkOverlap(
        read(spark, data_dir, "documents", "doc_id", "text"),
        read(spark, data_dir, "benchmark", "item_id", "text"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return overlap.summary().select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = NearDuplicates(
        read(spark, data_dir, "documents", "doc_id", "text")
    ).groups()
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def packed_sequences(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences of 512 to 8,192 tokens."""
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    return pack_sequences(docs, Tokenizer.load(rank_file))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read(spark, data_dir, "embeddings", "vec_id", "embedding")
    vectors = select_valid_vectors(embeddings, "vec_id", "embedding")
    queries = vectors.filter(col("id") % QUERY_ID_MODULUS == 0)
    return PermutationIndex.build(vectors).search(queries, N_NEIGHBOURS)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line from every document."""
    return RepeatedLines(read(spark, data_dir, "documents", "doc_id", "text")).report()
