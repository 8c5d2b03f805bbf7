"""Access to the standard input tables and the preprocessed documents used by the analyses."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hemicycle.operators.cleaning import StopList, prepare_documents
from hemicycle.operators.selection import filter_by_parties
from hemicycle.operators.vocabulary import Vocabulary, vectorise
from hemicycle.settings import CLUSTER_VOCABULARY, MIN_MODEL_TOKEN_LENGTH
from hemicycle.sources import tables
from hemicycle.sources.workspace import ensure_min_parallelism


class InputTables:
    """Reader for the ``speeches``, ``speech_feed``, ``stop_words`` and ``focus_parties`` tables.

    Each is read lazily from a Parquet file or directory at ``<data_dir>/<table>.parquet``.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def speeches(self, *columns: str) -> DataFrame:
        return tables.read_table(self.spark, self.path("speeches"), columns)

    def feed(self) -> DataFrame:
        return tables.read_feed(self.spark, self.path("speech_feed"))

    @cached_property
    def stop_list(self) -> StopList:
        return StopList(tables.read_stop_words(self.spark, self.path("stop_words")))

    @cached_property
    def parties(self) -> list[str]:
        return tables.read_parties(self.spark, self.path("focus_parties"))

    def texts(self, *columns: str) -> DataFrame:
        """Read ``speech_id``, ``cleaned_speech`` and ``columns``.

        The result has enough partitions to tokenise in parallel.
        """
        return ensure_min_parallelism(
            self.speeches("speech_id", "cleaned_speech", *columns), "speech_id"
        )

    def topic_documents(self, *columns: str) -> DataFrame:
        """Return documents for topic and keyword analysis, with stop words removed."""
        return prepare_documents(self.texts(*columns), self.stop_list)

    def model_documents(self, *columns: str) -> DataFrame:
        """Return classification and clustering documents, without stop words or short tokens."""
        return prepare_documents(
            self.texts(*columns), self.stop_list, MIN_MODEL_TOKEN_LENGTH
        )

    def party_documents(self, *columns: str) -> DataFrame:
        """Return the model documents filtered to the focus parties, with ``political_party``."""
        return filter_by_parties(
            self.model_documents("political_party", *columns), self.parties
        )

    def speech_vectors(self, *columns: str) -> tuple[DataFrame, Vocabulary]:
        """Return the model documents' TF-IDF vectors and the fitted clustering vocabulary."""
        passthrough_columns = ["speech_id", *columns]
        return vectorise(
            self.model_documents(*columns), CLUSTER_VOCABULARY, passthrough_columns
        )
