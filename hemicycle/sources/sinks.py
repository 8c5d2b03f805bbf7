"""Report sinks: JSON Lines and CSV, partitioned by shard or cluster."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

# RFC 4180 quoting, preserving whitespace. Nulls are written as empty fields, empty strings as "".
_CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads "" as null unless nullValue is set to a different string.
_NULL_SENTINEL = "￿"


def write_json(report: DataFrame, path: str, by: str, mode: str = "append") -> None:
    """Write JSON Lines partitioned on the ``by`` column, including null fields."""
    _partitioned_writer(report, by, mode).json(path, ignoreNullFields=False)


def write_csv(
    report: DataFrame, path: str, by: str, *, header: bool, mode: str
) -> None:
    """Write CSV partitioned on the ``by`` column. :func:`read_csv` reads it back losslessly."""
    _partitioned_writer(report, by, mode).csv(path, header=header, **_CSV_DIALECT)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, *, header: bool
) -> DataFrame:
    """Read files written by :func:`write_csv`, distinguishing nulls from empty strings."""
    return spark.read.csv(
        path,
        schema,
        header=header,
        multiLine=True,
        nullValue=_NULL_SENTINEL,
        **_CSV_DIALECT
    )


def write_keywords_csv(keywords: DataFrame, path: str) -> None:
    """Write keyword rows with a header, partitioned by shard. Fails if ``path`` exists."""
    write_csv(keywords, path, "shard", header=True, mode="errorifexists")


def write_cluster_report(report: DataFrame, path: str, mode: str = "append") -> None:
    """Write (name, count) rows without a header, partitioned by cluster."""
    write_csv(report, path, "cluster", header=False, mode=mode)


def _partitioned_writer(report: DataFrame, by: str, mode: str) -> DataFrameWriter:
    # Rebalancing writes a small partition as one file and splits a large one across many tasks.
    return report.hint("rebalance", by).write.mode(mode).partitionBy(by)
