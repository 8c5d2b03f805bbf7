"""Readers for the speech archive, the feed, the stop word list and the party list."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hemicycle.sources.folders import Folder

_INTEGER_TYPES = ("bigint", "int", "smallint", "tinyint")
_STRING_TYPES = ("string",)
_TIMESTAMP_TYPES = ("timestamp_ntz", "timestamp")

# Column types supported by the analyses. Unlisted columns may have any type.
ACCEPTED_TYPES = {
    "speech_id": _INTEGER_TYPES,
    "delivery_id": _INTEGER_TYPES,
    "shard": _INTEGER_TYPES,
    "member_name": _STRING_TYPES,
    "political_party": _STRING_TYPES,
    "cleaned_speech": ("array<string>", "string"),
    "sent_at": _TIMESTAMP_TYPES,
    "spoken_at": _TIMESTAMP_TYPES,
    "word": _STRING_TYPES,
}

FEED_TYPES = {
    "delivery_id": "bigint",
    "speech_id": "bigint",
    "sent_at": "timestamp_ntz",
    "spoken_at": "timestamp_ntz",
    "member_name": "string",
    "political_party": "string",
    "parliamentary_period": "string",
    "cleaned_speech": "string",
}
FEED_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in FEED_TYPES.items())

# Each party adds a column to the classifiers' query plans and a model to the SVM.
MAX_PARTIES = 1000


class InputError(ValueError):
    """An input is missing or does not meet a job's requirements."""


def require_columns(df: DataFrame, columns: Sequence[str], source: str) -> DataFrame:
    """Return ``df`` if it has ``columns`` with accepted types; otherwise raise ``InputError``."""
    dtypes = dict(df.dtypes)
    missing = [column for column in columns if column not in dtypes]
    if missing:
        raise InputError(f"{source} lacks the needed column(s): {', '.join(missing)}")
    for column in columns:
        accepted = ACCEPTED_TYPES.get(column, (dtypes[column],))
        if dtypes[column] not in accepted:
            raise InputError(
                f"Column {column} of {source} is {dtypes[column]}; expected {' or '.join(accepted)}"
            )
    return df


def read_table(
    spark: SparkSession, path: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Read ``columns`` (all by default) from a Parquet table, using its stored schema."""
    df = require_columns(spark.read.parquet(path), columns, path)
    return df.select(*columns) if columns else df


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read stored deliveries of new speeches and corrections, cast to the feed schema."""
    feed = read_table(spark, path, list(FEED_TYPES))
    return feed.select(*(feed[name].cast(dtype) for name, dtype in FEED_TYPES.items()))


def read_list(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Read a one-column list from a Parquet table or from UTF-8 text with one entry per line.

    Lines are read verbatim, without trimming, splitting or deduplication.
    """
    if _is_parquet(Folder(spark, path)):
        return read_table(spark, path, [column])
    return spark.read.text(path).toDF(column)


def read_stop_words(spark: SparkSession, path: str) -> DataFrame:
    """Read a stop word list into the ``word`` column."""
    return read_list(spark, path, "word")


def read_parties(
    spark: SparkSession, path: str, max_parties: int = MAX_PARTIES
) -> list[str]:
    """Return the classifiers' party labels in code-point order. Fails above ``max_parties``."""
    rows = read_list(spark, path, "political_party").dropna().take(max_parties + 1)
    if len(rows) > max_parties:
        raise InputError(f"{path} lists more than {max_parties} parties")
    return sorted({row.political_party for row in rows})


def _is_parquet(location: Folder) -> bool:
    return location.name.endswith(".parquet") or any(
        child.name.endswith(".parquet") for child in location.children()
    )
