"""Document keys and joins that tolerate null or duplicate ids.

Operators that work across rows identify a document by a composite *key*: its id and a hash of its
text. A null id is a valid id, rows with the same id but different texts are different documents,
and rows that match on both are duplicates of one document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64


def document_key(id_col: str, text_col: str) -> Column:
    """Build a non-null struct of ``id`` and ``version`` that sorts by id, nulls first."""
    return struct(col(id_col).alias("id"), xxhash64(text_col).alias("version"))


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only ``key`` and ``text``, so that input columns cannot collide with internal ones."""
    return docs.select(
        document_key(id_col, text_col).alias("key"), col(text_col).alias("text")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_by_key(
    docs: DataFrame, results: DataFrame, id_col: str, text_col: str, how: str
) -> tuple[DataFrame, str]:
    """Join ``docs`` to ``results`` on ``key``, returning the join and that column's new name."""
    key_col = unique_column_name(docs, "key")
    keyed_docs = docs.withColumn(key_col, document_key(id_col, text_col))
    # Use a shuffle hash join to avoid sorting the texts, which would spill them a second time.
    return (
        keyed_docs.join(
            results.withColumnRenamed("key", key_col).hint("shuffle_hash"), key_col, how
        ),
        key_col,
    )
