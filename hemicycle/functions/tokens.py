"""Column expressions for tokenising stored speeches."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    lit,
    lower,
    sort_array,
    split,
    struct,
)

SEPARATOR = ","

# Sentinel term that appears exactly once per document. It is the token delimiter, so it cannot
# collide with a token. Counting it along with the terms gives the document count in the same pass.
DOCUMENT_MARKER = SEPARATOR

_MAX_SLICE_LENGTH = 2**30
_MAX_BYTES_PER_CODE_POINT = 4


def split_tokens(text: str | Column) -> Column:
    """Split an array of words or a comma-separated string into lowercase tokens.

    Elements are split on every comma without trimming, so empty tokens are kept. Null
    elements are skipped; a null or empty array yields no tokens.
    """
    # Prepend an empty string, then slice it off, to distinguish [] from [""].
    parts = split(lower(concat_ws(SEPARATOR, lit(""), text)), SEPARATOR)
    return F.slice(parts, 2, _MAX_SLICE_LENGTH)


def filter_tokens(
    column: str, stop_words: Collection[str] = (), min_length: int = 0
) -> Column:
    """Remove stop words and tokens shorter than ``min_length`` code points from ``column``.

    Order and duplicates are preserved. The filter is written as SQL because ``Column.isin`` makes
    several JVM calls per word; hexadecimal literals avoid the need for escaping.
    """
    predicates = []
    if min_length > 0:
        # Check byte length first: it is cheaper than counting code points and most tokens pass.
        byte_threshold = _MAX_BYTES_PER_CODE_POINT * (min_length - 1)
        predicates.append(
            f"(octet_length(token) > {byte_threshold} OR length(token) >= {min_length})"
        )
    if stop_words:
        literals = ", ".join(
            f"CAST(X'{word.encode().hex()}' AS STRING)" for word in stop_words
        )
        predicates.append(f"token NOT IN ({literals})")
    if not predicates:
        return col(column)
    return expr(f"filter(`{column}`, token -> {' AND '.join(predicates)})")


def prepend_document_marker(tokens: str | Column) -> Column:
    """Prepend :data:`DOCUMENT_MARKER` to ``tokens``."""
    return concat(array(lit(DOCUMENT_MARKER)), tokens)


def is_document_marker() -> Column:
    """Return whether a row's ``term`` is :data:`DOCUMENT_MARKER`."""
    return col("term") == DOCUMENT_MARKER


def concat_ordered_terms(order_by: str) -> Column:
    """Aggregate ``term`` values into a comma-separated string, sorted by ``order_by``.

    Use only on groups of bounded size.
    """
    ordered = sort_array(collect_list(struct(order_by, "term")))
    return array_join(ordered["term"], SEPARATOR)
