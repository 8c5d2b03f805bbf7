"""Column expressions that split text into words and word shingles."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    split,
    translate,
)

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
ASCII_NON_ALPHANUMERIC = "".join(
    chr(code) for code in range(128) if not chr(code).isalnum()
)


def ascii_folded_words(text: str | Column, separators: str) -> Column:
    """Split ``text`` into words on any character in ``separators``, lowercasing only A-Z.

    A null text gives an empty array.
    """
    normalised = translate(
        coalesce(text, lit("")),
        ascii_uppercase + separators,
        ascii_lowercase + " " * len(separators),
    )
    return array_remove(split(normalised, " "), "")


def lower_case_matches(text: str | Column, pattern: str) -> Column:
    """Extract all matches of ``pattern`` from the lowercased text. Null gives an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(pattern), 0)


def shingle_words(words_col: str, start: Column, length: int) -> list[Column]:
    """Return ``length`` words from the zero-based index ``start``, with nulls past the end."""
    return [get(words_col, start + offset) for offset in range(length)]


def shingle_starts(words_col: str, length: int) -> Column:
    """Return each shingle's start index. Fewer than ``length`` words give one shorter shingle."""
    return sequence(lit(0), greatest(size(words_col) - length, lit(0)))
