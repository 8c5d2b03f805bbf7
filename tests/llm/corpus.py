"""Helpers for building small test corpora. All words, languages and texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hemicycle.sources.workspace import create_local_df

SYLLABLES = {
    "aa": "ka lo mi ne su ta ri po an el".split(),
    "bb": "sch ung keit ver zü ach ber ößt".split(),
    "cc": "θα λος μην ρα κι τού πε σω".split(),
}

# Column names that operators use internally and that could collide with input columns.
INTERNAL_COLUMN_NAMES = (
    "key Key_ id version words word vector terms score_terms nearest lines line repeats label hash"
    " bucket start position size length tokens pool fingerprint shingle window digest scope unit"
    " plain host path name field domain prefix part first last n_rows fork file permutation _salt"
).split()


def generate_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    syllables = SYLLABLES[language]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_df(spark, rows, "doc_id bigint, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in INTERNAL_COLUMN_NAMES})


def has_native_plan(df: DataFrame, capsys) -> bool:
    """Return whether the physical plan of ``df`` is free of Python operators."""
    df.explain()
    plan = capsys.readouterr().out
    return not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
