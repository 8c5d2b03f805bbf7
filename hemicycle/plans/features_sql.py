"""DuckDB reference queries for :mod:`hemicycle.plans.features`."""

from hemicycle.plans.common_sql import documents, tfidf

_WEIGHTS = f"{documents(min_length=3)}, {tfidf(2000, 50)}"

SHARD_VOCABULARIES = f"""
WITH {documents()}, {tfidf(8000, 20, part="shard")}
SELECT part AS shard, term, term_id, cf, df, idf FROM vocabulary"""

SPEECH_TFIDF = (
    f"WITH {_WEIGHTS} SELECT unit AS speech_id, term, term_id, tf, tfidf FROM weights"
)

MINMAX_SCALED_FEATURES = f"""
WITH {_WEIGHTS}
SELECT unit AS speech_id, term, tfidf, 2 * tfidf / max(tfidf) OVER (PARTITION BY term) - 1 AS scaled
FROM weights"""

ASSEMBLED_SPEECH_FEATURES = f"""
WITH {_WEIGHTS},
cells AS (
    SELECT speech_id, 0 AS position, len(tokens)::DOUBLE AS value FROM documents
    UNION ALL SELECT speech_id, 1, len(list_distinct(tokens)) FROM documents
    UNION ALL SELECT unit, term_id + 2, tfidf FROM weights
)
SELECT *, (SELECT count(*) + 2 FROM vocabulary)::INT AS n_features FROM cells"""

VOCABULARY_COVERAGE = f"WITH {documents(min_length=3)} " + " UNION ALL ".join(f"""
(WITH {tfidf(size, percent)}
SELECT {size} AS vocab_size, {percent} AS max_df_percent, count(DISTINCT term)::INT AS n_terms,
    coalesce(sum(tf), 0) / (SELECT sum(tf) FROM counts) AS token_share,
    (SELECT count(*) FROM documents) - count(DISTINCT unit) AS n_uncovered
FROM weights)""" for size in (100, 2000, 5000, 8000) for percent in (20, 30, 50))
