"""DuckDB reference queries for :mod:`hemicycle.plans.keywords`."""

from hemicycle.plans.common_sql import documents, speaker_keywords, tfidf

_DATED_PARTY_SPEECHES = (
    "speeches WHERE political_party IS NOT NULL AND parliamentary_period IS NOT NULL"
)

SHARD_MEMBER_KEYWORDS = f"""
WITH {documents()}, {speaker_keywords("tfidf < 4", "spoken", part="shard")}
SELECT part AS shard, * EXCLUDE (part) FROM keywords"""

MEMBER_SIGNATURE_KEYWORDS = f"""
WITH {documents()}, {speaker_keywords("tfidf >= 4", "tokens")}
SELECT * EXCLUDE (part) FROM keywords"""

MEMBER_PARTY_DOCUMENTS = f"""
WITH {documents()},
sized AS (
    SELECT member_name, political_party, spoken, count(*) OVER speaker AS n_speeches,
        (sum(len(spoken)) OVER speaker)::BIGINT AS n_tokens
    FROM documents WINDOW speaker AS (PARTITION BY member_name, political_party)
)
SELECT member_name, political_party, term, count(*) AS tf, n_speeches, n_tokens
FROM (SELECT * EXCLUDE (spoken), unnest(spoken) AS term FROM sized) GROUP BY ALL"""

SPEECH_NOVELTY = f"""
WITH {documents()},
terms AS (
    SELECT speech_id, member_name, political_party,
        count(*) OVER (PARTITION BY member_name, political_party) AS n_speeches,
        unnest(list_distinct(tokens)) AS term
    FROM documents
),
used AS (SELECT *, count(*) OVER (PARTITION BY member_name, political_party, term) AS n FROM terms)
SELECT speech_id, member_name, political_party, n_speeches, count(*)::INT AS n_terms,
    (count(*) FILTER (n = 1))::INT AS n_own_terms
FROM used GROUP BY ALL"""

PARTY_PERIOD_KEYWORDS = f"""
WITH {documents(_DATED_PARTY_SPEECHES)},
{tfidf(None, 30, unit="[political_party, parliamentary_period]")}
SELECT unit[1] AS political_party, unit[2] AS parliamentary_period,
    (row_number() OVER (PARTITION BY unit ORDER BY round(tfidf, 6) DESC, term))::INT AS rank,
    term, tf, tfidf AS score
FROM weights QUALIFY rank <= 10"""

SPEECH_TOP_KEYWORDS = f"""
WITH {documents()}, {tfidf(8000, 20)}
SELECT unit AS speech_id,
    (row_number() OVER (PARTITION BY unit ORDER BY round(tfidf, 6) DESC, term_id))::INT AS rank,
    term, tfidf
FROM weights QUALIFY rank <= 5"""
