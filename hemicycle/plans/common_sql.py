"""Shared DuckDB SQL fragments for the reference queries in the ``*_sql`` modules.

The queries read the input tables through views of the same names. They are only used by the tests,
to validate the Spark plans against an independent engine. The helpers here build common table
expressions (CTEs), subqueries and scalar expressions.
"""

CURRENT_FEED = """
current_feed AS (
    SELECT * FROM speech_feed WHERE speech_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY speech_id ORDER BY sent_at DESC, delivery_id DESC) = 1
)"""

FOCUS_SPEECHES = (
    "speeches WHERE political_party IN (SELECT political_party FROM focus_parties)"
)


def unicode_lower(text: str) -> str:
    """Build SQL to lowercase ``text``, adding the word-final Σ to ς rule that DuckDB lacks."""
    final_sigma = r"([\p{Lu}\p{Ll}]\p{Mn}*)Σ(\p{Mn}*(?:[^\p{Lu}\p{Ll}\p{Mn}]|$))"
    return rf"lower(regexp_replace({text}, '{final_sigma}', '\1ς\2', 'g'))"


def hash_bucket(salt: str) -> str:
    """Build SQL that hashes ``salt`` and the speech ID to a deterministic bucket from 0 to 9999."""
    return f"(('0x' || substr(md5('{salt}:' || speech_id), 1, 8))::BIGINT % 10000)"


def with_text_as_list(relation: str) -> str:
    """Build a subquery over ``relation`` that wraps ``cleaned_speech`` in a single-element list."""
    return f"(SELECT * REPLACE ([cleaned_speech] AS cleaned_speech) FROM {relation})"


def documents(source: str = "speeches", min_length: int = 0) -> str:
    """Build the ``tokenised`` and ``documents`` CTEs.

    ``tokenised`` adds ``spoken`` (all tokens) and ``tokens`` (filtered tokens) to ``source``.
    ``documents`` keeps the rows with at least two filtered tokens.
    """
    return f"""
spoken AS (
    SELECT *, CASE WHEN list_count(cleaned_speech) > 0
        THEN string_split({unicode_lower("array_to_string(cleaned_speech, ',')")}, ',')
        ELSE [] END AS spoken
    FROM {source}
),
with_stop_list AS (
    SELECT *, (SELECT coalesce(list({unicode_lower("word")}), []) FROM stop_words) AS stop_list
    FROM spoken
),
tokenised AS (
    SELECT * EXCLUDE (stop_list), list_filter(
        spoken, lambda t: length(t) >= {min_length} AND NOT list_contains(stop_list, t)) AS tokens
    FROM with_stop_list
),
documents AS MATERIALIZED (SELECT * FROM tokenised WHERE len(tokens) >= 2)"""


def tfidf(
    vocab_size: int | None,
    max_df_percent: int,
    *,
    unit: str = "speech_id",
    part: str = "0",
    tokens: str = "tokens",
    source: str = "documents",
    fitted: str = "true",
) -> str:
    """Build the ``counts``, ``vocabulary`` and ``weights`` CTEs for TF-IDF.

    ``unit`` is the document key and ``part`` is the partition key. Each partition gets its own
    vocabulary, fitted only on the rows that match the ``fitted`` predicate.
    """
    return f"""
counts AS (
    SELECT part, unit, fitted, term, count(*) AS tf
    FROM (SELECT {part} AS part, {unit} AS unit, {fitted} AS fitted, unnest({tokens}) AS term
          FROM {source})
    GROUP BY ALL
),
sizes AS (SELECT part, count(DISTINCT unit) AS n FROM counts WHERE fitted GROUP BY part),
terms AS (
    SELECT part, term, sum(tf)::BIGINT AS cf, count(*) AS df FROM counts WHERE fitted GROUP BY ALL
),
vocabulary AS (
    SELECT part, term, cf, df, ln((n + 1) / (df + 1)) AS idf,
        (row_number() OVER (PARTITION BY part ORDER BY cf DESC, term) - 1)::INT AS term_id
    FROM terms JOIN sizes USING (part) WHERE df * 100 <= {max_df_percent} * n
    {"" if vocab_size is None else f"QUALIFY term_id < {vocab_size}"}
),
weights AS (
    SELECT part, unit, term, term_id, tf, tf * idf AS tfidf
    FROM counts JOIN vocabulary USING (part, term)
)"""


def speaker_keywords(condition: str, tokens: str, part: str = "0") -> str:
    """Build the ``keywords`` CTE of each speaker's vocabulary terms that match ``condition``.

    Speakers with fewer than two matching terms are excluded.
    """
    speaker_key = "{'member_name': member_name, 'political_party': political_party}"
    return f"""{tfidf(100, 30, unit=speaker_key, part=part, tokens=tokens)},
keywords AS (
    SELECT part, unit.member_name, unit.political_party,
        string_agg(term, ',' ORDER BY term_id) AS keywords, count(*)::INT AS n_keywords
    FROM weights WHERE {condition} GROUP BY part, unit HAVING count(*) >= 2
)"""
