"""DuckDB reference queries for :mod:`hemicycle.plans.corpus`."""

from hemicycle.plans.common_sql import (
    FOCUS_SPEECHES,
    documents,
    hash_bucket,
    unicode_lower,
)

_SELECT_TOKEN_COLUMNS = """
SELECT speech_id, shard, member_name, political_party, tokens, len(tokens)::INT AS n_tokens
FROM documents"""

PREPARE_TOPIC_TOKENS = f"WITH {documents()} {_SELECT_TOKEN_COLUMNS}"

PREPARE_MODEL_TOKENS = f"WITH {documents(min_length=3)} {_SELECT_TOKEN_COLUMNS}"

TOKEN_OCCURRENCES = f"""
WITH {documents()}
SELECT speech_id, (generate_subscripts(spoken, 1) - 1)::INT AS position, unnest(spoken) AS term,
    member_name
FROM documents"""

STOP_WORD_HITS = f"""
WITH {documents()},
words AS (SELECT {unicode_lower("word")} AS word, count(*) AS n_lines FROM stop_words GROUP BY 1),
said AS (SELECT speech_id, unnest(spoken) AS word FROM spoken)
SELECT word, n_lines, count(speech_id) AS n_tokens, count(DISTINCT speech_id) AS n_speeches
FROM words LEFT JOIN said USING (word) GROUP BY ALL"""

CLEANING_LOSSES = f"""
WITH {documents()},
measured AS (
    SELECT *, len(list_filter(tokens, lambda t: length(t) >= 3)) AS n_model,
        len(list_filter(spoken, lambda t: length(t) < 3)) AS n_short
    FROM tokenised
)
SELECT shard, count(*) AS n_speeches, count(*) FILTER (len(spoken) = 0) AS n_without_tokens,
    sum(len(spoken))::BIGINT AS n_tokens, sum(n_short)::BIGINT AS n_short_tokens,
    sum(len(spoken) - n_short - n_model)::BIGINT AS n_stop_tokens,
    count(*) FILTER (len(tokens) >= 2) AS n_topic_documents,
    count(*) FILTER (n_model >= 2) AS n_model_documents
FROM measured GROUP BY shard"""

SAMPLED_SHARD_UNION = f"""
SELECT speech_id, shard, member_name, political_party, cleaned_speech
FROM speeches WHERE shard = 0 OR {hash_bucket("sample")} < 1000"""

LABELLED_HOLDOUT_SPLIT = f"""
WITH {documents(FOCUS_SPEECHES, 3)},
numbered AS (
    SELECT political_party,
        (row_number() OVER (ORDER BY count(*) DESC, political_party) - 1)::INT AS label_index
    FROM documents GROUP BY political_party
)
SELECT speech_id, political_party, label_index, if({hash_bucket("split")} < 7500, 'train', 'test') AS split
FROM documents JOIN numbered USING (political_party)"""

COMPLETE_SPEECHES = """
SELECT * FROM (
    SELECT speech_id, shard, member_name, political_party, roles, speech, cleaned_speech
    FROM speeches
) WHERE COLUMNS(*) IS NOT NULL"""

MEMBER_NAME_SEARCH = """
SELECT speech_id, member_name, political_party, parliamentary_period, speech
FROM speeches WHERE member_name LIKE '%ντορ %'"""

NULL_PROFILE = """
WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM speeches)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(cells.column_name) AS n_rows,
    count(cells.column_name) FILTER (cell IS NULL) AS n_null,
    count(cells.column_name) FILTER (
        cell IS NULL OR column_type = 'VARCHAR' AND regexp_matches(cell, 'NULL|null')
    ) AS n_null_like
FROM (DESCRIBE speeches) LEFT JOIN cells USING (column_name) GROUP BY ALL"""
