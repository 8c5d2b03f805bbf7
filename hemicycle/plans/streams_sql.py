"""DuckDB batch reference queries for the final results of :mod:`hemicycle.plans.streams`."""

from hemicycle.plans.classification_sql import naive_bayes
from hemicycle.plans.common_sql import (
    CURRENT_FEED,
    FOCUS_SPEECHES,
    documents,
    speaker_keywords,
    tfidf,
    with_text_as_list,
)

_DELIVERIES = with_text_as_list("(SELECT DISTINCT * FROM speech_feed)")

# Union of archived speeches and feed deliveries. The first element of the ID identifies the source.
_ARCHIVE_AND_DELIVERIES = f"""(
    SELECT [0, speech_id] AS speech_id, member_name, political_party, cleaned_speech
    FROM {FOCUS_SPEECHES}
    UNION ALL SELECT [1, delivery_id], member_name, NULL, cleaned_speech FROM {_DELIVERIES}
)"""
_ARCHIVE_TRAIN_SPLIT = """
    SELECT *, 0 AS part, speech_id[1] = 0 AS fitted, fitted AS trained FROM documents"""

STREAM_INGEST_SPEECHES = f"""
WITH {documents(_DELIVERIES, 3)}
SELECT delivery_id, speech_id, CASE WHEN speech_id IS NULL THEN 'no_id'
    WHEN len(tokens) < 2 THEN 'too_short' ELSE 'accepted' END AS status, tokens
FROM tokenised"""

STREAM_TERM_STATISTICS = f"""
WITH {CURRENT_FEED}, {documents(with_text_as_list("current_feed"), 3)}, {tfidf(None, 100)}
SELECT term, cf, df, idf FROM vocabulary"""

STREAM_MEMBER_KEYWORDS = f"""
WITH {CURRENT_FEED}, {documents(with_text_as_list("current_feed"))},
{speaker_keywords("tfidf < 4", "spoken")}
SELECT * EXCLUDE (part) FROM keywords"""

STREAM_DAILY_PARTY_ACTIVITY = f"""
WITH {documents(_DELIVERIES, 3)}
SELECT spoken_at::DATE AS sitting_day, political_party, count(*) AS n_deliveries,
    sum(len(tokens))::BIGINT AS n_tokens,
    count(*) FILTER (sent_at > spoken_at + INTERVAL 24 HOUR) AS n_late
FROM tokenised WHERE spoken_at IS NOT NULL GROUP BY ALL"""

STREAM_PARTY_PREDICTIONS = f"""
WITH {naive_bayes(_ARCHIVE_AND_DELIVERIES, _ARCHIVE_TRAIN_SPLIT)}
SELECT delivery_id, d.speech_id, predicted_party, probability
FROM predictions p JOIN {_DELIVERIES} d ON delivery_id = p.speech_id[2]"""
