"""DuckDB reference queries for the feed jobs in :mod:`hemicycle.plans.maintenance`."""

from hemicycle.plans.common_sql import CURRENT_FEED, documents, tfidf

_MERGED = f"""{CURRENT_FEED},
merged AS (
    SELECT speech_id, shard, member_name, political_party, parliamentary_period, cleaned_speech,
        'kept' AS origin
    FROM speeches ANTI JOIN current_feed USING (speech_id)
    UNION ALL
    SELECT f.speech_id, s.shard, f.member_name, f.political_party, f.parliamentary_period,
        string_split(f.cleaned_speech, ','), if(s.speech_id IS NULL, 'inserted', 'updated')
    FROM current_feed f LEFT JOIN speeches s ON s.speech_id = f.speech_id
)"""

MERGE_SPEECH_FEED = f"WITH {_MERGED} FROM merged"

REFRESH_VOCABULARY = f"""
WITH {_MERGED},
earlier AS (WITH {documents("speeches")}, {tfidf(8000, 20)} FROM vocabulary),
later AS (WITH {documents("merged")}, {tfidf(8000, 20)} FROM vocabulary)
SELECT term, earlier.term_id AS old_term_id, later.term_id AS new_term_id,
    earlier.idf AS old_idf, later.idf AS new_idf
FROM earlier FULL JOIN later USING (term)"""
