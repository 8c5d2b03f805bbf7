"""DuckDB reference query for the fixed cluster assignments in :mod:`hemicycle.plans.clustering`."""

from hemicycle.plans.common_sql import FOCUS_SPEECHES, documents, tfidf

PARTY_SILHOUETTE = f"""
WITH {documents(FOCUS_SPEECHES, 3)}, {tfidf(2000, 50)},
points AS (
    SELECT 0 AS part, speech_id AS unit, political_party, coalesce(sum(tfidf ** 2), 0) AS square
    FROM documents LEFT JOIN weights ON unit = speech_id GROUP BY speech_id, political_party
),
parties AS (
    SELECT part, political_party AS party, count(*) AS n, sum(square) AS squares
    FROM points GROUP BY ALL
),
sums AS (
    SELECT political_party AS party, term, sum(tfidf) AS total
    FROM weights JOIN points USING (unit) GROUP BY ALL
),
dots AS (
    SELECT unit, party, sum(tfidf * total) AS dot FROM weights JOIN sums USING (term) GROUP BY ALL
),
distances AS (
    SELECT unit, political_party, party, n, n * square - 2 * coalesce(dot, 0) + squares AS summed
    FROM points JOIN parties USING (part) LEFT JOIN dots USING (unit, party)
),
sides AS (
    SELECT unit, political_party,
        max(summed / nullif(n - 1, 0)) FILTER (party = political_party) AS a,
        min(summed / n) FILTER (party <> political_party) AS b
    FROM distances GROUP BY ALL
),
scored AS (
    SELECT political_party, CASE WHEN b IS NULL THEN NULL
        WHEN a IS NULL OR abs(a - b) < 1e-10 THEN 0 ELSE (b - a) / greatest(a, b) END AS score
    FROM sides
)
SELECT political_party, count(*) AS n_documents, avg(score) AS silhouette,
    (SELECT avg(score) FROM scored) AS overall_silhouette
FROM scored GROUP BY political_party"""
