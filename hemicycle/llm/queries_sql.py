"""DuckDB equivalents of the training-data queries that can be expressed in SQL."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark),
words AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM texts),
windows AS (
    SELECT id AS item_id, least(len(w), 10) AS size,
        unnest([array_to_string(w[i:i + 9], ' ') FOR i IN range(1, greatest(len(w) - 8, 2))]) AS run
    FROM words WHERE kind = 'item' AND len(w) > 0),
runs AS (
    SELECT id, size, unnest(range(1, len(w) - size + 2)) AS start,
        unnest([array_to_string(w[i:i + size - 1], ' ') FOR i IN range(1, len(w) - size + 2)])
            AS run
    FROM words, (SELECT DISTINCT size FROM windows) WHERE kind = 'document'),
hit_words AS (
    SELECT id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS place
    FROM runs JOIN windows USING (run, size)),
hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words GROUP BY id)
SELECT id AS doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM words LEFT JOIN hits USING (id) WHERE kind = 'document'"""
