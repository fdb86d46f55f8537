"""Brute-force DuckDB reference queries that give tests the expected results of some corpus jobs."""

_LOWERCASE_TEXT = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

URL_VERDICTS_SQL = f"""
WITH rules(rule_host, rule_path, verdict) AS (VALUES
    ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
    ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')),
parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1) AS text,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages),
located AS (SELECT page_id, {_LOWERCASE_TEXT} AS host, path FROM parts)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM located LEFT JOIN rules
  ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""

BENCHMARK_CONTAMINATION_SQL = rf"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, CAST(item_id AS VARCHAR), text FROM benchmark),
split AS (
    SELECT doc_id, item_id,
           regexp_extract_all(coalesce({_LOWERCASE_TEXT}, ''), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE doc_id IS NULL),
windows AS (
    SELECT doc_id, item_id, width, unnest(range(1, len(words) - width + 2)) AS place,
           unnest([array_to_string(words[i : i + width - 1], ' ')
                   FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM split JOIN widths ON doc_id IS NOT NULL OR width = least(len(words), 10)
    WHERE width > 0),
hits AS (
    SELECT d.doc_id, i.item_id, unnest(range(d.place, d.place + d.width)) AS word
    FROM windows d JOIN windows i ON d.phrase = i.phrase
    WHERE d.doc_id IS NOT NULL AND i.doc_id IS NULL),
found AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (doc_id)
WHERE doc_id IS NOT NULL
"""
