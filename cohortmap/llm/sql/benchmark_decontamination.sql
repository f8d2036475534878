WITH texts AS (
    SELECT doc_id, NULL AS item_id, true AS is_document, text FROM documents
    UNION ALL
    SELECT NULL, item_id, false, text FROM benchmark
), worded AS (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_windows AS (
    SELECT item_id, size, array_to_string(words[start:start + size - 1], ' ') AS phrase
    FROM (SELECT item_id, words, least(len(words), 10) AS size, unnest(range(1, greatest(len(words) - 8, 2))) AS start
          FROM worded WHERE NOT is_document AND len(words) > 0)
), document_windows AS (
    SELECT doc_id, size, start, array_to_string(words[start:start + size - 1], ' ') AS phrase
    FROM (SELECT doc_id, words, size, unnest(range(1, len(words) - size + 2)) AS start
          FROM worded, (SELECT DISTINCT size FROM item_windows) WHERE is_document)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS word
          FROM document_windows JOIN item_windows USING (size, phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE is_document
