WITH lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare
    FROM (SELECT doc_id, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
          FROM (SELECT doc_id, source, string_split(text, chr(10)) AS lines FROM documents))
), judged AS (
    SELECT *, bare != '' AND count(DISTINCT source) OVER (PARTITION BY bare) >= 4 AS is_widespread FROM lines
), cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_widespread), '') AS text,
           count(*) FILTER (bare != '') AS n_lines, count(*) FILTER (is_widespread) AS n_removed
    FROM judged GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
