-- The elements that describe each extract as a whole.
-- uses: codebook_texts
SELECT extract_name, meta_key,
       regexp_extract(study, '(?s)<' || meta_key || '>\s*(.*?)\s*</' || meta_key || '>', 1)
           .replace('&lt;', '<').replace('&gt;', '>').replace('&amp;', '&') AS meta_value
FROM (
    SELECT extract_name, regexp_extract(xml, '(?s)<stdyDscr.*</stdyDscr>') AS study,
           unnest(['titl', 'producer', 'prodDate', 'citReq', 'conditions', 'notes']) AS meta_key
    FROM codebook_texts
)
WHERE meta_value != ''
