-- Every complete field of every census line, as text and as a whole number.
-- uses: codebook_variables
SELECT line_id, extract_name, variable, decimals,
       nullif(trim(substring(line_text, start_pos, width), ' '), '') AS field,
       CASE WHEN regexp_full_match(field, '-?[0-9]+') THEN field::BIGINT END AS number
FROM census_line
JOIN codebook_variables USING (extract_name)
WHERE length(line_text) >= start_pos + width - 1
