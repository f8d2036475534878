-- The XML of every variable, and the same without its categories.
-- uses: codebook_texts
SELECT *, regexp_extract(element, ' name="([^"]*)"', 1) AS variable,
       regexp_replace(element, '(?s)<catgry.*?</catgry>', '', 'g') AS own_part
FROM (SELECT extract_name, unnest(regexp_extract_all(xml, '(?s)<var .*?</var>')) AS element FROM codebook_texts)
