-- The listed and the used codes of every coded variable.
-- uses: variable_elements, census_fields
WITH listed AS (
    SELECT extract_name, variable,
           regexp_extract(category, '<catValu>(.*?)</catValu>', 1)::BIGINT AS code,
           regexp_extract(category, '(?s)<labl>\s*(.*?)\s*</labl>', 1)
               .replace('&lt;', '<').replace('&gt;', '>').replace('&amp;', '&') AS label
    FROM (SELECT *, unnest(regexp_extract_all(element, '(?s)<catgry.*?</catgry>')) AS category FROM variable_elements)
),
used AS (
    SELECT extract_name, variable, number AS code, count(*) AS person_count
    FROM census_fields
    SEMI JOIN listed USING (extract_name, variable)
    WHERE number IS NOT NULL
    GROUP BY ALL
)
SELECT extract_name, variable, code, label, coalesce(person_count, 0) AS person_count
FROM listed
FULL JOIN used USING (extract_name, variable, code)
