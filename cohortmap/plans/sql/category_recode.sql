-- The lines that have an education category.
-- uses: census_microdata
SELECT line_id, enuts2_2013 AS region, educpl AS code,
       CASE
           WHEN educpl IN (12, 20) THEN 'PRIMARY'
           WHEN educpl IN (40, 41, 42, 43, 50) THEN 'SECONDARY'
           WHEN educpl IN (70, 71, 72, 73) THEN 'UNIVERSITY'
       END AS category
FROM census_microdata
WHERE category IS NOT NULL
