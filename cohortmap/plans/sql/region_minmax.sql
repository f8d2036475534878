-- Lines by year, work status and region, scaled within year and status.
-- uses: census_microdata
SELECT *, (person_count - min(person_count) OVER own)
          / nullif(max(person_count) OVER own - min(person_count) OVER own, 0) AS norm_count
FROM (
    SELECT year, ['EMPLOYED', 'UNEMPLOYED', 'INACTIVE'][work] AS category, enuts2_2013 AS region,
           count(*) AS person_count
    FROM census_microdata
    WHERE work IN (1, 2, 3) AND year IS NOT NULL AND enuts2_2013 IS NOT NULL
    GROUP BY ALL
)
WINDOW own AS (PARTITION BY year, category)
