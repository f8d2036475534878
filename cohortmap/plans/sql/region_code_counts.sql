-- Lines by region and raw education code.
-- uses: census_microdata
SELECT enuts2_2013 AS region, educpl AS code, count(*) AS person_count
FROM census_microdata
GROUP BY ALL
