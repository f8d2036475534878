-- The regions of every country, ranked by weighted unemployment.
-- uses: census_microdata, boundary_records
WITH countries AS (
    SELECT DISTINCT country, try_cast(region_key AS BIGINT) AS region
    FROM boundary_records
    WHERE country IS NOT NULL AND regexp_full_match(region_key, '-?[0-9]+')
),
rates AS (
    SELECT year, country, region, fsum(weight) AS labour_force,
           fsum(if(work = 2, weight, 0)) / fsum(weight) AS unemployment_rate
    FROM census_microdata
    JOIN countries ON region = enuts2_2013
    WHERE year IS NOT NULL AND weight > 0 AND work IN (1, 2)
    GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY year, country ORDER BY round(unemployment_rate, 9) DESC))::INTEGER
              AS priority_rank
FROM rates
