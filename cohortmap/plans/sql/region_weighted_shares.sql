-- Weighted education counts and shares by year and region.
-- uses: census_microdata, category_recode
SELECT year, region, category, fsum(weight) AS weighted_count,
       fsum(weight) / sum(fsum(weight)) OVER (PARTITION BY year, region) AS share
FROM category_recode
JOIN census_microdata USING (line_id)
WHERE weight > 0 AND year IS NOT NULL AND region IS NOT NULL
GROUP BY year, region, category
