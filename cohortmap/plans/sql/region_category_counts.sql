-- Lines by region and education category.
-- uses: category_recode
SELECT region, category, count(*) AS person_count
FROM category_recode
WHERE region IS NOT NULL
GROUP BY ALL
