-- The education counts with their place on the scale of their category.
-- uses: region_category_counts
SELECT *, (person_count - min(person_count) OVER own)
          / nullif(max(person_count) OVER own - min(person_count) OVER own, 0) AS norm_count
FROM region_category_counts
WINDOW own AS (PARTITION BY category)
