-- Education counts and boundary records, matched by region with both sides kept.
-- uses: region_category_counts, boundary_clean
SELECT category, region, file_stem, record_no, point_count, person_count,
       CASE WHEN file_stem IS NULL THEN 'no_boundary' WHEN person_count IS NULL THEN 'no_count' ELSE 'matched' END
           AS status
FROM (SELECT *, unnest((SELECT list(DISTINCT category) FROM region_category_counts)) AS category FROM boundary_clean)
FULL JOIN region_category_counts USING (category, region)
