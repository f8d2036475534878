-- The table behind the education maps, without its geometry.
-- uses: region_geometry_join, scaled_education_counts
SELECT category, file_stem, record_no, region, point_count, scaled.person_count, norm_count
FROM region_geometry_join
LEFT JOIN scaled_education_counts scaled USING (category, region)
WHERE status != 'no_boundary'
