-- The home country's records that have geometry.
-- uses: boundary_records
SELECT file_stem, record_no, region_key::BIGINT AS region, region_name, ring_count, point_count
FROM boundary_records
WHERE country = 'Orvalia' AND ring_count IS NOT NULL
