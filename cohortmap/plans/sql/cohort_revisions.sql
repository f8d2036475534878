-- The cohort table after ids 1 and 2 were rebuilt from definitions 7 and 6.
-- uses: cohort_library_build
SELECT stored_id::BIGINT AS cohort_definition_id, subject_id, cohort_start_date, cohort_end_date
FROM cohort_library_build
JOIN (VALUES (1, 7), (2, 6), (3, 3)) AS revised(stored_id, cohort_definition_id) USING (cohort_definition_id)
