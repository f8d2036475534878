-- The subjects that each two cohorts share.
-- uses: cohort_library_build, cohort_counts
WITH pairs AS (
    SELECT a.cohort_definition_id AS cohort_a, b.cohort_definition_id AS cohort_b,
           count(DISTINCT subject_id) AS shared_subjects,
           count(DISTINCT subject_id) FILTER (
               greatest(a.cohort_start_date, b.cohort_start_date) <= least(a.cohort_end_date, b.cohort_end_date)
           ) AS concurrent_subjects
    FROM cohort_library_build a
    JOIN cohort_library_build b USING (subject_id)
    WHERE a.cohort_definition_id < b.cohort_definition_id
    GROUP BY ALL
)
SELECT pairs.*, shared_subjects / (a.subject_count + b.subject_count - shared_subjects) AS jaccard
FROM pairs
JOIN cohort_counts a ON a.cohort_definition_id = cohort_a
JOIN cohort_counts b ON b.cohort_definition_id = cohort_b
