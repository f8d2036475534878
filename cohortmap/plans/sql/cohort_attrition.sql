-- The persons left after each step of building and restricting the target cohort.
-- uses: definition_diagnoses, inclusion_counts, cohort_inclusion
WITH steps(step_no, remaining) AS (
    SELECT 1, count(DISTINCT subject_id) FROM definition_diagnoses WHERE cohort_definition_id = 1
    UNION ALL SELECT 2, count(*) FROM inclusion_counts
    UNION ALL SELECT 3, count(*) FROM inclusion_counts WHERE visit_count >= 2
    UNION ALL SELECT 4, count(*) FROM inclusion_counts WHERE visit_count >= 2 AND prior_outcome_count = 0
    UNION ALL SELECT 5, count(*) FROM cohort_inclusion
)
SELECT *, coalesce(lag(remaining) OVER (ORDER BY step_no) - remaining, 0) AS removed
FROM steps
