-- The study cohorts, compared with their state at the start of 2024.
-- uses: study_cohorts, earlier_cohorts
SELECT study_cohorts.*, previous_start_date,
       CASE
           WHEN previous_start_date IS NULL THEN 'inserted'
           WHEN previous_start_date > cohort_start_date THEN 'updated'
           ELSE 'unchanged'
       END AS action
FROM study_cohorts
LEFT JOIN (FROM earlier_cohorts WHERE cutoff = TIMESTAMPTZ '2024-01-01 00:00:00+00')
    USING (cohort_definition_id, subject_id)
