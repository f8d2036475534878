-- The target entries, with the start of the subject's outcome entry if there is one.
-- uses: study_cohorts
SELECT t.subject_id, t.cohort_start_date, t.cohort_end_date, o.cohort_start_date AS outcome_date,
       (o.subject_id IS NOT NULL)::INTEGER AS outcome
FROM study_cohorts t
LEFT JOIN study_cohorts o ON o.subject_id = t.subject_id AND o.cohort_definition_id = 2
WHERE t.cohort_definition_id = 1
