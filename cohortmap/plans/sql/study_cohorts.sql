-- The target and outcome cohorts: each person's first observed diagnosis.
-- uses: qualifying_diagnoses
SELECT cohort_definition_id, subject_id,
       min(event_date) AS cohort_start_date, arg_min(exit_date, event_date) AS cohort_end_date
FROM qualifying_diagnoses
GROUP BY ALL
