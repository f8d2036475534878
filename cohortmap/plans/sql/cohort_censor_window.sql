-- Both study cohorts, clipped to the years 2021 to 2023.
-- uses: study_cohorts
SELECT cohort_definition_id, subject_id,
       greatest(s.cohort_start_date, DATE '2021-01-01') AS cohort_start_date,
       least(s.cohort_end_date, DATE '2023-12-31') AS cohort_end_date,
       s.cohort_start_date < DATE '2021-01-01' OR s.cohort_end_date > DATE '2023-12-31' AS clipped
FROM study_cohorts s
WHERE s.cohort_start_date <= DATE '2023-12-31' AND s.cohort_end_date >= DATE '2021-01-01'
