-- The age and event features of every entry in the library.
-- uses: window_features, cohort_library_build
SELECT cohort_definition_id, subject_id, cohort_start_date, year(cohort_start_date) - year_of_birth AS age_at_index,
       f.* EXCLUDE (subject_id, cohort_start_date, lookback_days)
FROM cohort_library_build
JOIN window_features f USING (subject_id, cohort_start_date)
LEFT JOIN person ON person_id = subject_id
WHERE lookback_days = 365
