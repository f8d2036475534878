-- Every event row in a target patient's lookback year.
-- uses: target_cohort, all_events
SELECT subject_id, event_table, event_id, concept_id, event_date,
       (cohort_start_date - event_date)::INTEGER AS days_before
FROM target_cohort
JOIN all_events ON person_id = subject_id AND event_date BETWEEN cohort_start_date - 365 AND cohort_start_date
