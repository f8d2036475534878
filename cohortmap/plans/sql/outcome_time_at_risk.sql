-- Labels for an outcome on days 0 to 365: the first one ever, and any one.
-- uses: target_cohort, qualifying_diagnoses
SELECT t.subject_id, cohort_start_date,
       coalesce(outcome_date - cohort_start_date BETWEEN 0 AND 365, false)::INTEGER AS first_outcome,
       (count(event_date) > 0)::INTEGER AS any_outcome,
       min(event_date - cohort_start_date)::INTEGER AS days_to_outcome
FROM target_cohort t
LEFT JOIN qualifying_diagnoses d
    ON d.subject_id = t.subject_id AND cohort_definition_id = 2 AND event_date - cohort_start_date BETWEEN 0 AND 365
GROUP BY t.subject_id, cohort_start_date, outcome_date
