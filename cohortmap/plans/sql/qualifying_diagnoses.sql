-- The days with an observed diagnosis of the target or the outcome definition.
-- uses: definition_diagnoses
SELECT cohort_definition_id, subject_id, event_date, max(observation_period_end_date) AS exit_date
FROM definition_diagnoses
JOIN observation_period
    ON person_id = subject_id AND event_date BETWEEN observation_period_start_date AND observation_period_end_date
WHERE cohort_definition_id IN (1, 2)
GROUP BY ALL
