-- Distinct concepts and the largest value among the observations of the lookback year.
-- uses: target_cohort
SELECT subject_id, count(DISTINCT observation_concept_id) AS observation_count,
       max(value_as_number) AS max_observation_value
FROM target_cohort
JOIN observation ON person_id = subject_id AND cohort_start_date - observation_date BETWEEN 0 AND 365
GROUP BY ALL
