-- The study cohorts as they stood at the two load times that the merge jobs start from.
-- uses: concept_set_expand
SELECT cutoff, cohort_definition_id, person_id AS subject_id, min(condition_start_date) AS previous_start_date
FROM (
    SELECT *, unnest([TIMESTAMPTZ '2024-01-01 00:00:00+00', TIMESTAMPTZ '2024-10-01 00:00:00+00']) AS cutoff
    FROM condition_occurrence
)
JOIN concept_set_expand ON concept_id = condition_concept_id AND cohort_definition_id IN (1, 2)
JOIN observation_period USING (person_id)
WHERE loaded_at < cutoff
  AND condition_start_date BETWEEN observation_period_start_date AND observation_period_end_date
GROUP BY ALL
