-- The feature matrix, marking the subjects that had no row at the start of October 2024.
-- uses: feature_matrix, earlier_cohorts
WITH counted_events AS (
    SELECT person_id, event_date, loaded_at
    FROM (
        SELECT person_id, condition_start_date AS event_date, loaded_at, condition_concept_id AS concept_id
        FROM condition_occurrence
        UNION ALL SELECT person_id, drug_exposure_start_date, loaded_at, drug_concept_id FROM drug_exposure
        UNION ALL SELECT person_id, measurement_date, loaded_at, measurement_concept_id FROM measurement
        UNION ALL SELECT person_id, procedure_date, loaded_at, procedure_concept_id FROM procedure_occurrence
    )
    SEMI JOIN concept_ancestor ON descendant_concept_id = concept_id
    UNION ALL
    SELECT person_id, observation_date, loaded_at FROM observation
),
known AS (
    SELECT subject_id
    FROM earlier_cohorts
    WHERE cohort_definition_id = 1 AND cutoff = TIMESTAMPTZ '2024-10-01 00:00:00+00'
      AND (subject_id IN (SELECT person_id FROM person) OR EXISTS (
          SELECT 1 FROM counted_events
          WHERE person_id = subject_id AND loaded_at < cutoff AND previous_start_date - event_date BETWEEN 0 AND 365))
)
SELECT *, subject_id NOT IN (FROM known) AS is_new FROM feature_matrix
