-- The diagnosis rows with a concept of each definition.
-- uses: concept_set_expand
SELECT cohort_definition_id, person_id AS subject_id, condition_start_date AS event_date
FROM condition_occurrence
JOIN concept_set_expand ON concept_id = condition_concept_id
