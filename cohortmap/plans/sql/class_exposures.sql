-- The drug rows with a concept of the exposure definition.
-- uses: concept_set_expand
SELECT person_id AS subject_id, drug_exposure_start_date AS event_date
FROM drug_exposure
WHERE drug_concept_id IN (SELECT concept_id FROM concept_set_expand WHERE cohort_definition_id = 3)
