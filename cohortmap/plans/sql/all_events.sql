-- The rows of the six event tables under common column names.
SELECT 'condition_occurrence' AS event_table, condition_occurrence_id AS event_id, person_id,
       condition_concept_id AS concept_id, condition_start_date AS event_date
FROM condition_occurrence
UNION ALL
SELECT 'drug_exposure', drug_exposure_id, person_id, drug_concept_id, drug_exposure_start_date
FROM drug_exposure
UNION ALL
SELECT 'measurement', measurement_id, person_id, measurement_concept_id, measurement_date
FROM measurement
UNION ALL
SELECT 'procedure_occurrence', procedure_occurrence_id, person_id, procedure_concept_id, procedure_date
FROM procedure_occurrence
UNION ALL
SELECT 'observation', observation_id, person_id, observation_concept_id, observation_date
FROM observation
UNION ALL
SELECT 'visit_occurrence', visit_occurrence_id, person_id, visit_concept_id, visit_start_date
FROM visit_occurrence
