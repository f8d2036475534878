-- The entry criteria of readable definitions.
-- uses: readable_definitions
WITH criteria AS (
    SELECT cohort_definition_id, unnest(json_extract(document, '$.PrimaryCriteria.CriteriaList[*]')) AS criterion
    FROM readable_definitions
)
SELECT cohort_definition_id,
       json_keys(criterion)[1] AS kind,
       CASE kind
           WHEN 'ConditionOccurrence' THEN 'condition_occurrence'
           WHEN 'DrugExposure' THEN 'drug_exposure'
           WHEN 'Measurement' THEN 'measurement'
           WHEN 'ProcedureOccurrence' THEN 'procedure_occurrence'
           WHEN 'Observation' THEN 'observation'
           WHEN 'VisitOccurrence' THEN 'visit_occurrence'
       END AS event_table,
       try_cast(json_extract(json_extract(criterion, kind), 'CodesetId') AS BIGINT) AS concept_set_id,
       len(json_keys(criterion)) = 1 AND json_keys(json_extract(criterion, kind)) = ['CodesetId'] AS is_plain
FROM criteria
