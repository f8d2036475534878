-- The concepts that let a row of an event table enter each plain definition.
-- uses: definition_status, entry_criteria, concept_set_expand
SELECT DISTINCT cohort_definition_id, event_table, concept_id
FROM definition_status
JOIN entry_criteria USING (cohort_definition_id)
JOIN concept_set_expand USING (cohort_definition_id, concept_set_id)
WHERE status = 'ok'
