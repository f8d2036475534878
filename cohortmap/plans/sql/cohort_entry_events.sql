-- The distinct events that match each plain definition.
-- uses: entry_concepts, all_events
SELECT DISTINCT cohort_definition_id, event_table, event_id, person_id, concept_id, event_date
FROM entry_concepts
JOIN all_events USING (event_table, concept_id)
