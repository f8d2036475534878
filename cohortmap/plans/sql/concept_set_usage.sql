-- How often each entry concept occurs.
-- uses: entry_concepts, all_events
SELECT cohort_definition_id, event_table, concept_id,
       count(DISTINCT event_id) AS event_count, count(DISTINCT person_id) AS person_count
FROM entry_concepts
LEFT JOIN all_events USING (event_table, concept_id)
GROUP BY ALL
