-- Rows and exact distinct persons under every concept with its descendants.
-- uses: all_events
SELECT event_table, ancestor_concept_id, count(*) AS row_count, count(DISTINCT person_id) AS persons
FROM all_events
JOIN (SELECT DISTINCT * FROM concept_ancestor) ON descendant_concept_id = concept_id
GROUP BY ALL
