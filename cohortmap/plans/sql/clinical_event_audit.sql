-- Rows of each event table that jobs would drop or count twice.
-- uses: all_events
WITH flagged AS (
    SELECT e.*,
           person_id NOT IN (SELECT person_id FROM person) AS is_orphan,
           concept_id NOT IN (SELECT descendant_concept_id FROM concept_ancestor) AS is_unmapped,
           NOT EXISTS (
               SELECT 1 FROM observation_period p
               WHERE p.person_id = e.person_id
                 AND e.event_date BETWEEN p.observation_period_start_date AND p.observation_period_end_date
           ) AS is_unobserved
    FROM all_events e
)
SELECT event_table,
       count(event_id) AS row_count,
       count(event_id) - count(DISTINCT event_id) AS repeated_rows,
       count(*) FILTER (is_orphan) AS orphan_rows,
       count(*) FILTER (is_unmapped) AS unmapped_rows,
       count(*) FILTER (is_unobserved) AS unobserved_rows
FROM (VALUES ('condition_occurrence'), ('drug_exposure'), ('measurement'), ('procedure_occurrence'),
             ('observation'), ('visit_occurrence')) AS event_tables(event_table)
LEFT JOIN flagged USING (event_table)
GROUP BY event_table
