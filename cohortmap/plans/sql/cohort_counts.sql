-- The size of every cohort; null unless its definition is plain and complete.
-- uses: cohort_library_build, definition_status
SELECT cohort_definition_id, cohort_definition_name,
       CASE WHEN status = 'ok' THEN count(subject_id) END AS entry_count,
       CASE WHEN status = 'ok' THEN count(DISTINCT subject_id) END AS subject_count
FROM cohort_definition
JOIN definition_status USING (cohort_definition_id)
LEFT JOIN cohort_library_build USING (cohort_definition_id)
GROUP BY cohort_definition_id, cohort_definition_name, status
