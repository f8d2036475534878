-- Each person's first and last observed entry event; table name and id settle same-day ties.
-- uses: cohort_observation_window
SELECT cohort_definition_id, person_id, 'First' AS limit_type, event_date, exit_date, event_table, event_id
FROM cohort_observation_window
QUALIFY row_number() OVER (
    PARTITION BY cohort_definition_id, person_id ORDER BY event_date, event_table, event_id) = 1
UNION ALL
SELECT cohort_definition_id, person_id, 'Last', event_date, exit_date, event_table, event_id
FROM cohort_observation_window
QUALIFY row_number() OVER (
    PARTITION BY cohort_definition_id, person_id ORDER BY event_date DESC, event_table DESC, event_id DESC) = 1
