-- The entries of all plain definitions: three limits in turn, then era collapse.
-- uses: cohort_observation_window, definition_status
WITH days AS (
    SELECT DISTINCT d.*, person_id, event_date, exit_date
    FROM cohort_observation_window
    JOIN definition_status d USING (cohort_definition_id)
),
after_primary AS (
    FROM days
    WINDOW own AS (PARTITION BY cohort_definition_id, person_id)
    QUALIFY event_date = CASE primary_limit
        WHEN 'First' THEN min(event_date) OVER own WHEN 'Last' THEN max(event_date) OVER own ELSE event_date END
),
after_qualified AS (
    FROM after_primary
    WINDOW own AS (PARTITION BY cohort_definition_id, person_id)
    QUALIFY event_date = CASE qualified_limit
        WHEN 'First' THEN min(event_date) OVER own WHEN 'Last' THEN max(event_date) OVER own ELSE event_date END
),
after_expression AS (
    FROM after_qualified
    WINDOW own AS (PARTITION BY cohort_definition_id, person_id)
    QUALIFY event_date = CASE expression_limit
        WHEN 'First' THEN min(event_date) OVER own WHEN 'Last' THEN max(event_date) OVER own ELSE event_date END
),
openings AS (
    SELECT *, event_date > era_pad + max(exit_date) OVER (
        PARTITION BY cohort_definition_id, person_id ORDER BY event_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS opens_entry
    FROM after_expression
),
numbered AS (
    SELECT *, count(*) FILTER (opens_entry) OVER (
        PARTITION BY cohort_definition_id, person_id ORDER BY event_date) AS entry_no
    FROM openings
)
SELECT cohort_definition_id, person_id AS subject_id,
       min(event_date) AS cohort_start_date, max(exit_date) AS cohort_end_date
FROM numbered
GROUP BY cohort_definition_id, person_id, entry_no
