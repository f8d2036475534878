-- The target cohort labelled against every other plain definition.
-- uses: cohort_library_build, definition_status
WITH questions AS (
    SELECT subject_id, cohort_start_date AS index_date,
           unnest((SELECT list(cohort_definition_id) FROM definition_status
                   WHERE status = 'ok' AND cohort_definition_id != 1)) AS outcome_definition_id
    FROM cohort_library_build
    WHERE cohort_definition_id = 1
),
days AS (
    SELECT q.subject_id, outcome_definition_id, cohort_start_date - index_date AS day
    FROM questions q
    LEFT JOIN cohort_library_build c ON c.subject_id = q.subject_id AND cohort_definition_id = outcome_definition_id
)
SELECT subject_id, outcome_definition_id,
       (count(*) FILTER (day BETWEEN 0 AND 365) > 0)::INTEGER AS outcome,
       (min(day) FILTER (day BETWEEN 0 AND 365))::INTEGER AS days_to_outcome,
       (count(*) FILTER (day < 0) > 0)::INTEGER AS prior_outcome
FROM days
GROUP BY ALL
