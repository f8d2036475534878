-- First-ever users with a recent indication, followed until the outcome and clipped to the study period.
-- uses: cohort_observation_window, class_exposures, definition_diagnoses
WITH first_uses AS (
    SELECT person_id, min(event_date) AS index_date, arg_min(exit_date, event_date) AS exit_date
    FROM cohort_observation_window
    WHERE cohort_definition_id = 3
    GROUP BY ALL
),
followed AS (
    SELECT person_id AS subject_id, index_date,
           greatest(index_date, DATE '2021-07-01') AS cohort_start_date,
           least(exit_date, DATE '2024-06-30', (
               SELECT min(event_date) FROM definition_diagnoses d
               WHERE d.subject_id = person_id AND cohort_definition_id = 2 AND event_date >= index_date
           )) AS cohort_end_date
    FROM first_uses
    WHERE NOT EXISTS (SELECT 1 FROM class_exposures e WHERE e.subject_id = person_id AND event_date < index_date)
      AND EXISTS (
          SELECT 1 FROM definition_diagnoses d
          WHERE d.subject_id = person_id AND cohort_definition_id = 1 AND index_date - event_date BETWEEN 0 AND 365)
)
SELECT * FROM followed WHERE cohort_start_date <= cohort_end_date
