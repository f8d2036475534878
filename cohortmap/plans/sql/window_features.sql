-- The event features of every library entry's lookback year, and of the target entries' other lookbacks.
-- uses: cohort_library_build, all_events
WITH windows AS (
    SELECT DISTINCT subject_id, cohort_start_date,
           unnest(if(cohort_definition_id = 1, [30, 180, 365, 730], [365])) AS lookback_days
    FROM cohort_library_build
),
ancestors AS (
    SELECT subject_id, cohort_start_date, lookback_days,
           nullif(count(DISTINCT ancestor_concept_id) FILTER (event_table = 'condition_occurrence'), 0)
               AS condition_count,
           nullif(count(DISTINCT ancestor_concept_id) FILTER (event_table = 'drug_exposure'), 0) AS drug_count,
           nullif(count(DISTINCT ancestor_concept_id) FILTER (event_table = 'procedure_occurrence'), 0)
               AS procedure_count
    FROM windows
    JOIN all_events ON person_id = subject_id AND cohort_start_date - event_date BETWEEN 0 AND lookback_days
    JOIN concept_ancestor ON descendant_concept_id = concept_id
    GROUP BY ALL
),
drugs AS (
    SELECT subject_id, cohort_start_date, lookback_days, sum(days_supply)::BIGINT AS total_days_supply,
           fsum(quantity) AS total_quantity, max(route_concept_id) AS max_common_route
    FROM windows
    JOIN drug_exposure
        ON person_id = subject_id AND cohort_start_date - drug_exposure_start_date BETWEEN 0 AND lookback_days
    JOIN concept_ancestor ON descendant_concept_id = drug_concept_id
    GROUP BY ALL
),
measurements AS (
    SELECT subject_id, cohort_start_date, lookback_days,
           max(value_as_number) AS max_measurement_value, max(unit_concept_id) AS max_common_unit
    FROM windows
    JOIN measurement ON person_id = subject_id AND cohort_start_date - measurement_date BETWEEN 0 AND lookback_days
    SEMI JOIN concept_ancestor ON descendant_concept_id = measurement_concept_id
    GROUP BY ALL
),
observations AS (
    SELECT subject_id, cohort_start_date, lookback_days,
           count(DISTINCT observation_concept_id) AS observation_count, max(value_as_number) AS max_observation_value
    FROM windows
    JOIN observation ON person_id = subject_id AND cohort_start_date - observation_date BETWEEN 0 AND lookback_days
    GROUP BY ALL
)
SELECT subject_id, cohort_start_date, lookback_days, condition_count, drug_count, total_days_supply,
       total_quantity, max_common_route, max_measurement_value, max_common_unit, procedure_count,
       observation_count, max_observation_value
FROM windows
LEFT JOIN ancestors USING (subject_id, cohort_start_date, lookback_days)
LEFT JOIN drugs USING (subject_id, cohort_start_date, lookback_days)
LEFT JOIN measurements USING (subject_id, cohort_start_date, lookback_days)
LEFT JOIN observations USING (subject_id, cohort_start_date, lookback_days)
