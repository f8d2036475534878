-- The largest value and unit id among the mapped measurements of the lookback year.
-- uses: target_cohort
SELECT subject_id, max(value_as_number) AS max_measurement_value, max(unit_concept_id) AS max_common_unit
FROM target_cohort
JOIN measurement ON person_id = subject_id AND cohort_start_date - measurement_date BETWEEN 0 AND 365
SEMI JOIN concept_ancestor ON descendant_concept_id = measurement_concept_id
GROUP BY ALL
