-- Distinct ancestors of the diagnoses in the lookback year.
-- uses: target_cohort
SELECT subject_id, count(DISTINCT ancestor_concept_id) AS condition_count
FROM target_cohort
JOIN condition_occurrence ON person_id = subject_id AND cohort_start_date - condition_start_date BETWEEN 0 AND 365
JOIN concept_ancestor ON descendant_concept_id = condition_concept_id
GROUP BY ALL
