-- Distinct ancestors of the procedures in the lookback year.
-- uses: target_cohort
SELECT subject_id, count(DISTINCT ancestor_concept_id) AS procedure_count
FROM target_cohort
JOIN procedure_occurrence ON person_id = subject_id AND cohort_start_date - procedure_date BETWEEN 0 AND 365
JOIN concept_ancestor ON descendant_concept_id = procedure_concept_id
GROUP BY ALL
