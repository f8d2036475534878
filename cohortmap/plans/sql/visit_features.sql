-- Distinct visits that start in the lookback year.
-- uses: target_cohort
SELECT subject_id, count(DISTINCT visit_occurrence_id) AS visit_count
FROM target_cohort
JOIN visit_occurrence ON person_id = subject_id AND cohort_start_date - visit_start_date BETWEEN 0 AND 365
GROUP BY ALL
