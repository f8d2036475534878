-- The codes and ages of target patients who have a person row.
-- uses: target_cohort
SELECT subject_id, gender_concept_id, race_concept_id, ethnicity_concept_id,
       (2025 - year_of_birth)::BIGINT AS age, year(cohort_start_date) - year_of_birth AS age_at_index
FROM target_cohort
JOIN person ON person_id = subject_id
