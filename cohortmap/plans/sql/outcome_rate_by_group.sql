-- The one-year outcome rate by index year, age band and gender.
-- uses: outcome_time_at_risk
SELECT year(cohort_start_date)::INTEGER AS index_year,
       (floor((year(cohort_start_date) - year_of_birth) / 10) * 10)::INTEGER AS age_band,
       coalesce(gender_concept_id, 0) AS gender_concept_id,
       count(*) AS subject_count, sum(any_outcome)::BIGINT AS case_count, sum(any_outcome) / count(*) AS outcome_rate
FROM outcome_time_at_risk
JOIN person ON person_id = subject_id
GROUP BY ALL
