-- Target patients by when their first outcome falls.
-- uses: target_cohort, outcome_time_at_risk
SELECT CASE
           WHEN outcome_date < cohort_start_date THEN 'before'
           WHEN outcome_date = cohort_start_date THEN 'index_day'
           WHEN outcome_date <= cohort_start_date + 365 THEN 'within_year'
           WHEN outcome_date IS NOT NULL THEN 'later'
           ELSE 'none'
       END AS timing,
       count(*) AS subject_count,
       count(*) / (SELECT count(*) FROM target_cohort) AS share,
       sum(any_outcome)::BIGINT AS at_risk_positives
FROM target_cohort
JOIN outcome_time_at_risk USING (subject_id, cohort_start_date)
GROUP BY timing
