-- The Kaplan-Meier risk of the outcome by day, apart for patients with and without an earlier outcome.
-- uses: target_cohort, outcome_time_at_risk
WITH follow_up AS (
    SELECT coalesce(outcome_date < cohort_start_date, false) AS had_outcome_before,
           least(days_to_outcome, cohort_end_date - cohort_start_date, 365)::INTEGER AS day,
           days_to_outcome IS NOT DISTINCT FROM day AS is_case
    FROM target_cohort
    JOIN outcome_time_at_risk USING (subject_id, cohort_start_date)
),
days AS (
    SELECT had_outcome_before, day,
           (SELECT count(*) FROM follow_up later
            WHERE later.had_outcome_before = f.had_outcome_before AND later.day >= f.day) AS at_risk,
           count(*) FILTER (is_case) AS cases,
           count(*) FILTER (NOT is_case) AS censored
    FROM follow_up f
    GROUP BY had_outcome_before, day
)
SELECT *, 1 - product(1 - cases / at_risk) OVER (PARTITION BY had_outcome_before ORDER BY day) AS cumulative_incidence
FROM days
