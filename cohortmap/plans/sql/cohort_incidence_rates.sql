-- New cases per observed person-time, counted day by day.
-- uses: cohort_library_build, definition_status
WITH observed AS (
    SELECT DISTINCT person_id, observation_period_start_date + step::INTEGER AS day
    FROM (SELECT *, unnest(range(observation_period_end_date - observation_period_start_date + 1)) AS step
          FROM observation_period)
),
onsets AS (
    SELECT cohort_definition_id, subject_id AS person_id, min(cohort_start_date) AS onset
    FROM cohort_library_build
    GROUP BY ALL
)
SELECT cohort_definition_id, year(day)::INTEGER AS calendar_year,
       (floor((year(day) - year_of_birth) / 10) * 10)::INTEGER AS age_band,
       coalesce(gender_concept_id, 0) AS gender_concept_id,
       count(DISTINCT person_id) AS persons_at_risk, count(*) AS person_days,
       count(*) FILTER (day = onset) AS case_count,
       365250 * count(*) FILTER (day = onset) / count(*) AS rate_per_1000_years
FROM (SELECT cohort_definition_id FROM definition_status WHERE status = 'ok')
CROSS JOIN person
LEFT JOIN onsets USING (cohort_definition_id, person_id)
JOIN observed USING (person_id)
WHERE onset IS NULL OR day <= onset
GROUP BY ALL
