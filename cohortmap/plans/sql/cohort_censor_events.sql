-- The target entries, ended at the first exposure within them.
-- uses: target_cohort, class_exposures
SELECT t.subject_id, cohort_start_date, coalesce(min(event_date), t.cohort_end_date) AS cohort_end_date,
       min(event_date) IS NOT NULL AS censored
FROM target_cohort t
LEFT JOIN class_exposures e
    ON e.subject_id = t.subject_id AND event_date BETWEEN cohort_start_date AND t.cohort_end_date
GROUP BY t.subject_id, cohort_start_date, t.cohort_end_date
