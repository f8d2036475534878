-- The target patients' event features for four lookback lengths.
-- uses: window_features, target_cohort
SELECT * EXCLUDE (cohort_start_date)
FROM window_features
SEMI JOIN target_cohort USING (subject_id, cohort_start_date)
