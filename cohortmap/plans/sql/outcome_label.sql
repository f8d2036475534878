-- The features, and whether the patient is in the outcome cohort at any date.
-- uses: feature_matrix, target_cohort
SELECT feature_matrix.*, outcome
FROM feature_matrix
JOIN target_cohort USING (subject_id)
